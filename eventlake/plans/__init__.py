"""Jobs: each reads the input tables under one directory and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with defaults,
composes the operators of ``eventlake.operators`` and leaves execution to Spark.
"""
