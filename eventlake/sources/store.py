"""Access to the log store from tasks: where its objects are, and how they are opened.

Paths in the data are URIs (``s3a://bucket/x``, ``hdfs://nn/x``, ``file:/x``), or
plain paths on the session's default file system, as for Spark itself. Tasks open them with
``pyarrow.fs``, so the work is spread over the executors and nothing passes
through the driver. S3 credentials, region and endpoint come from the usual ``AWS_``
variables. A ``root`` folder may stand in for the store: a URI is then placed under
``<root>/<scheme>/<authority>/<path>``, which is how a job writes the layout of
a remote store to a local or shared folder.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.tasks import ship_by_value

ship_by_value(__name__)

_URI = re.compile(r"\A([A-Za-z][A-Za-z0-9+.\-]*):(?://([^/]*))?(.*)\Z")


def rebase(uri: str, root: str | None) -> str:
    """The URI itself without a root, else its place under the root folder."""
    if root is None:
        return uri
    m = _URI.match(uri)
    if not m:
        return os.path.join(root, "local", uri.lstrip("/"))
    scheme, authority, path = m.group(1), m.group(2) or "", m.group(3)
    parts = [root, scheme.lower()]
    if authority:
        parts.append(authority)
    return os.path.join(*parts, path.lstrip("/"))


def rebase_column(uri: Column, root: str | None) -> Column:
    """``rebase`` as a column expression, for joining logical paths with files found on disk."""
    if root is None:
        return uri
    pattern = _URI.pattern.replace("\\Z", "\\z")
    matched = F.coalesce(uri.rlike(pattern), F.lit(False))
    authority = F.regexp_extract(uri, pattern, 2)
    rest = F.regexp_replace(F.regexp_extract(uri, pattern, 3), r"\A/+", "")
    remote = F.concat_ws(
        "/", F.lit(root.rstrip("/")), F.lower(F.regexp_extract(uri, pattern, 1)),
        F.when(authority != "", authority), rest,
    )
    local = F.concat(F.lit(root.rstrip("/") + "/local/"), F.regexp_replace(uri, r"\A/+", ""))
    return F.when(matched, remote).otherwise(local)


def full_uri(path: str, default: str) -> str:
    """The path with its scheme; one without is on the ``default`` file system (``file:///``, ``hdfs://name:8020``)."""
    if _URI.match(path):
        return path
    scheme, _, authority = default.rstrip("/").partition("://")
    return f"{scheme}://{authority}{path}" if authority else f"{scheme.rstrip(':')}:{path}"


def default_fs(spark: SparkSession) -> str:
    """The session's default file system, such as ``file:///`` or ``hdfs://name:8020``."""
    return spark._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(spark._jsc.hadoopConfiguration()).toString()


def placement(spark: SparkSession, root: str | None = None) -> Callable[[str], str]:
    """A function for tasks that tells where an object of the store is: under ``root`` if given, else at its own URI."""
    default = default_fs(spark)
    return lambda uri: full_uri(rebase(uri, root), default)


def open_fs(uri: str):
    """A pyarrow filesystem and the path within it."""
    from pyarrow import fs

    m = _URI.match(uri)
    scheme, authority, path = (m.group(1).lower(), m.group(2) or "", m.group(3)) if m else ("file", "", uri)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    if scheme in ("s3", "s3a", "s3n"):
        return fs.S3FileSystem(), authority + path
    return fs.FileSystem.from_uri(uri)


def create_directories(df: DataFrame, column: str, report: str, root: str | None = None) -> DataFrame:
    """Create the directory named in ``column`` of every row, in parallel tasks.

    A path that the store refuses doesn't stop the others. Returns those paths and
    their errors (``path, error``), saved as Parquet at ``report``.
    """
    place = placement(df.sparkSession, root)

    def create(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            refused = []
            for value in batch["path"]:
                try:
                    fs, p = open_fs(place(value))
                    fs.create_dir(p, recursive=True)
                except (OSError, ValueError) as error:  # pyarrow's own errors are of these kinds
                    refused.append((value, str(error)))
            yield pd.DataFrame(refused, columns=["path", "error"])

    paths = df.select(F.col(column).alias("path")).where(F.col("path").isNotNull())
    paths.mapInPandas(create, "path string, error string").write.mode("overwrite").parquet(report)
    return df.sparkSession.read.parquet(report)
