"""Where jobs keep intermediate tables, and how they cut long lineages.

Jobs that write intermediate results or checkpoint use the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local session that leaves it
unset gets a temporary folder of its own.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Folders this process created with new_work_dir; only files under them may be replaced.
_CREATED: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a temporary folder."""
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if context.getCheckpointDir() is None:
        if not configured and not re.match(r"local(\[|\Z)", context.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="eventlake-"))
    return configured or context.getCheckpointDir()


def _plain(path: str) -> str:
    """A path or URI in one spelling, so that two names of a folder compare equal."""
    scheme, colon, rest = path.rpartition(":")
    rest = re.sub(r"\A/+", "//" if colon and scheme != "file" and rest.startswith("//") else "/", rest)
    return ("" if scheme in ("", "file") else f"{scheme}:") + os.path.normpath(rest)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the shared folder for one job's output."""
    path = os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    _CREATED.add(_plain(path))
    return path


def created_here(path: str) -> bool:
    """True when ``path`` lies in a folder this process created with ``new_work_dir``."""
    p = _plain(path)
    return any(p == c or p.startswith(c + "/") for c in _CREATED)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared checkpoint folder (reliable, survives lost executors)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as Parquet to the shared folder, once, and read it back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
