"""Log files appear whole or not at all, whatever stops the job, on the file system that Spark would use."""

import pytest
from eventlake.sources import store


def rows(spark, base, text="x", segments=3):
    """Made-up log lines: two logs with a few lines in each segment."""
    data = [(f"r{r}", "app", None, 10 * s + i, s, f'{{"Event":"{text}é","n":{i}}}', r == 0, f"{base}/r{r}/") for r in range(2) for s in range(1, segments + 1) for i in range(4)]
    schema = "run_id string, app_id string, attempt_id string, seq long, segment int, payload string, is_complete boolean, run_dir string"
    return spark.createDataFrame(data, schema).repartition(3)


def visible(folder):
    """Every file that a reader may take, with its text."""
    return {str(p.relative_to(folder)): p.read_text() for p in folder.rglob("*") if p.is_file() and not p.name.startswith(("_", "."))}


class Stopping:
    """A file system that stops after some changes."""

    def __init__(self, fs, changes):
        self.fs, self.left = fs, changes

    def __getattr__(self, name):
        if name in ("move", "delete_file", "open_output_stream"):
            if self.left == 0:
                raise InterruptedError
            self.left -= 1
        return getattr(self.fs, name)


def test_paths_are_found_where_spark_finds_them(spark):
    assert store.full_uri("/x/y", "hdfs://name:8020") == "hdfs://name:8020/x/y"
    assert store.full_uri("/x/y", "file:///") == "file:/x/y"
    assert store.full_uri("s3a://b/x", "hdfs://name:8020") == "s3a://b/x"
    conf = spark._jsc.hadoopConfiguration()
    usual = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "s3a://bucket")
    try:
        assert store.placement(spark)("/logs/r1") == "s3a://bucket/logs/r1"
        assert store.placement(spark, "/root")("hdfs://n/x") == "s3a://bucket/root/hdfs/n/x"
    finally:
        conf.set("fs.defaultFS", usual)
    fs, path = store.open_fs("s3a://bucket/logs/r1")
    assert (fs.type_name, path) == ("s3", "bucket/logs/r1")


def test_refused_directories_are_reported(spark, tmp_path):
    (tmp_path / "file").write_text("")
    paths = spark.createDataFrame([(f"{tmp_path}/a/b",), (f"{tmp_path}/file/c",), (None,)], "d string")
    refused = store.create_directories(paths, "d", str(tmp_path / "report")).collect()
    assert [r.path for r in refused] == [f"{tmp_path}/file/c"] and refused[0].error
    assert (tmp_path / "a/b").is_dir()
