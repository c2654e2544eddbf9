"""Append-once Parquet tables.

A table is a folder. Each attempt to append writes a new folder of its own,
``<table>/commit=<id>/try=<name>``, and is published by creating the empty file
``<table>/_published/<id>~<name>``. Readers see one published attempt of each commit, the first
by name. So a job or micro-batch that is repeated after a failure adds nothing twice,
half-written attempts are never read, and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def _published(spark: SparkSession, table: str) -> dict[str, str]:
    """Folders of the published attempts by commit id."""
    fs, folder = _fs_path(spark, f"{table.rstrip('/')}/_published")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return {commit: f"{table.rstrip('/')}/commit={commit}/try={attempt}"
            for commit, _, attempt in (name.rpartition("~") for name in sorted(names, reverse=True))}


def commit_count(spark: SparkSession, table: str) -> int:
    """How many commits of ``table`` are published."""
    return len(_published(spark, table))


def append_once(df: DataFrame, table: str, commit_id: str) -> bool:
    """Write ``df`` as commit ``commit_id`` of ``table`` unless that commit is already published.

    Returns True when this call published the commit. A repeated micro-batch is still
    computed, because Spark expects its state to be saved again.
    """
    spark = df.sparkSession
    if commit_id in _published(spark, table):
        df.write.format("noop").mode("overwrite").save()
        return False
    attempt = uuid.uuid4().hex
    df.write.parquet(f"{table.rstrip('/')}/commit={commit_id}/try={attempt}")
    fs, marker = _fs_path(spark, f"{table.rstrip('/')}/_published/{commit_id}~{attempt}")
    fs.create(marker, False).close()
    return True


def read_table(spark: SparkSession, table: str, schema: StructType | str, commit_id: str | None = None) -> DataFrame:
    """All published rows of ``table``, or those of one commit, with the given schema."""
    folders = _published(spark, table)
    paths = [path for commit, path in folders.items() if commit_id in (None, commit)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
