"""Session-level helpers: shared work folders and partition sizing.

Jobs that cut lineage or stage output write under the folder the cluster names
in ``spark.checkpoint.dir``. That folder must be shared storage visible to all
executors, so nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job that needs shared scratch space
    must not silently pick a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for staged output")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, name: str, given: str | None) -> str:
    """``given`` when set, else a fresh run folder for ``name`` under the checkpoint root."""
    return given if given else work_dir(spark, name)


def materialize(df, path: str):
    """Write ``df`` as Parquet to ``path`` and read it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
