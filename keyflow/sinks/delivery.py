"""Deliveries of Parquet files to a folder outside the job, each visible whole or not at all.

Tasks write their rows to new files in ``<folder>/parts``. Only when all tasks are done does one list of the files
appear as ``<folder>/delivered/<name>.json``, and readers take the files on that list. A task that fails removes
its file; those of lost executors are on no list. So a retried task leaves each of its rows once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from keyflow.sources.folders import arrow_files


@dataclass
class Part(WriterCommitMessage):
    """The file that a task wrote; none for a task without rows."""
    file: str | None


class PartWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, name: str, schema: StructType):
        self.folder, self.name, self.schema = folder, name, schema.json()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Part:
        files, root = arrow_files(self.folder)
        file, out = f"parts/{uuid.uuid4().hex}.parquet", None
        try:
            for batch in iterator:
                if out is None and batch.num_rows:
                    files.create_dir(f"{root}/parts")
                    out = pq.ParquetWriter(f"{root}/{file}", batch.schema, filesystem=files)
                if batch.num_rows:
                    out.write_batch(batch)
            if out is not None:
                out.close()
        except BaseException:
            if out is not None:
                out.close()
                files.delete_file(f"{root}/{file}")
            raise
        return Part(file if out is not None else None)

    def commit(self, messages: list[Part | None]) -> None:
        files, root = arrow_files(self.folder)
        files.create_dir(f"{root}/delivered")
        draft = f"{root}/delivered/.{uuid.uuid4().hex}"
        with files.open_output_stream(draft) as out:
            out.write(json.dumps({"schema": self.schema, "files": [m.file for m in messages if m and m.file]}).encode())
        files.move(draft, f"{root}/delivered/{self.name}.json")

    def abort(self, messages: list[Part | None]) -> None:
        files, root = arrow_files(self.folder)
        for message in messages:
            if message and message.file:
                files.delete_file(f"{root}/{message.file}")


class WholeDelivery(DataSource):
    """Spark data source ``whole_delivery`` with the options ``path`` and ``delivery``; for writing only."""

    @classmethod
    def name(cls) -> str:
        return "whole_delivery"

    def writer(self, schema: StructType, overwrite: bool) -> PartWriter:
        return PartWriter(self.options["path"], self.options["delivery"], schema)


def _listed(folder: str, name: str) -> dict | None:
    """The schema and files of a delivery, or None while it isn't complete."""
    files, root = arrow_files(folder)
    path = f"{root}/delivered/{name}.json"
    if files.get_file_info(path).type == pyarrow.fs.FileType.NotFound:
        return None
    with files.open_input_stream(path) as found:
        return json.loads(found.read())


def deliver_whole(df: DataFrame, folder: str, name: str) -> bool:
    """Deliver all rows of ``df`` as ``name``; False if that delivery is complete already and stays as it is."""
    if _listed(folder, name) is not None:
        return False
    df.sparkSession.dataSource.register(WholeDelivery)
    df.write.format("whole_delivery").option("delivery", name).mode("append").save(folder)
    return True


def read_delivery(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows of a complete delivery."""
    found = _listed(folder, name)
    if found is None:
        raise FileNotFoundError(f"{folder} holds no complete delivery {name}")
    schema = StructType.fromJson(json.loads(found["schema"]))
    files = [f"{folder}/{file}" for file in found["files"]]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
