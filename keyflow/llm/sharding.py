"""Shards by jump consistent hashing: no ring table, and appended shards take only what they need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of a shard that are numbered on their own.
SLOT_PARTS = 4096


def jump_shard(key: str | Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key.

    From shard ``b`` a key jumps ahead to ``(b + 1) / u``, with ``u`` a uniform hash of the key and
    ``b``, until that leaves the range. About ``ln(shards)`` jumps are needed; 200 are allowed for.
    """
    def jump(state: Column, _: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(float(1 << 53))
        ahead = F.least(F.floor((state["next"] + 1) / u), F.lit(shards)).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), ahead.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, 200))), start, jump, lambda s: s["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``doc_id`` and the number of shards alone decide the shard (law ``key``), and ``grown_shard``
    is the one with a shard more. ``slot`` numbers the rows of a shard from 0 without gaps.
    ``size`` is the UTF-8 length of the text plus 1; a null text counts as empty. Rows with a
    null ``doc_id`` share one shard, and repeated rows get a slot each.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("key").alias("law"), jump_shard("doc_id", shards).alias("shard"),
                         jump_shard("doc_id", shards + 1).alias("grown_shard"),
                         F.pmod(F.xxhash64("doc_id", F.crc32(text)), F.lit(SLOT_PARTS)).cast("int").alias("part"))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    starts = counts.selectExpr("shard", "part", "coalesce(sum(n) OVER (PARTITION BY shard ORDER BY part "
                               "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start")
    numbered = placed.selectExpr("*", "row_number() OVER (PARTITION BY shard, part ORDER BY doc_id, text_crc32, size) - 1 AS at")
    return numbered.join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("start") + F.col("at")).cast("long").alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write ``docs`` to a new folder ``path`` with one subfolder for each shard; a column ``shard`` of ``docs`` is replaced."""
    docs.withColumn("shard", jump_shard("doc_id", shards)).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every row of ``documents`` for eight shards."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
