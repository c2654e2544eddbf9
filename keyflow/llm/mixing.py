"""Mix sources to target weights by Poisson replication.

Each document appears a Poisson-distributed number of times whose mean is the repetition
rate that takes its source to the target weight. The draw is a hash of the document, so a
recomputed task gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import materialize, work_dir


def uniform(*columns: str | Column) -> Column:
    """A hash of ``columns`` as a number from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.7) -> DataFrame:
    """``source, rate`` for every source: how often its documents should appear on average.

    Target shares follow ``weights`` by source (0 where a source is missing), or else the
    sources' sizes in characters to ``power``, which lifts small sources. The mix is as large
    as ``docs``. Documents without a source are a source of their own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + 1).cast("double").alias("size"))
    if weights is None:
        target = F.pow("size", F.lit(power))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in pair]
        target = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(0.0)) if pairs else F.lit(0.0)
    aimed = sizes.withColumn("target", target)
    totals = F.broadcast(aimed.agg(F.sum("size").alias("whole"), F.sum("target").alias("targets")))
    rate = F.when(F.col("targets") > 0, F.col("target") / F.col("targets") * F.col("whole") / F.col("size"))
    return aimed.crossJoin(totals).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _cumulative(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, ... up to far beyond the mean.

    Terms start at the logarithm of the first, so a high rate does not underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), last), start, lambda s, k: F.struct(
        (s["log"] + F.log(rate) - F.log(k)).alias("log"),
        F.array_append(s["sums"], F.element_at(s["sums"], -1) + F.exp(s["log"] + F.log(rate) - F.log(k))).alias("sums")),
        lambda s: s["sums"])


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.7, seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated to its source's target, shuffled over all partitions, plus ``copy`` from 0.

    Rows with equal ``doc_id`` and text get equal draws. Null texts count as empty and stay
    in the mix; an empty table gives an empty result. A column ``copy`` of ``docs`` is replaced.
    """
    # As a written table its size is known before the join, so Spark need not shuffle texts by source.
    sums = materialize(repetition_rates(docs, weights, power).select(
        F.col("source").alias("mixed_source"), F.when(F.col("rate") > 0, _cumulative(F.col("rate"))).alias("mixed_sums")),
        work_dir(docs.sparkSession, "rates"))
    drawn = docs.select(F.struct("*").alias("row")).join(sums, F.col("row.source").eqNullSafe(F.col("mixed_source")))
    count = F.size(F.filter("mixed_sums", lambda p: p <= uniform(F.lit(seed), "row.doc_id", "row.text")))
    order = F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy")
    return (drawn.select("row", F.when(F.col("mixed_sums").isNull(), 0).otherwise(count).alias("copies")).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
            .withColumn("place", order).repartition("place").sortWithinPartitions("place")
            .select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "copy"), "copy"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` mixed so that small sources weigh more."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
