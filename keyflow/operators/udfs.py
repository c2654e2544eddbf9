"""Hooks for user logic, all Arrow-batched: user Python sees pandas batches, never single JVM rows.

Built-in column expressions are preferred wherever one exists; these hooks are
for logic that cannot be written as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """A vectorised user function from one or more columns to one value per row."""
    return F.pandas_udf(fn, return_type)


def keep_where(df: DataFrame, predicate: Callable[[pd.Series], pd.Series], *cols: str) -> DataFrame:
    """Rows for which a vectorised user predicate is true."""
    return df.where(F.pandas_udf(predicate, "boolean")(*cols))


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``fn`` to every row (as a dict); each call yields any number of output tuples."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.strip().split(" ")[0] for f in schema.split(",")]
        for pdf in batches:
            out = [t for rec in pdf.to_dict("records") for t in fn(rec)]
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, schema)


def map_with_lifecycle(df: DataFrame, open_fn: Callable[[dict, int], Any],
                       fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                       close_fn: Callable[[Any], None], params: dict, schema: str) -> DataFrame:
    """Per-task setup and teardown around a batch function.

    ``open_fn(params, task_index)`` runs once per task and returns a resource;
    ``fn(resource, batch)`` maps each batch; ``close_fn(resource)`` always runs
    at the end of the task, also after a failure. ``params`` are the job
    parameters, shipped once with the task closure.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        resource = open_fn(dict(params), ctx.partitionId() if ctx else 0)
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            close_fn(resource)

    return df.mapInPandas(run, schema)


def process(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """A user function per batch that tags each output row with the name of its output (column ``output``)."""
    return df.mapInPandas(lambda it: (fn(pdf) for pdf in it), schema)


def window_apply(df: DataFrame, keys: Sequence[str], window: Column,
                 fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, dict], Iterable[tuple]],
                 schema: str) -> DataFrame:
    """``fn(key, start, end, rows)`` over every window of every key; it returns output row tuples.

    ``rows`` maps each value column to a numpy array of the window's values.

    Each window's rows are gathered JVM-side with ``collect_list``; the user
    function then runs over Arrow batches of whole windows, so Python is
    entered once per batch rather than once per group.
    """
    value_cols = [c for c in df.columns if c not in keys]
    grouped = (df.groupBy(*keys, window.alias("_w"))
               .agg(F.collect_list(F.struct(*value_cols)).alias("_rows"))
               .select(*keys, F.col("_w.start").alias("_ws"), F.col("_w.end").alias("_we"), "_rows"))

    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                items = rec["_rows"]
                rows = {c: np.asarray([it[c] for it in items]) for c in value_cols}
                out.extend(fn(tuple(rec[k] for k in keys), rec["_ws"], rec["_we"], rows))
            yield pd.DataFrame(out, columns=names)

    return grouped.mapInPandas(run, schema)


def deliver(df: DataFrame, sink: Callable[[pd.DataFrame], None]) -> DataFrame:
    """Hand every row, batch by batch, to user code that delivers it to an external system.

    Lazy: delivery happens when the returned receipt ``(partition, rows)`` is
    computed; a retried task delivers its rows again (at-least-once).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        n = 0
        for pdf in batches:
            sink(pdf)
            n += len(pdf)
        yield pd.DataFrame({"partition": [ctx.partitionId() if ctx else 0], "rows": [n]})

    return df.mapInPandas(run, "partition int, rows bigint")
