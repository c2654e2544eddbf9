"""Per-key state carried across micro-batches, for folds Spark has no built-in for.

:func:`keyed_fold` wraps ``transformWithStateInPandas``: each key's state is
one struct in a ``ValueState``; every micro-batch hands the key's new rows,
sorted by ``order_by``, and the stored state to a step function, which returns
the new state and the output rows. State lives in the state store and is saved
with the query's checkpoint, so a restart resumes with it.

:func:`many_keys_fold` does the same for feeds with many keys. Calling Python and
the state store costs milliseconds each time, so keys are dealt to a fixed number of
groups, and each group's keys are folded in one call and kept in one state. Making
a DataFrame for each key takes as long, so a key's rows come and go as arrays.

Inside one micro-batch a key's rows are gathered and sorted in pandas, so a
batch must fit a key's new rows in memory; size triggers accordingly.
Across batches rows are taken in arrival order, so results equal the batch
job when the source delivers each key's rows in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, StructType

#: Groups that keys are dealt to. A checkpoint holds one state per group, so a running job must keep the number.
GROUPS = 256

Step = Callable[[tuple | None, pd.DataFrame, tuple], tuple[tuple | None, pd.DataFrame]]

#: Columns by name, each an array, or a list or tuple of values.
Columns = Mapping[str, Sequence]

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class _FoldProcessor(StatefulProcessor):
    def __init__(self, state_schema: StructType, order_by: Sequence[str], step: Step):
        self._schema = state_schema
        self._order = list(order_by)
        self._step = step

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState("fold", self._schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        if self._order:
            batch = batch.sort_values(self._order, kind="stable", ignore_index=True)
        current = tuple(self._state.get()) if self._state.exists() else None
        new_state, out = self._step(current, batch, tuple(key))
        if new_state is None:
            self._state.clear()
        else:
            self._state.update(tuple(new_state))
        if out is not None and len(out):
            yield out

    def close(self) -> None:
        pass


def use_rocksdb_state(spark) -> None:
    """Keep keyed state in RocksDB (off-heap, spills to disk) rather than on the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def keyed_fold(df: DataFrame, key: Sequence[str], order_by: Sequence[str], state_schema: StructType | str,
               step: Step, output_schema: StructType | str) -> DataFrame:
    """Fold each key's rows in ``order_by`` order with ``step``, keeping state across micro-batches.

    ``step(state, rows, key)`` receives the stored state tuple (None for a new
    key), the key's new rows as a sorted pandas DataFrame and the key tuple;
    it returns the state to store (None to drop it) and a pandas DataFrame of
    output rows matching ``output_schema``.
    """
    if isinstance(state_schema, str):
        state_schema = StructType.fromDDL(state_schema)
    use_rocksdb_state(df.sparkSession)
    processor = _FoldProcessor(state_schema, order_by, step)
    return df.groupBy(*key).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output_schema, outputMode="Append", timeMode="None")


def _end_to_end(parts: list[Sequence]) -> np.ndarray:
    # Not arrays of text, which would cut off null characters at its end.
    return np.concatenate([part if isinstance(part, np.ndarray) else np.asarray(part, dtype=object) for part in parts])


def many_keys_fold(df: DataFrame, key: Sequence[str], order_by: Sequence[str], state_schema: StructType | str,
                   step: Callable[[tuple | None, dict[str, np.ndarray], tuple], tuple[tuple | None, Columns | None]],
                   output_schema: str) -> DataFrame:
    """:func:`keyed_fold` for any number of keys: ``step`` is still called for one key at a time.

    It gets the key's rows as a dict of arrays, one for each column, and returns its output's columns
    in the same way; None stands for no rows.
    """
    key, names = list(key), StructType.fromDDL(output_schema).names
    if isinstance(state_schema, str):
        state_schema = StructType.fromDDL(state_schema)
    states = (StructType().add("keys", ArrayType(StructType([df.schema[k] for k in key])))
              .add("states", ArrayType(state_schema)))

    def fold_group(kept, rows: pd.DataFrame, group: tuple):
        known = {} if kept is None else dict(zip(map(tuple, kept[0]), map(tuple, kept[1])))
        codes = rows.groupby(key, sort=False, dropna=False).ngroup().to_numpy()
        by_key = np.argsort(codes, kind="stable")
        rows = rows.drop(columns="key_group").take(by_key)
        bounds = [0, *(np.flatnonzero(np.diff(codes[by_key])) + 1).tolist(), len(rows)]
        columns, found = {name: column.to_numpy() for name, column in rows.items()}, []
        for k, low, high in zip(rows[key].iloc[bounds[:-1]].itertuples(index=False, name=None), bounds, bounds[1:]):
            k = tuple(None if pd.isna(x) else x for x in k)
            state, out = step(known.get(k), {name: column[low:high] for name, column in columns.items()}, k)
            if state is None:
                known.pop(k, None)
            else:
                known[k] = tuple(state)
            if out is not None and len(out[names[0]]):
                found.append(out)
        frame = pd.DataFrame({name: _end_to_end([out[name] for out in found]) for name in names}) if found else None
        return (list(known), list(known.values())) if known else None, frame

    grouped = df.withColumn("key_group", F.pmod(F.xxhash64(*key), F.lit(GROUPS)))
    return keyed_fold(grouped, ["key_group"], order_by, states, fold_group, output_schema)


def keyed_values(df: DataFrame, key: Sequence[str], order_by: Sequence[str], values: str,
                 fn: Callable[[dict, dict[str, np.ndarray], tuple], Columns | None], output_schema: str) -> DataFrame:
    """Run user function ``fn(values, rows, key)`` over each key's rows in order.

    ``values`` declares the named values that a key keeps across rows, micro-batches and
    restarts. The function reads and sets them in its dict; those never set are missing.
    ``rows`` and the result hold the columns as in :func:`many_keys_fold`.
    """
    schema = StructType.fromDDL(values)

    def step(state, rows: dict[str, np.ndarray], key: tuple):
        kept = {} if state is None else {n: v for n, v in zip(schema.names, state) if v is not None}
        out = fn(kept, rows, key)
        return tuple(kept.get(n) for n in schema.names), out

    return many_keys_fold(df, key, order_by, schema, step, output_schema)


def read_keyed_values(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Each key with its values, as the query that keeps ``checkpoint_dir`` last saved them."""
    state = spark.read.format("statestore").option("stateVarName", "fold").load(checkpoint_dir)
    return state.select(F.explode(F.arrays_zip("value.keys", "value.states")).alias("kept")).select("kept.keys.*", "kept.states.*")
