"""Stateful per-key alarm rules with cooldowns, evaluated in one keyed pass.

A rule turns rows into *candidates*; a candidate *fires* when its key has not
fired that rule before, or when its clock is at least ``cooldown_ms`` after the
last time the rule fired for the key. Suppressed candidates change nothing and
rows that are not candidates do not clear the cooldown. A rule with
``every_nth`` counts unbroken runs of matching rows per key and makes a
candidate of every n-th row of a run; any other row of the key ends the run,
and the counter restarts after each n-th row whether or not it fires.

The cooldown is a sequential fold: whether a candidate fires depends on the
last one that fired. So that no task takes a busy key's whole history, a key is
cut into segments of ``SEGMENT_MS`` and folded in three steps:

1. each segment lists its candidates and sums up what it
   does: for every clock from which a rule may fire again, which candidate fires last;
2. per key and rule, those short summaries are walked in order of time, which
   gives the state that each segment starts from;
3. every segment's candidates are fired from that state.

Only ``(key, clock, tiebreak, mask)`` is shuffled, where ``mask`` holds one bit per rule.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALARM_SCHEMA = "plate string, alarm_type string, timestamp bigint"

_LONGS = pa.list_(pa.int64())
_SUMMARY = pa.schema([("k", pa.string()), ("segment", pa.int64()), ("rule", pa.int32()), ("entry", pa.int32()), ("leaves", pa.int32()),
                      ("times", _LONGS), ("until", _LONGS), ("exits", _LONGS)])

#: Length of the segments that a key's history is cut into.
SEGMENT_MS = 900_000


@dataclass(frozen=True)
class Rule:
    """One alarm rule.

    ``condition`` is a boolean Column over the input rows (null counts as false).
    ``every_nth`` makes the rule fire on every n-th row of each unbroken run of
    rows meeting the condition, instead of on every such row.
    """

    alarm_type: str
    condition: Column
    cooldown_ms: int
    every_nth: int | None = None
    message: str = ""


def _streak_candidates(cond: np.ndarray, carry: int, nth: int) -> tuple[np.ndarray, int]:
    """Candidates at positions nth, 2*nth, ... of each run of True, and the counter after the rows.

    ``carry`` is the run counter left by earlier rows of the same key.
    """
    csum = np.cumsum(cond)
    base = np.maximum.accumulate(np.where(cond, 0, csum))
    pos = csum - base
    leading = np.cumsum(~cond) == 0
    pos = pos + np.where(leading & cond, carry, 0)
    cand = cond & (pos % nth == 0)
    exit_counter = int(pos[-1] % nth) if len(cond) and cond[-1] else 0
    return cand, exit_counter


def _cooldown_chain(times: np.ndarray, last: int | None, cooldown: int) -> tuple[list[int], int | None]:
    """Fired clocks among sorted candidate clocks, given the last fired clock (None: never fired)."""
    if cooldown <= 0:
        fired = [int(x) for x in times]
        return fired, (fired[-1] if fired else last)
    i = 0 if last is None else int(np.searchsorted(times, last + cooldown, side="left"))
    fired: list[int] = []
    n = len(times)
    while i < n:
        last = int(times[i])
        fired.append(last)
        i = int(np.searchsorted(times, last + cooldown, side="left"))
    return fired, last


def fold_key(clock_ms: np.ndarray, bits: Sequence[np.ndarray], specs: Sequence[tuple[str, int, int]],
             counters: list[int], last: list[int | None]) -> list[tuple[str, int]]:
    """Run all rules over one key's rows (in order), updating ``counters`` and ``last`` in place.

    Returns the fired ``(alarm_type, clock_ms)`` pairs.
    """
    fired_all: list[tuple[str, int]] = []
    for r, (alarm_type, cooldown, nth) in enumerate(specs):
        cond = bits[r]
        if nth:
            cand, counters[r] = _streak_candidates(cond, counters[r], nth)
        else:
            cand = cond
        if not cand.any():
            continue
        fired, last[r] = _cooldown_chain(clock_ms[cand], last[r], cooldown)
        fired_all.extend((alarm_type, t) for t in fired)
    return fired_all


def mask_bits(mask: np.ndarray, n_rules: int) -> list[np.ndarray]:
    return [(mask >> r) & 1 == 1 for r in range(n_rules)]


def _last_fired(times: np.ndarray, cooldown: int) -> np.ndarray:
    """For each candidate clock, the last one that fires when this one fires."""
    own = np.arange(len(times))
    follower = np.maximum(np.searchsorted(times, times + cooldown), own + 1)
    follower = np.where(follower < len(times), follower, own)
    while (follower[follower] != follower).any():
        follower = follower[follower]
    return times[follower]


def _sum_up_segments(batches: Iterator[pa.RecordBatch], specs: Sequence[tuple[str, int, int]]) -> Iterator[pa.RecordBatch]:
    """``_sum_up_segment`` for each segment in rows sorted by key and time; only an unfinished one is held back."""
    held = None
    for batch in chain(batches, [None]):
        tables = [x for x in (held, batch and pa.table(batch)) if x]
        if not tables:
            continue
        rows = pa.concat_tables(tables).combine_chunks()
        keys, columns = rows["k"].combine_chunks(), [rows[c].to_numpy() for c in ("segment", "u", "mask")]
        codes = keys.chunk(0) if isinstance(keys, pa.ChunkedArray) else keys
        codes = codes.dictionary_encode(null_encoding="encode").indices.to_numpy()
        new = (codes[1:] != codes[:-1]) | (columns[0][1:] != columns[0][:-1])
        bounds = [0, *(np.flatnonzero(new) + 1).tolist(), *([len(rows)] if batch is None else [])]
        found = [row for low, high in zip(bounds, bounds[1:])
                 for row in _sum_up_segment(keys[low].as_py(), *(c[low:high] for c in columns), specs)]
        held = rows.slice(bounds[-1]) if batch is not None else None
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _SUMMARY.types)], schema=_SUMMARY)


def _sum_up_segment(key: str, segment: np.ndarray, clock: np.ndarray, mask: np.ndarray,
                    specs: Sequence[tuple[str, int, int]]) -> list[tuple]:
    """Candidates and summary of one key's segment, per rule and run counter on entry.

    A rule that may fire from clock ``c`` on fires last at ``exits[i]``, where ``until[i]``
    is the first of ``until`` not below ``c``; beyond them it does not fire.
    """
    segment, clock = int(segment[0]), clock // 1000
    rows = []
    for r, cond in enumerate(mask_bits(mask, len(specs))):
        _, cooldown, nth = specs[r]
        for entry in range(nth or 1):
            candidate, leaves = _streak_candidates(cond, entry, nth) if nth else (cond, 0)
            times = clock[candidate]
            if not nth and not len(times):
                continue
            # Earlier segments' cooldowns reach no further than this.
            reach = np.searchsorted(times, segment * SEGMENT_MS + cooldown) + 1
            until, exits = times[:reach], _last_fired(times, cooldown)[:reach]
            ends = np.append(exits[1:] != exits[:-1], True)[:len(exits)]
            rows.append((key, segment, r, entry, leaves, times, until[ends], exits[ends]))
    return rows


def _enter_segments(batches: Iterator[pa.RecordBatch], specs: Sequence[tuple[str, int, int]]) -> Iterator[pa.RecordBatch]:
    """The run counter and last fired clock with which a key and rule enters each segment; rows come in that order."""
    group, counter, last, done = None, 0, None, None
    for batch in batches:
        found = []
        names = [batch[c].to_pylist() for c in ("k", "rule", "segment", "entry", "leaves")]
        for at, (k, rule, segment, entry, leaves) in enumerate(zip(*names)):
            if group != (k, rule):
                group, counter, last, done = (k, rule), 0, None, None
            if segment == done or entry != counter:
                continue
            found.append((at, last))
            until = batch["until"][at].values.to_numpy()
            i = 0 if last is None else int(np.searchsorted(until, last + specs[rule][1]))
            if i < len(until):
                last = batch["exits"][at].values[i].as_py()
            counter, done = leaves, segment
        rows = batch.select(["k", "segment", "rule", "entry"]).take(pa.array([at for at, _ in found], pa.int64()))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([last for _, last in found], pa.int64())], [*rows.schema.names, "last"])


def _fire(batches: Iterator[pd.DataFrame], specs: Sequence[tuple[str, int, int]]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        fired = [(k, specs[r][0], t) for k, r, times, last in zip(pdf["k"], pdf["rule"], pdf["times"], pdf["last"])
                 for t in _cooldown_chain(times, None if pd.isna(last) else int(last), specs[r][1])[0]]
        yield pd.DataFrame(fired, columns=["plate", "alarm_type", "timestamp"])


def rule_mask(rules: Sequence[Rule]) -> Column:
    """One int per row with bit i set when rule i's condition holds."""
    mask = F.lit(0)
    for bit, rule in enumerate(rules):
        mask = mask + F.when(F.coalesce(rule.condition, F.lit(False)), F.lit(1 << bit)).otherwise(F.lit(0))
    return mask.cast("int")


def rule_specs(rules: Sequence[Rule]) -> list[tuple[str, int, int]]:
    return [(r.alarm_type, int(r.cooldown_ms), int(r.every_nth or 0)) for r in rules]


def detect(df: DataFrame, rules: Sequence[Rule], key: str = "plate", clock: str = "received_at",
           tiebreak: str = "msg_id") -> DataFrame:
    """Fired alarms ``(plate, alarm_type, timestamp)`` of ``rules`` over ``df``.

    ``clock`` is a timestamp column. Each key's rows are taken in
    ``(clock, tiebreak)`` order; cooldowns compare whole epoch milliseconds
    of the clock, truncated, and ``timestamp`` is that millisecond value.
    Rows without a clock are left out. No task takes more than a segment of a key's rows.
    """
    if not rules:
        raise ValueError("detect needs at least one rule")
    narrow = df.select(F.col(key).alias("k"), F.unix_micros(F.col(clock)).alias("u"),
                       F.col(tiebreak).alias("o"), rule_mask(rules).alias("mask"))
    if not any(rule.every_nth for rule in rules):
        # Without run-counting rules only candidate rows matter; drop the rest
        # before the shuffle.
        narrow = narrow.where(F.col("mask") != 0)
    specs = rule_specs(rules)
    segment = F.floor(F.col("u") / F.lit(1000 * SEGMENT_MS)).alias("segment")
    # A fixed number of partitions: the folding takes far longer than the size of its rows suggests.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = (narrow.where("u IS NOT NULL").select("*", segment).repartition(tasks, "k", "segment")
                .sortWithinPartitions("k", "segment", "u", "o")
                .mapInArrow(lambda batches: _sum_up_segments(batches, specs),
                            "k string, segment long, rule int, entry int, leaves int, "
                            "times array<long>, until array<long>, exits array<long>"))
    entries = (segments.drop("times").repartition("k", "rule").sortWithinPartitions("k", "rule", "segment", "entry")
               .mapInArrow(lambda batches: _enter_segments(batches, specs), "k string, segment long, rule int, entry int, last long"))
    s, e = segments.where(F.size("times") > 0).alias("s"), entries.alias("e")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ("k", "segment", "rule", "entry")]
    return s.join(e, same).select("s.k", "s.rule", "times", "last").mapInPandas(lambda it: _fire(it, specs), ALARM_SCHEMA)
