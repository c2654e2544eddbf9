"""Vehicle alarm rules over a live telemetry stream.

Each plate's rule state (warning run counters and last fired time per rule)
is kept in keyed state, so results do not depend on where micro-batches are
cut. Fired alarms are appended to the alarms table once per micro-batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.alarms import ALARM_SCHEMA, Rule, fold_key, mask_bits, rule_mask, rule_specs
from keyflow.plans.vehicle import parse_telemetry, vehicle_rules
from keyflow.streaming.keyed_state import many_keys_fold
from keyflow.streaming.sinks import start_table_sink


def _state_ddl(n_rules: int) -> str:
    return ", ".join(f"c{r} int, l{r} bigint" for r in range(n_rules))


def stream_alarms(telemetry: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Fired alarms ``(plate, alarm_type, timestamp)`` over a stream of parsed telemetry."""
    rules = rules or vehicle_rules()
    specs = rule_specs(rules)
    n_rules = len(specs)
    narrow = telemetry.select("plate", F.unix_micros("received_at").alias("u"), F.col("msg_id").alias("o"),
                              rule_mask(rules).alias("mask"))

    def step(state, rows: dict[str, np.ndarray], key):
        counters = [0] * n_rules if state is None else [state[2 * r] for r in range(n_rules)]
        last = [None] * n_rules if state is None else [state[2 * r + 1] for r in range(n_rules)]
        clock = np.floor_divide(rows["u"], 1000)
        bits = mask_bits(rows["mask"].astype(np.int64), n_rules)
        fired = fold_key(clock, bits, specs, counters, last)
        new_state = tuple(v for r in range(n_rules) for v in (counters[r], last[r]))
        return new_state, {"plate": [key[0]] * len(fired), "alarm_type": [a for a, _ in fired], "timestamp": [t for _, t in fired]}

    return many_keys_fold(narrow, ["plate"], ["u", "o"], _state_ddl(n_rules), step, ALARM_SCHEMA)


def start_vehicle_alarms(feed_stream: DataFrame, alarms_table: str, checkpoint_dir: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Parse the raw telemetry stream, run the six rules and append alarms to ``alarms_table``.

    Rows go ``plate, alarm_type, created_at`` into the table, one commit per micro-batch.
    """
    alarms = stream_alarms(parse_telemetry(feed_stream))
    rows = alarms.select("plate", "alarm_type", F.timestamp_millis("timestamp").alias("created_at"))
    return start_table_sink(rows, alarms_table, checkpoint_dir, trigger)
