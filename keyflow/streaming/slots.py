"""Slots of arrival time: a vehicle's messages in a micro-batch, cut so that tasks share those of a very busy one.

Each slot is summed up by itself. Only the sums go through the vehicle's state.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_US = 300_000_000


def slot(clock: str) -> Column:
    """The number of the slot that a timestamp column lies in."""
    return F.floor(F.unix_micros(clock) / SLOT_US)


def ordered_slots(batches: Iterable[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray] | None:
    """Rows ``plate, slot, u, msg_id, ...`` in order of plate, ``u`` and ``msg_id``, and where each plate's slots begin.

    None when there are no rows.
    """
    found = [batch for batch in batches if batch.num_rows]
    if not found:
        return None
    rows = pa.Table.from_batches(found).combine_chunks()
    plate = rows["plate"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort((rows["msg_id"].to_numpy(), rows["u"].to_numpy(), plate))
    plate, at = plate[order], rows["slot"].to_numpy()[order]
    begins = np.flatnonzero(np.concatenate(([True], (plate[1:] != plate[:-1]) | (at[1:] != at[:-1]))))
    return rows.take(order), begins
