"""Digests of formatted conversations, to compare what a model will read with its source."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from keyflow.llm.chat_template import format_conversations, read_turns, unescape

COLUMNS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text, turns = row["formatted"], read_turns(row["formatted"])
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in row["loss_spans"])
            rows.append((row["conv_id"], len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                         hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        names = [c.split()[0] for c in COLUMNS.split(", ")]
        types = [pa.int64() if "long" in c else pa.string() for c in COLUMNS.split(", ")]
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` with the default template and read each conversation back from its output.

    Gives the number of turns, digests of all turns and of the text to learn, and lengths in characters.
    """
    return format_conversations(turns).mapInArrow(_digest, COLUMNS)
