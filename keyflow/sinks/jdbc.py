"""Append DataFrames to database tables over JDBC in small batches, with retries.

Each task opens its own connection and inserts in batches of ``batch_rows``
(Spark's ``batchsize``). A failed task is retried by Spark; on top of that the
whole append is retried up to ``retries`` times. Delivery is at-least-once: a
retried append may repeat rows unless the table has a unique key.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame


def jdbc_options(url: str, table: str, properties: dict, batch_rows: int = 10) -> dict:
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_rows)}
    opts.update({k: str(v) for k, v in properties.items()})
    return opts


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch_rows: int = 10,
               retries: int = 3, backoff_s: float = 0.2) -> None:
    """Append ``df`` to ``table``; flushes every ``batch_rows`` rows; retries a failed append."""
    opts = jdbc_options(url, table, properties, batch_rows)
    for attempt in range(retries + 1):
        try:
            df.write.format("jdbc").options(**opts).mode("append").save()
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_s * (attempt + 1))
