"""Structured Streaming jobs: order lines, daily totals and customer history.

Every job keeps its progress in a checkpoint folder and its output in a
durable sink, so it can be stopped and restarted without losing or
repeating rows.  Deduplication state lives in the state store; on large
clusters configure the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that state spills to
local disk instead of executor memory.
"""

from shopmarts.streaming.daily import read_daily_totals, start_orders_daily_stream
from shopmarts.streaming.history import read_history, start_history_stream

__all__ = [
    "read_daily_totals",
    "read_history",
    "start_history_stream",
    "start_orders_daily_stream",
]
