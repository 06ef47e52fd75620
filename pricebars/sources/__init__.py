"""Readers with explicit schemas, the keyed price store and external sinks."""

from pricebars.sources import schemas
from pricebars.sources.tables import (
    read_payloads,
    read_price_history,
    read_runs,
    read_table,
    read_watchlist,
    table_path,
)

__all__ = [
    "schemas",
    "read_payloads",
    "read_price_history",
    "read_runs",
    "read_table",
    "read_watchlist",
    "table_path",
]
