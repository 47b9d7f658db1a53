"""Table and stream sources with declared schemas."""

from candlewick.sources.tables import (
    read_table, read_raw_table, tick_messages, raw_ticks, trade_prints, instruments, table_path,
)

__all__ = [
    "read_table", "read_raw_table", "tick_messages", "raw_ticks", "trade_prints", "instruments", "table_path",
    
    
]
