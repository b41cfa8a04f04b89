"""Reading crash tables and writing results."""

from crashlens.sources.tables import (
    csv_scan,
    load_crash_tables,
    read_table,
    read_tables,
    read_text_table,
)
from crashlens.sources.sinks import read_result, write_result
