"""Readers and writers: parquet tables, raw text logs, CSV and pattern-loaded dimension files."""
from logbook.sources.patterns import read_airports_text, read_carriers_text
from logbook.sources.tables import flight_records, read_table

__all__ = [
    "flight_records",
    "read_airports_text",
    "read_carriers_text",
    "read_table",
]
