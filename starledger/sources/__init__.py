"""Sources and sinks: raw text tables, delimited files, lookups, layer tables and the date spine."""

from starledger.sources.calendar import date_spine
from starledger.sources.delimited import csv_text_ingest, write_delimited_text
from starledger.sources.layers import LayerStore, write_table
from starledger.sources.lookups import LOOKUP_TABLES, lookup_load, lookup_union
from starledger.sources.raw import LOOKUP_NAMES, RAW_TABLE_NAMES, read_named_tables, read_table

__all__ = [
    "LOOKUP_NAMES",
    "LOOKUP_TABLES",
    "LayerStore",
    "RAW_TABLE_NAMES",
    "csv_text_ingest",
    "date_spine",
    "lookup_load",
    "lookup_union",
    "read_named_tables",
    "read_table",
    "write_delimited_text",
    "write_table",
]
