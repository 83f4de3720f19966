"""Readers and writers for the raw and intermediate layers."""

from mallscope.sources.csv import csv_scan, csv_sink
from mallscope.sources.layers import (
    latest_version,
    publish_table,
    read_intermediate,
)
from mallscope.sources.raw import read_raw, read_raw_tables

__all__ = [
    "csv_scan",
    "csv_sink",
    "latest_version",
    "publish_table",
    "read_intermediate",
    "read_raw",
    "read_raw_tables",
]
