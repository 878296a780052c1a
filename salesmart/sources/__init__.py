"""Readers for the raw landing zone and writers for processed outputs."""

from salesmart.sources.raw import MissingColumnError, MissingTableError, read_kpi_catalog, read_raw, read_raw_star
from salesmart.sources.sinks import OutputStore, work_root

__all__ = [
    "MissingColumnError",
    "MissingTableError",
    "OutputStore",
    "read_kpi_catalog",
    "read_raw",
    "read_raw_star",
    "work_root",
]
