"""Readers for the stored tables and the delivered trip files."""

from ridelens.sources.tables import (
    read_landing_files,
    read_load_journal,
    read_panel_requests,
    read_ride_landing,
    read_ride_mart,
    read_table,
)

__all__ = [
    "read_landing_files",
    "read_load_journal",
    "read_panel_requests",
    "read_ride_landing",
    "read_ride_mart",
    "read_table",
]
