"""Readers and writers for the contact-centre exports."""

from switchboard.sources.tables import (
    CALLS_SCHEMA,
    STAFF_SCHEMA,
    read_calls,
    read_staff_export,
    read_table,
    write_table,
)

__all__ = [
    "CALLS_SCHEMA",
    "STAFF_SCHEMA",
    "read_calls",
    "read_staff_export",
    "read_table",
    "write_table",
]
