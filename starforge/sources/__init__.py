"""Operational sources: declared schemas, readers and change-extract reduction."""

from starforge.sources.operational import (
    Sources,
    conform,
    latest_rentals,
    latest_version,
    payments_per_rental,
    read_source,
    read_sources,
    unique_payments,
)
from starforge.sources.schemas import SOURCE_SCHEMAS

__all__ = [
    "SOURCE_SCHEMAS",
    "Sources",
    "conform",
    "latest_rentals",
    "latest_version",
    "payments_per_rental",
    "read_source",
    "read_sources",
    "unique_payments",
]
