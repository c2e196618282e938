"""Helpers for ``yyyy-MM`` months, the granularity of dump ingestion and table overwrites."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"

# Fallback partition value for stored rows that have no month.
UNKNOWN_MONTH = "other"


def validate_months(months: Iterable[str]) -> list[str]:
    """Return the sorted distinct months. Raise ``ValueError`` if any is not ``yyyy-MM``."""
    months = list(months)
    for month in months:
        if not isinstance(month, str) or not re.fullmatch(MONTH_PATTERN, month):
            raise ValueError(f"expected a month such as '2024-03', got {month!r}")
    return sorted(set(months))


def collect_distinct_months(df: DataFrame, column: str = "file_month") -> list[str]:
    """Return the sorted distinct months in ``df``. Their low cardinality makes collecting safe."""
    return sorted(month for (month,) in df.select(column).distinct().collect())
