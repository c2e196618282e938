"""General helpers for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match, or null if there is no match or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def as_int(text: ColumnOrName) -> Column:
    """Parse a signed 32-bit integer; placeholders such as ``?`` and ``1500?`` become null."""
    return F.when(
        is_full_match(text, r"\s*+[+-]?[0-9]++\s*+"), as_column(text).try_cast("int")
    )


def split_non_empty_lines(text: ColumnOrName) -> Column:
    """Split text into lines on LF only, dropping empty lines."""
    return F.array_remove(F.split(text, "\n"), "")


def strip_trailing_newline(text: ColumnOrName) -> Column:
    """Drop the final newline, e.g. because Spark's text writer appends one to every row."""
    return F.substring(
        as_column(text).cast("binary"), 1, F.octet_length(text) - 1
    ).cast("string")
