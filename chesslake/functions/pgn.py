"""Parsing and serialization of individual PGN records.

A record spans from a line that starts with ``[Event `` to the next such line. The parsing
functions expect carriage returns to have been stripped.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from chesslake.functions.text import (
    ColumnOrName,
    regexp_extract_or_null,
    split_non_empty_lines,
)
from chesslake.schemas import GAME_TAGS

RECORD_START = "[Event "
RECORD_BOUNDARY = "\n" + RECORD_START
# Matches the start of a record in text that may still contain carriage returns.
CR_TOLERANT_START_PATTERN = "\r*".join(["", *map(re.escape, RECORD_START)])
# A record must fit in a single row. Oversized records fail the job rather than being truncated.
MAX_RECORD_BYTES = 1 << 30
RECORD_TOO_LARGE_MESSAGE = "a record is too large for a row"

# Columns in the order their tags are exported.
_EXPORT_ORDER = (
    "event_name",
    "site",
    "white",
    "black",
    "game_result",
    "utc_date",
    "white_elo",
    "black_elo",
    "white_rating_diff",
    "black_rating_diff",
    "white_title",
    "black_title",
    "eco",
    "opening",
    "time_control",
    "termination",
)


def strip_carriage_returns(text: Column) -> Column:
    """Remove carriage returns. A single-character split is much faster than ``replace``."""
    return F.when(text.contains("\r"), F.array_join(F.split(text, "\r"), "")).otherwise(
        text
    )


def split_on_record_boundary(text: Column) -> Column:
    """Split text on :data:`RECORD_BOUNDARY`, dropping the delimiter.

    Element 0 is the text before the first record, prefixed with a newline unless it is empty.
    """
    return F.split(F.concat(F.lit("\n"), text), re.escape(RECORD_BOUNDARY))


def header(record: Column) -> Column:
    """Return the text before the movetext, which begins at the first line starting with ``1.``."""
    return F.substring_index(record, "\n1.", 1)


def move_lines(record: Column, record_header: Column) -> Column:
    """Return the non-empty lines after the record's :func:`header`."""
    body = F.substr(record.cast("binary"), F.octet_length(record_header) + 1)
    return split_non_empty_lines(body.cast("string"))


def tag_value(record: Column, name: str) -> Column:
    """Extract the raw value of the first ``[name "value"]`` line, or null if the tag is missing."""
    line_start = r"\A" if f"[{name} " == RECORD_START else "\n"
    # Capture the opening quote as well, to distinguish an empty value from a missing tag.
    quoted = regexp_extract_or_null(record, rf'(?md){line_start}\[{name} (".*)"\]$')
    return F.substr(quoted, F.lit(2))


def tag_lines(record: Column) -> Column:
    """Extract the record's tags in order, including duplicates.

    Parse the elements with :func:`line_name` and :func:`extract_tag_value`.
    """
    return F.regexp_extract_all(record, F.lit(r'(?md)^\[(\w++ ".*)"\]$'))


def line_name(tag_line: Column) -> Column:
    """Extract the tag name from an element of :func:`tag_lines`."""
    return F.substring_index(tag_line, " ", 1)


def extract_tag_value(tag_line: Column) -> Column:
    """Extract the raw tag value from an element of :func:`tag_lines`."""
    return F.substr(tag_line, F.instr(tag_line, '"') + 1)


def render_record() -> Column:
    """Serialize a parsed game as PGN text, terminated by a blank line.

    Null columns are omitted, except that a null event becomes ``?``: its tag starts the record.
    """
    values = {column: F.col(column) for column in _EXPORT_ORDER}
    values["event_name"] = F.coalesce("event_name", F.lit("?"))
    tags = [
        F.concat(F.lit(f'[{GAME_TAGS[column]} "'), value, F.lit('"]'))
        for column, value in values.items()
    ]
    return F.concat_ws(
        "\n", *tags, F.lit(""), F.coalesce("moves", "game_result"), F.lit("\n")
    )


def extra_tags(record: ColumnOrName) -> Column:
    """Extract tags outside the game schema, sorted by name and keeping the first value of each."""
    schema_tags = "|".join(GAME_TAGS.values())
    lines = F.regexp_extract_all(
        record, F.lit(rf'(?md)^\[(?!(?:{schema_tags}) )(\w++ ".*)"\]$')
    )

    def append_if_absent(tags: Column, line: Column) -> Column:
        tag = F.struct(
            line_name(line).alias("name"), extract_tag_value(line).alias("value")
        )
        is_duplicate = F.array_contains(tags["name"], line_name(line))
        return F.when(is_duplicate, tags).otherwise(F.array_append(tags, tag))

    empty_tags = F.array().cast("array<struct<name: string, value: string>>")
    return F.sort_array(F.aggregate(lines, empty_tags, append_if_absent))
