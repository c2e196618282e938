"""Column expressions for player names, opening names and ECO codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chesslake.functions.text import is_full_match

# An ECO code is a volume letter followed by two digits, so there are at most 500 codes.
ECO_VOLUMES = ("A", "B", "C", "D", "E")


def is_known(col_name: str) -> Column:
    """Return whether the column is neither null, ``''`` nor the PGN placeholder ``?``."""
    return F.coalesce(~F.col(col_name).isin("", "?"), F.lit(False))


def has_two_players() -> Column:
    """Return whether both players are known and distinct."""
    return is_known("white") & is_known("black") & (F.col("white") != F.col("black"))


def is_eco_code(eco_col: str = "eco") -> Column:
    """Return whether the column holds a valid ECO code (``A00`` to ``E99``)."""
    return is_full_match(eco_col, "[A-E][0-9]{2}")


def opening_family(opening_col: str = "opening") -> Column:
    """Extract the family from an opening name of the form ``Family: Variation``."""
    return F.trim(F.substring_index(opening_col, ":", 1))
