"""Column expressions for Elo ratings: casts, differences, buckets and expected scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chesslake.functions.text import as_int
from chesslake.schemas import RATING_COLUMNS

INITIAL_RATING = 1500.0
# Rating difference that corresponds to 10:1 odds.
ELO_SCALE = 400.0

ELO_RANGE_WIDTH = 300
MAX_ELO_RANGE = 3000


def integer_rating_columns() -> dict[str, Column]:
    """Return integer casts of the four rating columns, for ``withColumns``.

    The functions below expect these casts to have been applied.
    """
    return {column: as_int(column) for column in RATING_COLUMNS}


def rating_gap() -> Column:
    """Return White's rating minus Black's, as a long to avoid overflow."""
    return F.col("white_elo").cast("long") - F.col("black_elo")


def mean_rating() -> Column:
    """Return the mean of both players' ratings."""
    return (F.col("white_elo").cast("long") + F.col("black_elo")) / 2


def elo_range() -> Column:
    """Bucket the mean rating into 300-point ranges, merging the sparse buckets at each end."""
    lower_bound = F.floor(mean_rating() / ELO_RANGE_WIDTH) * ELO_RANGE_WIDTH
    return (
        F.when(lower_bound <= ELO_RANGE_WIDTH, 0)
        .when(lower_bound > MAX_ELO_RANGE, MAX_ELO_RANGE)
        .otherwise(lower_bound)
        .cast("int")
    )


def expected_score(rating_diff: Column) -> Column:
    """Return the expected Elo score (0 to 1) of a player rated ``rating_diff`` points higher."""
    return 1 / (1 + F.pow(10.0, -rating_diff / ELO_SCALE))
