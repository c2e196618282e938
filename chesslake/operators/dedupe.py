"""Deduplicate games to their latest version, using the game URL, ``site``, as the key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.operators.ranking import (
    desc_integer_terms,
    desc_timestamp_terms,
    deduplicate_by_key,
    asc_nulls_last_terms,
)

TIE_BREAKERS = (
    "file_month",
    "termination",
    "game_result",
    "white_rating_diff",
    "black_rating_diff",
)


def to_game_versions(games: DataFrame) -> DataFrame:
    """Keep the loaded games with a non-null ``site`` and initialize their ``copies`` count to 1."""
    return games.filter(F.isnotnull("site")).withColumn("copies", F.lit(1).cast("long"))


def filter_missing_site(games: DataFrame) -> DataFrame:
    """Return the games that cannot be identified because ``site`` is null."""
    return games.filter(F.isnull("site"))


def last_loaded(versions: DataFrame) -> DataFrame:
    """Keep each site's version with the latest ``loaded_at``, summing ``copies`` over all versions."""
    tie_breaker_terms = [
        term for column in TIE_BREAKERS for term in asc_nulls_last_terms(column)
    ]
    return deduplicate_by_key(
        versions,
        ["site"],
        [*desc_timestamp_terms("loaded_at"), *tie_breaker_terms],
        summed=["copies"],
    )


def last_fetched(games: DataFrame) -> DataFrame:
    """Keep each site's last record from the most recently fetched archive that contains it."""
    sort_terms = (
        desc_timestamp_terms("fetched_at")
        + desc_integer_terms("archive_id")
        + desc_integer_terms("record_no")
    )
    return deduplicate_by_key(games, ["site"], sort_terms)
