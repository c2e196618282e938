"""Quiz curation of parsed games, exposed end to end and as individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chesslake.functions import movetext
from chesslake.functions.events import speed
from chesslake.operators import curation
from chesslake.schemas import CURATED_GAME_SCHEMA, RATING_COLUMNS
from chesslake.sources.datasets import SILVER_GAMES


def curate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full quiz table: filtered, typed, annotated games with normalized event names."""
    return curation.curate(SILVER_GAMES.read(spark, data_dir)).select(
        CURATED_GAME_SCHEMA.names
    )


def select_quiz_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that pass the quiz filters, with their rating and length columns.

    Games must have engine evaluations, evenly matched human players and a minimum length.
    """
    return curation.filter_quiz_games(SILVER_GAMES.read(spark, data_dir)).select(
        "file_month",
        "site",
        *RATING_COLUMNS,
        "elo_diff",
        "number_of_moves",
        "elo_range"
    )


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games rejected by each filter rule per month."""
    return curation.compute_filter_funnel(SILVER_GAMES.read(spark, data_dir))


def annotate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's result comment and its moves annotated with the opening and result."""
    annotated = curation.annotate_games(SILVER_GAMES.read(spark, data_dir))
    return annotated.select("site", "result_comment", "moves")


def normalise_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed category and game count for each event name."""
    by_event = SILVER_GAMES.read(spark, data_dir).groupBy("event_name")
    return by_event.agg(speed().alias("speed"), F.count("*").alias("games"))


def cast_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each game's ratings and rating changes to integers, mapping placeholders to null."""
    typed = curation.with_integer_ratings(SILVER_GAMES.read(spark, data_dir))
    return typed.select("site", *RATING_COLUMNS, "elo_diff")


def number_of_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's move count, taken from the last move number in its movetext."""
    move_count = movetext.number_of_moves().alias("number_of_moves")
    return SILVER_GAMES.read(spark, data_dir).select("site", move_count)
