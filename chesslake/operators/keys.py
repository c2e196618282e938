"""Assign game ids and compute the key ranges that the quiz application samples from.

The application picks a month, samples a number from the chosen event's range, and fetches the
document ``<month>-<number>``. Each event's ids must therefore be contiguous within a month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chesslake.functions.events import speed
from chesslake.operators.running import with_row_numbers, with_running_aggregates
from chesslake.scratch import materialize

_KEY_RANGE_COLUMNS = ["file_month", "event_name", "min_game_id", "max_game_id"]


def _doc_id() -> Column:
    return F.concat_ws("-", "file_month", "numeric_game_id")


def assign_ids_by_speed(games: DataFrame) -> DataFrame:
    """Add ``speed``, ``numeric_game_id`` and ``doc_id`` to parsed games, numbered by speed and site."""
    order_by = ["speed", F.asc_nulls_last("site")]
    games = games.withColumn("speed", speed()).drop("event_name")
    numbered = with_row_numbers(games, ["file_month"], order_by, "numeric_game_id")
    return numbered.withColumn("doc_id", _doc_id())


def assign_sample_ids(sampled_games: DataFrame) -> DataFrame:
    """Add ``numeric_game_id``, ``doc_id`` and ``game_id`` to sampled games.

    Within an event, whose size is bounded by the sampling cap, games are ordered by the random
    sort key ``lot`` so that an id does not leak the rating range.
    """
    numbered = with_running_aggregates(
        materialize(sampled_games),
        ["file_month"],
        F.col("event_name"),
        ["lot", "elo_range"],
        sums={"earlier": F.lit(1)},
    )
    return (
        numbered.withColumn("numeric_game_id", F.col("earlier") + 1)
        .withColumns({"doc_id": _doc_id(), "game_id": _doc_id()})
        .drop("lot", "earlier")
    )


def compute_key_ranges(gold_games: DataFrame) -> DataFrame:
    """Compute the minimum and maximum game id per month and event."""
    return gold_games.groupBy("file_month", "event_name").agg(
        F.concat_ws("-", "file_month", "event_name").alias("key_id"),
        F.min("numeric_game_id").alias("min_game_id"),
        F.max("numeric_game_id").alias("max_game_id"),
    )


def consolidate_key_ranges(key_ranges: DataFrame) -> DataFrame:
    """Collect each event's ranges, typically one per month, into one row with a sorted array."""
    bounds = F.struct(
        F.col("min_game_id").alias("min"), F.col("max_game_id").alias("max")
    )
    entry = F.struct(F.col("file_month").alias("month"), bounds.alias("range"))
    return key_ranges.groupBy("event_name").agg(
        F.sort_array(F.collect_list(entry)).alias("game_ids"),
        F.col("event_name").alias("id"),
    )


def get_consolidated_bounds(consolidated_keys: DataFrame) -> DataFrame:
    """Return the minimum and maximum game id per month and event in the consolidated keys."""
    return (
        consolidated_keys.select("event_name", F.inline("game_ids"))
        .groupBy(F.col("month").alias("file_month"), "event_name")
        .agg(
            F.min("range.min").alias("min_game_id"),
            F.max("range.max").alias("max_game_id"),
        )
    )


def audit_contiguity(key_ranges: DataFrame) -> DataFrame:
    """Check whether each distinct range starts immediately after its month's preceding ranges."""
    preceding_window = (
        Window.partitionBy("file_month")
        .orderBy("min_game_id", "max_game_id", "event_name")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    min_id = F.col("min_game_id")
    previous_max_id = F.col("covered_to")
    status = (
        F.when(F.col("max_game_id") < min_id, "inverted")
        .when(min_id <= previous_max_id, "overlap")
        .when(min_id == previous_max_id + 1, "ok")
        .otherwise("gap")
    )
    return (
        key_ranges.groupBy(*_KEY_RANGE_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "covered_to",
            F.coalesce(F.max("max_game_id").over(preceding_window), F.lit(0)),
        )
        .withColumn("status", status)
    )


def audit_coverage(key_ranges: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the ids in each distinct range that have no document or resolve to a different event."""
    distinct_ranges = key_ranges.select(*_KEY_RANGE_COLUMNS).distinct()
    stored_ids = documents.filter(F.substring("doc_id", 8, 1) == "-").select(
        F.substring("doc_id", 1, 7).alias("file_month"),
        "numeric_game_id",
        F.col("event_name").alias("stored_event"),
    )
    match_counts = (
        stored_ids.join(distinct_ranges, "file_month")
        .filter("numeric_game_id BETWEEN min_game_id AND max_game_id")
        .groupBy(*_KEY_RANGE_COLUMNS)
        .agg(
            F.count_distinct("numeric_game_id").alias("found_ids"),
            F.count_if(F.col("stored_event") != F.col("event_name")).alias(
                "wrong_event"
            ),
        )
    )
    return (
        distinct_ranges.join(match_counts, _KEY_RANGE_COLUMNS, "left")
        .fillna(0, ["found_ids", "wrong_event"])
        .withColumn(
            "expected_ids", F.expr("greatest(max_game_id - min_game_id + 1, 0)")
        )
        .withColumn("missing_ids", F.col("expected_ids") - F.col("found_ids"))
        .select(
            *_KEY_RANGE_COLUMNS,
            "expected_ids",
            "found_ids",
            "missing_ids",
            "wrong_event"
        )
    )
