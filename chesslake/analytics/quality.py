"""Data quality reports: missing and malformed values, schema drift and data volume by date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.functions import pgn
from chesslake.functions.dates import game_date
from chesslake.functions.names import is_eco_code
from chesslake.functions.results import UNFINISHED, is_finished, sum_aggs
from chesslake.functions.text import as_int
from chesslake.schemas import GAME_COLUMNS, GAME_TAGS, RATING_COLUMNS
from chesslake.scratch import materialize


def _is_malformed(column: str) -> Column:
    if column == "utc_date":
        return game_date().isNull()
    if column in RATING_COLUMNS:
        return as_int(column).isNull()
    if column == "eco":
        return ~is_eco_code()
    if column == "game_result":
        return ~is_finished() & (F.col(column) != UNFINISHED)
    return F.col(column) == "?"


def profile_columns(games: DataFrame) -> DataFrame:
    """Profile each game column per month: null, empty and malformed counts, and maximum length."""
    flagged_games = games.withColumns(
        {f"{name}_is_bad": _is_malformed(name) for name in GAME_COLUMNS}
    )
    profiles = (F.expr(f"""struct(
                '{name}' AS column_name,
                count(*) AS games,
                count(*) - count({name}) AS null_values,
                count_if({name} = '') AS empty_values,
                count_if({name} != '' AND {name}_is_bad) AS malformed,
                max(length({name})) AS max_length
            )""") for name in GAME_COLUMNS)
    return (
        flagged_games.groupBy("file_month")
        .agg(F.array(*profiles).alias("profiles"))
        .select("file_month", F.inline_outer("profiles"))
    )


def count_games_by_date(games: DataFrame) -> DataFrame:
    """Count games, distinct sites and movetext bytes per month and date; empty dates become null."""
    return games.groupBy(
        "file_month", F.nullif("utc_date", F.lit("")).alias("utc_date")
    ).agg(
        F.count("*").alias("games"),
        F.count_distinct("site").alias("sites"),
        F.coalesce(F.sum(F.octet_length("moves")), F.lit(0)).alias("moves_bytes"),
    )


def profile_tags(parsed_records: DataFrame) -> DataFrame:
    """Profile each PGN tag per month: record coverage and counts of empty and distinct values."""
    tag_name = F.col("tag_name")
    # Append an empty sentinel tag to every record to get the monthly record count in the same pass.
    tags = (
        parsed_records.filter(F.col("tag_text").startswith(pgn.RECORD_START))
        .select(
            "file_month",
            F.array_append(pgn.tag_lines(F.col("tag_text")), "").alias("lines"),
        )
        .withColumn("names", F.transform("lines", pgn.line_name))
        .select("*", F.posexplode_outer("lines").alias("index", "line"))
        .withColumn("tag_name", F.get("names", F.col("index")))
    )
    tag_stats = materialize(
        tags.groupBy(
            "file_month", tag_name, pgn.extract_tag_value(F.col("line")).alias("value")
        )
        .agg(
            F.expr("count_if(array_position(names, tag_name) = index + 1)").alias(
                "records"
            ),
            F.count("*").alias("tag_lines"),
        )
        .groupBy("file_month", tag_name)
        .agg(
            *sum_aggs("records", "tag_lines"),
            F.expr("sum(if(value = '', tag_lines, 0))").alias("empty_values"),
            F.count("*").alias("distinct_values"),
        )
    )
    monthly_totals = tag_stats.filter(tag_name == "").selectExpr(
        "file_month", "records AS all_records"
    )
    return (
        tag_stats.filter(tag_name != "")
        .join(F.broadcast(monthly_totals), "file_month")
        .withColumn("coverage", F.col("records") / F.col("all_records"))
        .withColumn("in_schema", tag_name.isin(*GAME_TAGS.values()))
        .drop("all_records")
    )
