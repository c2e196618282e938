"""Jobs that write, deduplicate, export and analyze parsed games."""

from pyspark.sql import DataFrame, SparkSession

from chesslake.analytics import quality
from chesslake.functions.movetext import has_eval
from chesslake.months import collect_distinct_months
from chesslake.operators import dedupe
from chesslake.plans import analysis, export
from chesslake.schemas import LONG, STRING, build_schema
from chesslake.sources.datasets import SILVER_GAMES
from chesslake.sources.lake import Lake

# Example of a user-defined analysis: decisive games and time forfeits per time control.
DECISIVE_GAMES = """
    SELECT time_control,
           count(*) AS games,
           count_if(game_result IN ('1-0', '0-1')) AS decisive_games,
           count_if(termination = 'Time forfeit') AS time_forfeits
    FROM games
    GROUP BY time_control
"""
_DECISIVE_GAMES_SCHEMA = build_schema(
    file_month=STRING,
    time_control=STRING,
    games=LONG,
    decisive_games=LONG,
    time_forfeits=LONG,
)


def _create_lake_with_games(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.in_scratch(spark)
    lake.silver.overwrite(SILVER_GAMES.read(spark, data_dir))
    return lake


def silver_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the games partitioned by month and date, and return the counts per partition."""
    return quality.count_games_by_date(
        _create_lake_with_games(spark, data_dir).silver.read()
    )


def analyze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each month's evaluated games; report top openings, White wins and terminations."""
    lake = _create_lake_with_games(spark, data_dir)
    analysis.analyze_to_gold(lake, lake.silver.months())
    return lake.month_reports.read()


def custom_gold_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run user-defined SQL (:data:`DECISIVE_GAMES`) for each month and return the gold table."""
    lake = Lake.in_scratch(spark)
    games = SILVER_GAMES.read(spark, data_dir)
    for month in collect_distinct_months(games):
        analysis.run_analysis(lake, month, "decisive_games", DECISIVE_GAMES, games)
    return lake.analysis("decisive_games", _DECISIVE_GAMES_SCHEMA).read()


def games_with_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the games with engine evaluations from all months into one unpartitioned table."""
    games = SILVER_GAMES.read(spark, data_dir).drop("loaded_at")
    evaluated_table = Lake.in_scratch(spark).table(
        "gold/all_evaluated", games.schema, month_column=None
    )
    evaluated_table.overwrite(games.filter(has_eval()))
    return evaluated_table.read()


def dedupe_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates appended by reruns, keeping the last loaded version of each game."""
    lake = Lake.in_scratch(spark)
    games = SILVER_GAMES.read(spark, data_dir)
    lake.games_without_site.overwrite(dedupe.filter_missing_site(games))
    lake.latest_games.overwrite(dedupe.last_loaded(dedupe.to_game_versions(games)))
    return latest_versions(lake)


def latest_versions(lake: Lake) -> DataFrame:
    """Return the key, load time, tie-breakers and copy count of each game's latest version."""
    return lake.latest_games.read().select(
        "site", "loaded_at", *dedupe.TIE_BREAKERS, "copies"
    )


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and malformed values per month for every game column."""
    return quality.profile_columns(SILVER_GAMES.read(spark, data_dir))


def export_pgn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the games as PGN files for chess software and return each game's PGN text."""
    exported_games = export.export_pgn(
        Lake.in_scratch(spark), SILVER_GAMES.read(spark, data_dir)
    )
    return exported_games.select("file_month", "site", "pgn_text")


def reimport_pgn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the games through PGN files to show what a downstream consumer will read."""
    lake = Lake.in_scratch(spark)
    export.export_pgn(lake, SILVER_GAMES.read(spark, data_dir))
    return export.read_exported_games(lake)
