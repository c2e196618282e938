"""Build gold analyses from silver games."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.analytics.outcomes import build_monthly_report
from chesslake.functions.movetext import has_eval
from chesslake.months import validate_months
from chesslake.sources.lake import Lake
from chesslake.sources.tables import Table

type Analysis = Callable[[DataFrame], DataFrame] | str


def analyze_to_gold(lake: Lake, months: Sequence[str]) -> None:
    """Write each month's games with engine evaluations and its standard report."""
    games = lake.silver.read(lake.silver.require(months))
    lake.games_with_eval.overwrite(games.filter(has_eval()), months)
    lake.month_reports.overwrite(
        build_monthly_report(games, lake.games_with_eval.read(months)), months
    )


def _run_sql_query(games: DataFrame, query: str) -> DataFrame:
    # Alias a uniquely named temp view in a CTE to avoid replacing a user's own `games` view.
    spark = games.sparkSession
    view_name = f"games_{uuid.uuid4().hex}"
    games.createTempView(view_name)
    try:
        statement = query.strip().removesuffix(";")
        return spark.sql(
            f"WITH games AS (TABLE {view_name}) SELECT * FROM (\n{statement}\n)"
        )
    finally:
        spark.catalog.dropTempView(view_name)


def run_analysis(
    lake: Lake,
    month: str,
    name: str,
    analysis: Analysis,
    games: DataFrame | None = None,
) -> Table:
    """Run a user-defined analysis on one month of silver games and write it to gold as ``name``.

    ``analysis`` is a function of the games DataFrame, or an SQL query over the table ``games``.
    Its result overwrites that month's partition of the returned table. If given, ``games`` is used
    instead of the silver table.
    """
    if games is None:
        games = lake.silver.read(lake.silver.require([month]))
    games = games.filter(F.col("file_month").isin(validate_months([month])))
    result = (
        _run_sql_query(games, analysis)
        if isinstance(analysis, str)
        else analysis(games)
    )
    result = result.withColumn("file_month", F.lit(month))
    table = lake.analysis(name, result.schema)
    table.overwrite(result, [month])
    return table
