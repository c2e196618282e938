"""Time-based train/test split that mirrors real use: train on history, test on the latest month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def holdout_latest_month(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split games into ``(train, test)``, holding out the latest ``file_month`` as the test set."""
    month = F.col("file_month")
    latest_month = F.lit(games.agg(F.max(month)).first()[0])
    return games.filter(month < latest_month), games.filter(month == latest_month)
