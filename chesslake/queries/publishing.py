"""Jobs and audits on gold games, key ranges and the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chesslake.months import collect_distinct_months
from chesslake.operators import documents, keys
from chesslake.plans import export, publish, quiz
from chesslake.sources.datasets import GOLD_GAMES, MONTH_KEYS, STORE_DOCUMENTS
from chesslake.sources.lake import Lake


def create_lake_with_store(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and seed its document store from the snapshot."""
    lake = Lake.in_scratch(spark)
    publish.import_store(lake, STORE_DOCUMENTS.read(spark, data_dir))
    return lake


def _create_lake_with_keys(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.in_scratch(spark)
    lake.keys.overwrite(MONTH_KEYS.read(spark, data_dir))
    return lake


def gold_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sampling runs, each overwriting its month, and return game counts per partition."""
    lake = Lake.in_scratch(spark)
    quiz.write_sample_runs(lake, GOLD_GAMES.read(spark, data_dir))
    return quiz.summarize_strata(lake.quiz_games.read())


def refresh_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the key ranges of newly sampled months and return all ranges, flagging new ones."""
    lake = _create_lake_with_keys(spark, data_dir)
    gold_games = GOLD_GAMES.read(spark, data_dir)
    months = collect_distinct_months(gold_games)
    lake.keys.overwrite(
        keys.compute_key_ranges(documents.filter_latest_runs(gold_games)), months
    )
    return lake.keys.read().withColumn("is_new", F.col("file_month").isin(months))


def consolidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all months' key ranges into one JSON record per event and return the output."""
    lake = _create_lake_with_keys(spark, data_dir)
    quiz.consolidate_keys(lake)
    return lake.consolidated_keys.read()


def export_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export consolidated keys as JSON Lines with the application's field names; read them back."""
    lake = _create_lake_with_keys(spark, data_dir)
    quiz.consolidate_keys(lake)
    return export.export_keys(lake)


def publish_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert gold games into the store, keeping each document's latest version, and return it."""
    lake = create_lake_with_store(spark, data_dir)
    lake.quiz_games.overwrite(GOLD_GAMES.read(spark, data_dir))
    publish.publish_months(lake, lake.quiz_games.months())
    return publish.read_store(lake)


def sync_store_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the store with each month's latest sample and return the action taken per document."""
    return publish.sync_months(
        create_lake_with_store(spark, data_dir), GOLD_GAMES.read(spark, data_dir)
    )


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as JSON Lines with the application's field names and read it back."""
    return export.export_documents(create_lake_with_store(spark, data_dir))


def key_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each month's ID ranges start at 1 and have no gaps, overlaps or duplicates."""
    return keys.audit_contiguity(MONTH_KEYS.read(spark, data_dir))


def store_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every ID in a key range resolves to a stored game with a matching event."""
    return keys.audit_coverage(
        MONTH_KEYS.read(spark, data_dir), STORE_DOCUMENTS.read(spark, data_dir)
    )
