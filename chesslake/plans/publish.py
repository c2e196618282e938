"""Publish gold games to the document store, a table keyed by ``doc_id``.

The store is partitioned by the month prefix of the id, so publishing scans only the affected months
and rewrites only the loads that contain the incoming ids.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.months import collect_distinct_months
from chesslake.operators import documents
from chesslake.operators.keys import get_consolidated_bounds
from chesslake.schemas import DOCUMENT_SCHEMA
from chesslake.sources.lake import Lake
from chesslake.sources.versions import Batch


def import_store(lake: Lake, existing_docs: DataFrame) -> None:
    """Import the documents of an existing store. Any gold game with the same id takes precedence."""
    lake.store.overwrite(existing_docs.withColumn("doc_month", documents.doc_month()))


def read_store(lake: Lake) -> DataFrame:
    """Read the stored documents, selecting only the fields exposed to the application."""
    return lake.store.read().select(DOCUMENT_SCHEMA.names)


def upsert_games(lake: Lake, gold_games: DataFrame, batch: Batch | None = None) -> None:
    """Upsert the games' documents, skipping ids already written by a later run."""
    incoming_docs = documents.to_documents(gold_games)
    partition_filter = F.col("doc_month").isin(
        collect_distinct_months(incoming_docs, "doc_month")
    )

    def filter_matching_ids(stored_docs: DataFrame) -> DataFrame:
        return stored_docs.filter(partition_filter).join(
            incoming_docs, "doc_id", "left_semi"
        )

    lake.store.merge(
        incoming_docs, filter_matching_ids, documents.newest_documents, batch
    )


def publish_months(lake: Lake, months: Sequence[str]) -> None:
    """Upsert the months' gold games into the store. Nothing is deleted."""
    upsert_games(lake, lake.quiz_games.read(lake.quiz_games.require(months)))


def sync_months(lake: Lake, gold_games: DataFrame) -> DataFrame:
    """Sync the store to exactly match the latest run of each month in ``gold_games``.

    Unlike an upsert, this also deletes stale documents left by an earlier, larger run. Returns
    the ``action`` taken on each id, with its old and new site.
    """
    latest_docs = documents.newest_documents(
        documents.to_documents(documents.filter_latest_runs(gold_games))
    )
    synced_months = collect_distinct_months(gold_games)
    previous_snapshot = lake.store.read()

    def replace_months(stored_docs: DataFrame) -> DataFrame:
        other_month_docs = stored_docs.filter(~F.col("doc_month").isin(synced_months))
        return other_month_docs.join(latest_docs, "doc_id", "left_anti").unionByName(
            latest_docs
        )

    doc_months = collect_distinct_months(
        gold_games.select(documents.doc_month().alias("file_month"))
    )
    lake.store.update(sorted({*synced_months, *doc_months}), replace_months)

    was_stored = F.isnotnull("was_stored")
    is_current = F.isnotnull("is_current")
    action = (
        F.when(is_current, F.when(was_stored, "replace").otherwise("insert"))
        .when(F.isnull("is_stored"), "delete")
        .otherwise("keep")
    )
    old_docs = previous_snapshot.selectExpr(
        "doc_id", "site AS old_site", "true AS was_stored"
    )
    new_docs = lake.store.read().selectExpr(
        "doc_id", "site AS new_site", "true AS is_stored"
    )
    return (
        new_docs.join(
            latest_docs.selectExpr("doc_id", "true AS is_current"), "doc_id", "left"
        )
        .join(old_docs, "doc_id", "full")
        .select("doc_id", action.alias("action"), "old_site", "new_site")
    )


def summarize_store(lake: Lake) -> DataFrame:
    """Count documents per month, event and rating range, joined with the consolidated key bounds."""
    return (
        lake.store.read()
        .groupBy(
            F.substring("doc_id", 1, 7).alias("file_month"), "event_name", "elo_range"
        )
        .agg(F.count("*").alias("documents"))
        .join(
            get_consolidated_bounds(lake.consolidated_keys.read()),
            ["file_month", "event_name"],
            "left",
        )
    )
