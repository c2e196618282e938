"""Tests for the archive jobs, against a brute-force parser and the downstream reference SQL."""

import hashlib

import pytest

from chesslake.queries import archives, curation_sql, sampling_sql, silver_sql, streams
from chesslake.schemas import GAME_SCHEMA
from tests import brute_force, invented
from tests.helpers import assert_same_rows, select_columns, read_rows, run_sql

_EVENT_RANGES_SQL = f"""
    quotas AS ({sampling_sql.STRATUM_QUOTAS}),
    events AS (
        SELECT file_month, event_name, sum(games)::BIGINT AS curated_games,
            sum(quota)::BIGINT AS sampled_games
        FROM quotas GROUP BY ALL
    ),
    ends AS (
        SELECT *, if(sampled_games > 0, sum(sampled_games)
            OVER (PARTITION BY file_month ORDER BY event_name), NULL)::BIGINT AS max_game_id
        FROM events
    ),
    ranges AS (SELECT *, max_game_id - sampled_games + 1 AS min_game_id FROM ends)"""


@pytest.fixture(scope="module")
def delivered(data_dir):
    return read_rows(data_dir, "pgn_archives")


@pytest.fixture(scope="module")
def records(delivered):
    return brute_force.parse_archives(delivered)


@pytest.fixture(scope="module")
def games(records):
    return [record for record in records if record["reason"] is None]


@pytest.fixture(scope="module")
def parsed_dir(games, tmp_path_factory):
    """Return a data directory with the parsed games as its silver table, keyed by ``game_id``."""
    games_with_ids = [game | {"game_id": game_id} for game_id, game in enumerate(games)]
    return invented.write_snapshots(
        tmp_path_factory.mktemp("parsed"), silver_games=games_with_ids
    )


@pytest.mark.parametrize(
    "query", [archives.scan_compressed_games, streams.stream_archives_to_silver]
)
def test_games_include_lineage_columns(spark, data_dir, games, query):
    assert_same_rows(
        query(spark, data_dir),
        select_columns(games, "archive_id", "record_no", *GAME_SCHEMA.names),
    )


def test_invalid_records_are_quarantined(spark, data_dir, records):
    rejected = [record for record in records if record["reason"]]
    expected = select_columns(
        rejected, "archive_id", "record_no", "reason", "site", "line_count"
    )
    assert_same_rows(archives.quarantine_records(spark, data_dir), expected)


def test_ledger_has_one_entry_per_archive(spark, data_dir, delivered):
    def build_ledger_entry(archive):
        text = brute_force.decompress_archive(archive["payload"])
        if text is None:
            null_stats = dict.fromkeys(("text_bytes", "text_sha256", "game_starts"))
            return null_stats | {"status": "damaged"}
        return {
            "status": "ok",
            "text_bytes": len(text.encode()),
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
            "game_starts": f"\n{text}".count("\n[Event "),
        }

    archive_keys = select_columns(delivered, "archive_id", "file_month")
    expected = [
        key | build_ledger_entry(archive)
        for key, archive in zip(archive_keys, delivered)
    ]
    assert_same_rows(archives.decompress_to_bronze(spark, data_dir), expected)


def test_default_month_run_matches_gold_sql(spark, data_dir, parsed_dir):
    expected = run_sql(parsed_dir, silver_sql.ANALYZE_TO_GOLD)
    assert_same_rows(archives.month_run_default(spark, data_dir), expected)


def test_cleanup_retains_one_copy_of_each_month(spark, data_dir, delivered, games):
    def compute_retained_stats(month):
        month_archives = [row for row in delivered if row["file_month"] == month]
        texts = [
            brute_force.decompress_archive(row["payload"]) or ""
            for row in month_archives
        ]
        moves = [game["moves"] or "" for game in games if game["file_month"] == month]
        return {
            "file_month": month,
            "bronze_bytes": sum(len(text.encode()) for text in texts),
            "silver_rows": len(moves),
            "gold_rows": sum("eval" in text for text in moves),
        }

    report = archives.free_replaced_months(spark, data_dir).toArrow().to_pylist()
    assert all(row.pop("freed_bytes") >= row["bronze_bytes"] for row in report)
    assert_same_rows(
        report,
        map(compute_retained_stats, {archive["file_month"] for archive in delivered}),
    )


def test_backfill_loads_only_months_missing_from_silver(
    spark, data_dir, delivered, games
):
    silver_months = [game["file_month"] for game in read_rows(data_dir, "silver_games")]

    def summarise_month(month):
        loaded = [
            archive
            for archive in delivered
            if archive["file_month"] == month not in silver_months
        ]
        is_readable = [
            brute_force.decompress_archive(archive["payload"]) is not None
            for archive in loaded
        ]
        return {
            "file_month": month,
            "action": "loaded" if loaded else "kept",
            "games": silver_months.count(month)
            or sum(game["file_month"] == month for game in games),
            "archives_read": is_readable.count(True),
            "archives_damaged": is_readable.count(False),
        }

    months = {*silver_months, *(archive["file_month"] for archive in delivered)}
    assert_same_rows(
        archives.backfill_months(spark, data_dir), map(summarise_month, months)
    )


def test_quiz_run_publishes_quotas_for_new_months(
    spark, data_dir, delivered, parsed_dir
):
    result = archives.month_run_quiz(spark, data_dir).toArrow().to_pylist()
    stored_months = {
        document["doc_id"][:7] for document in read_rows(data_dir, "store_documents")
    }
    sampled_rows = run_sql(
        parsed_dir,
        f"""WITH {_EVENT_RANGES_SQL}
        SELECT file_month, event_name, elo_range::VARCHAR AS elo_range, quota AS documents,
            min_game_id, max_game_id
        FROM quotas JOIN ranges USING (file_month, event_name) WHERE quota > 0""",
    ).to_pylist()
    assert_same_rows(
        (row for row in result if row["file_month"] not in stored_months),
        (row for row in sampled_rows if row["file_month"] not in stored_months),
    )

    unchanged_months = stored_months - {row["file_month"] for row in sampled_rows}
    rekeyed_months = sorted({archive["file_month"] for archive in delivered})
    existing_rows = run_sql(
        data_dir,
        f"""SELECT * FROM (
            SELECT left(doc_id, 7) AS file_month, event_name, elo_range, count(*) AS documents
            FROM store_documents GROUP BY ALL
        ) LEFT JOIN (
            SELECT file_month, event_name, min(min_game_id) AS min_game_id,
                max(max_game_id) AS max_game_id
            FROM month_keys WHERE file_month NOT IN {rekeyed_months} GROUP BY ALL
        ) USING (file_month, event_name)""",
    ).to_pylist()
    assert_same_rows(
        (row for row in result if row["file_month"] in unchanged_months),
        (row for row in existing_rows if row["file_month"] in unchanged_months),
    )


def test_quiz_stream_matches_batch_sample(spark, data_dir, parsed_dir):
    expected = run_sql(parsed_dir, f"WITH {_EVENT_RANGES_SQL} SELECT * FROM ranges")
    assert_same_rows(streams.stream_quiz_months(spark, data_dir), expected)


def test_upsert_stream_keeps_latest_fetched_version(spark, data_dir, games, parsed_dir):
    sql_with_id = curation_sql.CURATE_GAMES.replace(
        "SELECT file_month,", "SELECT game_id, file_month,"
    )
    versions = []
    for row in run_sql(parsed_dir, sql_with_id).to_pylist():
        game = games[row.pop("game_id")]
        lineage = {"archive_id": game["archive_id"], "record_no": game["record_no"]}
        versions.append(((game["fetched_at"], *lineage.values()), row | lineage))
    latest_by_site = {
        row["site"]: row for _, row in sorted(versions, key=lambda version: version[0])
    }
    assert_same_rows(
        streams.stream_curate_upsert(spark, data_dir), latest_by_site.values()
    )


def test_session_stream_matches_batch_sessions(spark, data_dir, games):
    assert_same_rows(
        streams.stream_player_sessions(spark, data_dir), brute_force.sessions(games)
    )
