"""DuckDB reference SQL for :mod:`chesslake.queries.publishing`."""

from chesslake.schemas import DOCUMENT_SCHEMA

_DOCUMENT_COLUMNS_SQL = ", ".join(DOCUMENT_SCHEMA.names)

_LATEST_RUNS_CTE = """
    latest AS (
        SELECT DISTINCT * FROM gold_games
        QUALIFY written_at = max(written_at) OVER (PARTITION BY file_month)
    )"""

GOLD_PARTITION_COUNTS = f"""
    WITH {_LATEST_RUNS_CTE}
    SELECT file_month, event_name, elo_range, count(*) AS games,
        min(numeric_game_id) AS min_game_id, max(numeric_game_id) AS max_game_id
    FROM latest GROUP BY ALL"""

REFRESH_KEY_RANGES = f"""
    WITH {_LATEST_RUNS_CTE}
    SELECT file_month || '-' || event_name AS key_id, file_month, event_name,
        min(numeric_game_id) AS min_game_id, max(numeric_game_id) AS max_game_id, true AS is_new
    FROM latest GROUP BY file_month, event_name
    UNION ALL
    SELECT *, false FROM month_keys WHERE file_month NOT IN (SELECT file_month FROM latest)"""

CONSOLIDATE_KEYS = """
    SELECT event_name,
        list({'month': file_month, 'range': {'min': min_game_id, 'max': max_game_id}}
            ORDER BY file_month, min_game_id, max_game_id) AS game_ids,
        event_name AS id
    FROM month_keys GROUP BY event_name"""

EXPORT_KEYS = """
    SELECT event_name AS "Event",
        list({'Month': file_month, 'Range': {'Min': min_game_id, 'Max': max_game_id}}
            ORDER BY file_month, min_game_id, max_game_id) AS "GameIDs",
        event_name AS "ID"
    FROM month_keys GROUP BY event_name"""

PUBLISH_DOCUMENTS = f"""
    SELECT {_DOCUMENT_COLUMNS_SQL} FROM (
        SELECT * REPLACE (elo_range::VARCHAR AS elo_range),
            strftime(timezone('America/Chicago', written_at), '%d-%m-%Y %H:%M:%S') AS updated
        FROM gold_games
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY written_at DESC) = 1
    )
    UNION ALL
    SELECT {_DOCUMENT_COLUMNS_SQL} FROM store_documents WHERE doc_id NOT IN (SELECT doc_id FROM gold_games)"""

SYNC_STORE_MONTHS = f"""
    WITH {_LATEST_RUNS_CTE},
    wanted AS (
        SELECT * FROM latest
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY written_at DESC) = 1
    ),
    held AS (
        SELECT *, left(doc_id, 7) IN (SELECT file_month FROM gold_games) AS in_synced_month
        FROM store_documents
    )
    SELECT coalesce(wanted.doc_id, held.doc_id) AS doc_id,
        CASE WHEN held.doc_id IS NULL THEN 'insert'
            WHEN wanted.doc_id IS NOT NULL THEN 'replace'
            WHEN in_synced_month THEN 'delete'
            ELSE 'keep' END AS action,
        held.site AS old_site,
        if(action = 'keep', held.site, wanted.site) AS new_site
    FROM wanted FULL JOIN held ON wanted.doc_id = held.doc_id"""

EXPORT_DOCUMENTS = """
    SELECT doc_id AS _id, game_id AS GameID, numeric_game_id AS NumericGameID, utc_date AS UTCDate,
        event_name AS Event, time_control AS TimeControl, opening AS Opening, eco AS ECO,
        site AS Site, termination AS Termination, moves AS Moves, game_result AS Result,
        white AS White, white_title AS WhiteTitle, white_elo AS WhiteElo,
        white_rating_diff AS WhiteRatingDiff, black AS Black, black_title AS BlackTitle,
        black_elo AS BlackElo, black_rating_diff AS BlackRatingDiff, elo_diff AS EloDiff,
        number_of_moves AS NumberOfMoves, elo_range AS EloRange, result_comment AS ResultComment,
        updated AS Updated
    FROM store_documents"""

KEY_RANGE_AUDIT = """
    SELECT file_month, event_name, min_game_id, max_game_id, count(*) AS copies,
        coalesce(max(max_game_id) OVER (
            PARTITION BY file_month ORDER BY min_game_id, max_game_id, event_name
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS covered_to,
        CASE WHEN max_game_id < min_game_id THEN 'inverted'
            WHEN min_game_id = covered_to + 1 THEN 'ok'
            WHEN min_game_id > covered_to + 1 THEN 'gap'
            ELSE 'overlap' END AS status
    FROM month_keys GROUP BY file_month, event_name, min_game_id, max_game_id"""

STORE_COVERAGE_AUDIT = """
    SELECT file_month, ranges.event_name, min_game_id, max_game_id,
        greatest(max_game_id - min_game_id + 1, 0) AS expected_ids,
        count(DISTINCT numeric_game_id) AS found_ids,
        expected_ids - found_ids AS missing_ids,
        count(*) FILTER (held.event_name <> ranges.event_name) AS wrong_event
    FROM (SELECT DISTINCT * EXCLUDE (key_id) FROM month_keys) AS ranges
    LEFT JOIN store_documents AS held ON starts_with(doc_id, file_month || '-')
        AND numeric_game_id BETWEEN min_game_id AND max_game_id
    GROUP BY file_month, ranges.event_name, min_game_id, max_game_id"""
