"""DuckDB SQL equivalents of the queries in :mod:`chesslake.queries.silver`."""

from chesslake.queries.shared_sql import GAME_COLUMNS_SQL, VALID_DATE, integer
from chesslake.schemas import GAME_COLUMNS, RATING_COLUMNS

SILVER_DATE_COUNTS = """
    SELECT file_month, nullif(utc_date, '') AS utc_date, count(*) AS games,
        count(DISTINCT site) AS sites, coalesce(sum(strlen(moves)), 0)::BIGINT AS moves_bytes
    FROM silver_games GROUP BY 1, 2"""

ANALYZE_TO_GOLD = """
    WITH totals AS (
        SELECT file_month, count(*) AS all_games,
            count(*) FILTER (contains(moves, 'eval')) AS evaluated,
            count(*) FILTER (game_result = '1-0') AS white_wins
        FROM silver_games GROUP BY ALL
    ),
    lines AS (
        SELECT file_month, unnest(['games', 'games_with_eval', 'white_wins']) AS report,
            NULL::VARCHAR AS label, unnest([all_games, evaluated, white_wins]) AS games
        FROM totals
        UNION ALL
        SELECT file_month, 'termination', termination, count(*) FROM silver_games GROUP BY ALL
        UNION ALL
        SELECT file_month, 'top_opening', opening, count(*)
        FROM silver_games GROUP BY file_month, opening
        QUALIFY row_number()
            OVER (PARTITION BY file_month ORDER BY count(*) DESC, opening NULLS LAST) <= 10
    )
    SELECT lines.*, games / all_games AS share FROM lines JOIN totals USING (file_month)"""

CUSTOM_GOLD_ANALYSIS = """
    SELECT file_month, time_control, count(*) AS games,
        count(*) FILTER (game_result IN ('1-0', '0-1')) AS decisive_games,
        count(*) FILTER (termination = 'Time forfeit') AS time_forfeits
    FROM silver_games GROUP BY ALL"""

GAMES_WITH_EVAL = f"""
    SELECT game_id, file_month, {GAME_COLUMNS_SQL} FROM silver_games WHERE contains(moves, 'eval')"""

DEDUPE_SILVER = """
    SELECT site, loaded_at, file_month, termination, game_result, white_rating_diff,
        black_rating_diff, count(*) OVER (PARTITION BY site) AS copies
    FROM silver_games WHERE site IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site
        ORDER BY loaded_at DESC, file_month, termination NULLS LAST, game_result NULLS LAST,
            white_rating_diff NULLS LAST, black_rating_diff NULLS LAST
    ) = 1"""

_MALFORMED_CONDITIONS = {
    "utc_date": f"({VALID_DATE}) IS NULL",
    "eco": "NOT regexp_full_match(eco, '[A-E][0-9][0-9]')",
    "game_result": "game_result NOT IN ('1-0', '0-1', '1/2-1/2', '*')",
} | {name: f"{integer(name)} IS NULL" for name in RATING_COLUMNS}

SILVER_QUALITY_REPORT = " UNION ALL ".join(f"""
    SELECT file_month, '{name}' AS column_name, count(*) AS games,
        count(*) FILTER ({name} IS NULL) AS null_values,
        count(*) FILTER ({name} = '') AS empty_values,
        count(*) FILTER ({name} <> '' AND {_MALFORMED_CONDITIONS.get(name, f"{name} = '?'")}) AS malformed,
        max(length({name}))::INT AS max_length
    FROM silver_games GROUP BY file_month""" for name in GAME_COLUMNS)

EXPORT_PGN = """
    SELECT file_month, site, concat_ws(chr(10),
        '[Event "' || event_name || '"]',
        '[Site "' || site || '"]',
        '[White "' || white || '"]',
        '[Black "' || black || '"]',
        '[Result "' || game_result || '"]',
        '[UTCDate "' || utc_date || '"]',
        '[WhiteElo "' || white_elo || '"]',
        '[BlackElo "' || black_elo || '"]',
        '[WhiteRatingDiff "' || white_rating_diff || '"]',
        '[BlackRatingDiff "' || black_rating_diff || '"]',
        '[WhiteTitle "' || white_title || '"]',
        '[BlackTitle "' || black_title || '"]',
        '[ECO "' || eco || '"]',
        '[Opening "' || opening || '"]',
        '[TimeControl "' || time_control || '"]',
        '[Termination "' || termination || '"]',
        '', coalesce(moves, game_result), '', '') AS pgn_text
    FROM silver_games WHERE site IS NOT NULL AND game_result IS NOT NULL"""

REIMPORT_PGN = f"""
    SELECT file_month, {GAME_COLUMNS_SQL} FROM (
        SELECT * REPLACE (if(starts_with(moves, '1.'), moves, NULL) AS moves) FROM silver_games
        WHERE site IS NOT NULL AND ends_with(coalesce(moves, game_result), game_result)
    )"""
