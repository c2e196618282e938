"""DuckDB reference SQL for :mod:`chesslake.queries.curation`."""

from chesslake.queries.shared_sql import GAME_COLUMNS_SQL, WHITESPACE_CHARS, TYPED_CTE

_RULE_CHECKS_CTE = f"""{TYPED_CTE},
    tested AS (
        SELECT *, CASE
            WHEN contains(moves, 'eval') IS NOT TRUE THEN 1
            WHEN (event_name <> 'Rated Correspondence game'
                AND NOT contains(event_name, 'UltraBullet')) IS NOT TRUE THEN 2
            WHEN (termination IN ('Normal', 'Time forfeit')) IS NOT TRUE THEN 3
            WHEN white_title = 'BOT' OR black_title = 'BOT' THEN 4
            WHEN elo_diff IS NULL OR white_rating_diff IS NULL OR black_rating_diff IS NULL THEN 5
            WHEN elo_diff > 100 THEN 6
            WHEN white_rating_diff NOT BETWEEN -20 AND 20
                OR black_rating_diff NOT BETWEEN -20 AND 20 THEN 7
            WHEN number_of_moves < 20 THEN 8
            ELSE 9 END AS failed_step
        FROM typed
    )"""

_ANNOTATED_CTE = f"""{_RULE_CHECKS_CTE},
    prefixed AS (
        SELECT *, '{{ ' || eco || ' ' || opening || ' }} ' || moves AS text,
            CASE game_result WHEN '1-0' THEN 'White' WHEN '0-1' THEN 'Black' END AS side
        FROM tested
    ),
    annotated AS (
        SELECT *, CASE
            WHEN game_result = '1/2-1/2' THEN 'Draw'
            WHEN side IS NULL THEN 'End of Game'
            WHEN termination = 'Time forfeit' THEN side || ' wins on time'
            WHEN termination = 'Normal' AND regexp_matches(text, '#[{WHITESPACE_CHARS}]')
                THEN side || ' wins by checkmate'
            WHEN termination = 'Normal' AND text IS NOT NULL THEN side || ' wins by resignation'
            ELSE 'End of Game' END AS result_comment,
            text || ' {{ ' || result_comment || ' }}' AS annotated_moves
        FROM prefixed
    )"""

CURATED_CTE = f"""{_ANNOTATED_CTE},
    curated AS (
        SELECT file_month, {GAME_COLUMNS_SQL},
            elo_diff::INT AS elo_diff, number_of_moves, elo_range, result_comment
        FROM (SELECT * REPLACE (speed AS event_name, annotated_moves AS moves) FROM annotated)
        WHERE failed_step = 9
    )"""

CURATE_GAMES = f"WITH {CURATED_CTE} SELECT * FROM curated"

SELECT_QUIZ_GAMES = f"""
    WITH {_RULE_CHECKS_CTE}
    SELECT file_month, site, white_elo, black_elo, white_rating_diff, black_rating_diff,
        elo_diff::INT AS elo_diff, number_of_moves, elo_range
    FROM tested WHERE failed_step = 9"""

CURATION_FUNNEL = f"""
    WITH {_RULE_CHECKS_CTE},
    steps AS (SELECT file_month, failed_step, unnest(range(1, 9))::INT AS step_no FROM tested)
    SELECT file_month, step_no,
        ['has_eval', 'event', 'termination', 'no_bot', 'integers', 'elo_diff', 'rating_change',
            'length'][step_no] AS rule,
        count(*) FILTER (failed_step >= step_no) AS entered,
        count(*) FILTER (failed_step = step_no) AS rejected,
        count(*) FILTER (failed_step > step_no) AS passed
    FROM steps GROUP BY file_month, step_no"""

ANNOTATE_MOVES = f"""
    WITH {_ANNOTATED_CTE} SELECT site, result_comment, annotated_moves AS moves FROM annotated"""

NORMALISE_EVENTS = f"""
    WITH {TYPED_CTE} SELECT event_name, speed, count(*) AS games FROM typed GROUP BY ALL"""

CAST_RATINGS = f"""
    WITH {TYPED_CTE}
    SELECT site, white_elo, black_elo, white_rating_diff, black_rating_diff, elo_diff FROM typed"""

NUMBER_OF_MOVES = f"WITH {TYPED_CTE} SELECT site, number_of_moves FROM typed"
