"""DuckDB SQL equivalents of the queries in :mod:`chesslake.queries.reports`."""

from chesslake.queries.shared_sql import (
    IS_FINISHED,
    RESULT_COUNTS,
    TYPED_CTE,
    WHITE_SCORE,
)

OPENING_COUNTS = (
    "SELECT opening, count(*) AS game_count FROM silver_games GROUP BY opening"
)

TOP_OPENINGS = f"""
    SELECT (row_number() OVER (ORDER BY game_count DESC, opening NULLS LAST))::INT AS place, *
    FROM ({OPENING_COUNTS}) QUALIFY place <= 10"""

OPENING_SCORES_BY_RATING = f"""
    WITH {TYPED_CTE}
    SELECT elo_range,
        (row_number() OVER (PARTITION BY elo_range ORDER BY count(*) DESC, opening))::INT AS place,
        opening, {RESULT_COUNTS}, avg({WHITE_SCORE}) AS white_score
    FROM typed WHERE {IS_FINISHED} AND opening NOT IN ('', '?') AND elo_range IS NOT NULL
    GROUP BY elo_range, opening QUALIFY place <= 10"""

OPENING_SHARE_TREND = """
    WITH taken AS (
        SELECT trim(split_part(opening, ':', 1), ' ') AS family, file_month
        FROM silver_games WHERE opening NOT IN ('', '?')
    ),
    grid AS (
        SELECT family, unnest((SELECT list(DISTINCT file_month) FROM taken)) AS file_month
        FROM (SELECT DISTINCT family FROM taken)
    ),
    shares AS (
        SELECT family, file_month, count(taken.family) AS games,
            games / sum(games) OVER (PARTITION BY file_month) AS share
        FROM grid LEFT JOIN taken USING (family, file_month) GROUP BY family, file_month
    )
    SELECT *, lag(share) OVER (PARTITION BY family ORDER BY file_month) AS previous_share
    FROM shares"""

WHITE_WIN_RATE = """
    SELECT count(*) AS games, count(*) FILTER (game_result = '1-0') AS white_wins,
        white_wins / nullif(games, 0) AS white_win_rate
    FROM silver_games"""

TERMINATION_COUNTS = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, termination NULLS LAST))::INT AS place,
        termination, count(*) AS games
    FROM silver_games GROUP BY termination"""

OUTCOME_ROLLUP = f"""
    WITH {TYPED_CTE}
    SELECT grouping(file_month, speed, termination)::INT AS level, file_month, speed, termination,
        {RESULT_COUNTS}, avg(number_of_moves) AS mean_moves
    FROM typed GROUP BY CUBE (file_month, speed, termination) HAVING count(*) > 0"""

TIME_CONTROL_PROFILE = rf"""
    WITH {TYPED_CTE}
    SELECT try_cast(regexp_extract(time_control, '^(\d{{1,6}})\+\d{{1,6}}$', 1) AS INT)
            AS base_seconds,
        try_cast(regexp_extract(time_control, '^\d{{1,6}}\+(\d{{1,6}})$', 1) AS INT)
            AS increment_seconds,
        count(*) AS games, count(*) FILTER (termination = 'Time forfeit') AS time_forfeits,
        time_forfeits / games AS forfeit_rate, median(number_of_moves) AS median_moves
    FROM typed GROUP BY 1, 2"""

ELO_RANGE_COUNTS = f"""
    WITH {TYPED_CTE}
    SELECT file_month, speed, elo_range, count(*) AS games,
        games / sum(games) OVER (PARTITION BY file_month, speed) AS share
    FROM typed GROUP BY file_month, speed, elo_range"""

RATING_GAP_CALIBRATION = f"""
    WITH {TYPED_CTE},
    gaps AS (SELECT *, white_elo::BIGINT - black_elo AS gap FROM typed WHERE {IS_FINISHED})
    SELECT greatest(least(floor(gap / 50) * 50, 800), -800)::INT AS gap_from, count(*) AS games,
        avg({WHITE_SCORE}) AS actual_score, avg(1 / (1 + pow(10, -gap / 400))) AS expected_score,
        count(*) FILTER (gap < 0 AND game_result = '1-0' OR gap > 0 AND game_result = '0-1')
            AS upsets
    FROM gaps WHERE gap IS NOT NULL GROUP BY 1"""

PLIES_CTE = rf"""{TYPED_CTE},
    tokenised AS MATERIALIZED (
        SELECT row_number() OVER () AS game, site, speed, elo_range, game_result,
            white_elo::BIGINT - black_elo AS rating_gap,
            regexp_extract_all(moves, '\{{[^}}]*\}}?|[^ {{]+') AS tokens
        FROM typed
    ),
    tokens AS (
        SELECT * EXCLUDE (tokens), unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM tokenised
    ),
    counted AS (
        SELECT *, count(*) FILTER (regexp_matches(token, '^[A-Za-z]'))
            OVER (PARTITION BY game ORDER BY place) AS ply
        FROM tokens QUALIFY ply > 0
    ),
    gathered AS (
        SELECT game, site, speed, elo_range, game_result, rating_gap, ply::INT AS ply,
            arg_min(token, place) AS played,
            string_agg(token, '' ORDER BY place) FILTER (starts_with(token, '{{')) AS comments
        FROM counted GROUP BY ALL
    ),
    plies AS (
        SELECT *, regexp_replace(played, '[!?]+$', '') AS san,
            regexp_extract(played, '[!?]+$') AS mark,
            (try_cast(regexp_extract(comments, '\[%eval (-?\d{{1,4}}(\.\d\d?)?)\]', 1)
                AS DECIMAL(9, 2)) * 100)::INT AS eval_cp,
            try_cast(regexp_extract(comments, '\[%eval #(-?\d{{1,3}})\]', 1) AS INT) AS mate_in,
            try_cast(string_split(regexp_extract(comments, '\[%clk (\d{{1,3}}:\d\d:\d\d)\]', 1),
                ':') AS INT[]) AS clock,
            clock[1] * 3600 + clock[2] * 60 + clock[3] AS clock_seconds
        FROM gathered
    )"""

PLY_TABLE = f"WITH {PLIES_CTE} SELECT site, ply, san, mark, eval_cp, mate_in, clock_seconds FROM plies"

OPENING_TREE = f"""
    WITH {PLIES_CTE},
    games AS (SELECT game_result, list(san ORDER BY ply) AS sans FROM plies GROUP BY game, 1),
    depths AS (SELECT *, generate_subscripts(sans, 1)::INT AS depth FROM games)
    SELECT array_to_string(sans[1:depth], ' ') AS move_line, depth, {RESULT_COUNTS}
    FROM depths GROUP BY 1, 2 HAVING count(*) >= 20"""

_LOSSES_CTE = f"""{PLIES_CTE},
    limited AS (
        SELECT *, CASE WHEN abs(eval_cp) > 1000 THEN sign(eval_cp) * 1000 ELSE eval_cp END AS score
        FROM plies
    ),
    losses AS (
        SELECT *, score - lag(score) OVER (PARTITION BY game ORDER BY ply) AS swing,
            greatest(0, if(ply % 2 = 1, -swing, swing)) AS loss
        FROM limited QUALIFY swing IS NOT NULL
    )"""
_ACCURACY_METRICS = """count(*) AS plies, avg(loss) AS mean_loss,
        count(*) FILTER (loss >= 300) AS blunders, blunders / count(*) AS blunder_rate"""

ACCURACY_BY_RATING = f"""
    WITH {_LOSSES_CTE}
    SELECT speed, elo_range, {_ACCURACY_METRICS} FROM losses WHERE elo_range IS NOT NULL GROUP BY 1, 2"""

TIME_TROUBLE_BLUNDERS = f"""
    WITH {_LOSSES_CTE}
    SELECT speed,
        list_max([step FOR step IN [0, 10, 30, 60, 180] IF step <= clock_seconds]) AS clock_from,
        {_ACCURACY_METRICS}
    FROM losses WHERE clock_seconds IS NOT NULL GROUP BY 1, 2"""
