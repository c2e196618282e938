"""DuckDB reference SQL for the reports in :mod:`chesslake.queries.players`."""

from chesslake.queries.shared_sql import (
    APPEARANCES_CTE,
    IS_FINISHED,
    WHITESPACE_CHARS,
    HAS_DISTINCT_PLAYERS,
    TYPED_CTE,
)

PLAYER_RECORDS = f"""
    WITH {TYPED_CTE}, {APPEARANCES_CTE}
    SELECT player, count(*) AS games, count(*) FILTER (is_white) AS as_white,
        count(*) FILTER (score = 1) AS wins, count(*) FILTER (score = 0.5) AS draws,
        count(*) FILTER (score = 0) AS losses, max(elo) AS peak_elo,
        coalesce(sum(change), 0)::BIGINT AS rating_change,
        count(DISTINCT opponent) FILTER (opponent NOT IN ('', '?', player)) AS opponents,
        min(game_date) AS first_date, max(game_date) AS last_date
    FROM appearances GROUP BY player"""

MONTHLY_LEADERBOARD = f"""
    WITH {TYPED_CTE}, {APPEARANCES_CTE}
    SELECT file_month, speed,
        (row_number() OVER (
            PARTITION BY file_month, speed ORDER BY max(elo) DESC, count(*) DESC, player
        ))::INT AS place,
        player, count(*) AS games, max(elo) AS peak_elo
    FROM appearances WHERE title IS DISTINCT FROM 'BOT' AND elo IS NOT NULL
    GROUP BY file_month, speed, player HAVING count(*) >= 5 QUALIFY place <= 10"""

HEAD_TO_HEAD = f"""
    WITH {TYPED_CTE}, {APPEARANCES_CTE}
    SELECT player AS player_a, opponent AS player_b, count(*) AS games,
        count(*) FILTER (is_white) AS a_as_white, count(*) FILTER (score = 1) AS a_wins,
        count(*) FILTER (score = 0.5) AS draws, count(*) FILTER (score = 0) AS b_wins
    FROM appearances WHERE {HAS_DISTINCT_PLAYERS} AND {IS_FINISHED} AND player < opponent GROUP BY 1, 2"""

PLAYER_RATING_HISTORY = f"""
    WITH {TYPED_CTE}, {APPEARANCES_CTE}
    SELECT DISTINCT player, game_date, count(*) OVER that_day AS games,
        avg(elo) OVER that_day AS mean_elo,
        avg(elo) OVER (so_far RANGE INTERVAL 6 DAY PRECEDING) AS week_mean_elo,
        coalesce(sum(change) OVER so_far, 0)::BIGINT AS total_change
    FROM appearances WHERE game_date IS NOT NULL AND elo IS NOT NULL
    WINDOW that_day AS (PARTITION BY player, game_date),
        so_far AS (PARTITION BY player ORDER BY game_date)"""

PLAYER_RETENTION = f"""
    WITH {TYPED_CTE}, {APPEARANCES_CTE},
    cohorts AS (
        SELECT player, min(file_month) AS cohort_month,
            count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM appearances GROUP BY player
    )
    SELECT cohort_month, file_month, cohort_size, count(DISTINCT player) AS active_players,
        active_players / cohort_size AS retention
    FROM appearances JOIN cohorts USING (player) GROUP BY 1, 2, 3"""

TOURNAMENT_STANDINGS = f"""
    WITH {TYPED_CTE}, {APPEARANCES_CTE}
    SELECT regexp_extract(event_name, 'http[^{WHITESPACE_CHARS}]+') AS tournament, player, count(*) AS games,
        sum(score)::DOUBLE AS points,
        (rank() OVER (PARTITION BY tournament ORDER BY sum(score) DESC))::INT AS place
    FROM appearances WHERE {HAS_DISTINCT_PLAYERS} AND {IS_FINISHED} AND tournament <> '' GROUP BY 1, 2"""
