"""DuckDB SQL equivalents of the queries in :mod:`chesslake.queries.sampling`."""

from chesslake.queries.curation_sql import CURATED_CTE
from chesslake.queries.shared_sql import TYPED_CTE

_QUOTAS_CTE = f"""{CURATED_CTE},
    sizes AS (
        SELECT file_month, event_name, elo_range, count(*) AS games FROM curated GROUP BY ALL
    ),
    quotas AS (
        SELECT *, if(games < 100, 0, least(2000,
            min(games) FILTER (games >= 100) OVER (PARTITION BY file_month, event_name))) AS quota
        FROM sizes
    )"""

STRATUM_QUOTAS = (
    f"WITH {_QUOTAS_CTE} SELECT *, quota / games AS sample_fraction FROM quotas"
)

QUOTA_SWEEP = f"""
    WITH {_QUOTAS_CTE},
    with_minimum AS (SELECT *, unnest([10, 100, 1000]) AS min_games FROM sizes),
    with_cap AS (SELECT *, unnest([20, 200, 2000]) AS cap FROM with_minimum)
    SELECT file_month, event_name, min_games, cap,
        count(*) FILTER (games >= min_games) AS strata,
        coalesce(min(least(games, cap)) FILTER (games >= min_games), 0) AS quota,
        strata * quota AS sampled_games,
        min(elo_range) FILTER (games >= min_games) AS lowest_range,
        max(elo_range) FILTER (games >= min_games) AS highest_range
    FROM with_cap GROUP BY file_month, event_name, min_games, cap"""

SAMPLE_STRATA_EXACT = f"""
    WITH {_QUOTAS_CTE}
    SELECT file_month, event_name, elo_range,
        row_number() OVER (
            PARTITION BY file_month, event_name, elo_range
            ORDER BY md5(coalesce(site, '') || '|10'), site NULLS LAST
        ) AS draw_no, site
    FROM curated JOIN quotas USING (file_month, event_name, elo_range)
    QUALIFY draw_no <= quota"""

ASSIGN_CONTIGUOUS_IDS = f"""
    WITH {TYPED_CTE}
    SELECT file_month,
        row_number() OVER (PARTITION BY file_month ORDER BY speed, site NULLS LAST)
            AS numeric_game_id,
        file_month || '-' || numeric_game_id AS doc_id, speed, site
    FROM typed"""
