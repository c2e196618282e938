"""SQL expressions and CTEs shared by the DuckDB queries."""

from chesslake.schemas import GAME_COLUMNS, RATING_COLUMNS

GAME_COLUMNS_SQL = ", ".join(GAME_COLUMNS)
# ASCII whitespace, listed explicitly because DuckDB's \s does not match the vertical tab.
WHITESPACE_CHARS = r" \t\n\v\f\r"
IS_FINISHED = "game_result IN ('1-0', '0-1', '1/2-1/2')"
HAS_DISTINCT_PLAYERS = (
    "white NOT IN ('', '?') AND black NOT IN ('', '?') AND white <> black"
)
WHITE_SCORE = (
    "(CASE game_result WHEN '1-0' THEN 1 WHEN '0-1' THEN 0 WHEN '1/2-1/2' THEN 0.5 END)"
)
RESULT_COUNTS = """
    count(*) AS games,
    count(*) FILTER (game_result = '1-0') AS white_wins,
    count(*) FILTER (game_result = '1/2-1/2') AS draws,
    count(*) FILTER (game_result = '0-1') AS black_wins"""


def integer(column: str) -> str:
    """Return SQL that casts a string column to a 32-bit integer, or null if it is invalid."""
    return f"try_cast(regexp_extract({column}, '^[{WHITESPACE_CHARS}]*([+-]?[0-9]+)[{WHITESPACE_CHARS}]*$', 1) AS INT)"


VALID_DATE = r"""CASE WHEN regexp_full_match(utc_date, '\d{4}\.\d\d\.\d\d') AND utc_date >= '0001'
    THEN try_strptime(utc_date, '%Y.%m.%d')::DATE END"""

# Silver games with ratings cast to integers, plus all row-level derived columns.
TYPED_CTE = rf"""
    cast_games AS (
        SELECT * REPLACE ({", ".join(f"{integer(name)} AS {name}" for name in RATING_COLUMNS)}),
            trim(regexp_replace(
                event_name, 'http[^{WHITESPACE_CHARS}]+|game|tournament|Rated|swiss', '', 'g'), ' ') AS bare
        FROM silver_games
    ),
    ranged AS (
        SELECT *, floor((white_elo::BIGINT + black_elo) / 600) * 300 AS floored FROM cast_games
    ),
    typed AS (
        SELECT * EXCLUDE (bare, floored),
            if(bare = 'Standard', 'Rapid', bare) AS speed,
            abs(white_elo::BIGINT - black_elo) AS elo_diff,
            (CASE WHEN floored <= 300 THEN 0 WHEN floored > 3000 THEN 3000 ELSE floored END)::INT
                AS elo_range,
            coalesce(try_cast(regexp_extract_all(moves, '(\d+)(\.|\.\.\.) ', 1)[-1] AS INT), 0)
                AS number_of_moves,
            {VALID_DATE} AS game_date
        FROM ranged
    )"""

APPEARANCES_CTE = f"""
    appearances AS (
        SELECT * FROM (
            SELECT *, true AS is_white, white AS player, black AS opponent, white_title AS title,
                white_elo AS elo, white_rating_diff AS change, {WHITE_SCORE} AS score
            FROM typed
            UNION ALL
            SELECT *, false, black, white, black_title,
                black_elo, black_rating_diff, 1 - {WHITE_SCORE}
            FROM typed
        ) WHERE player NOT IN ('', '?')
    )"""
