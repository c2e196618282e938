"""DuckDB reference SQL for :mod:`chesslake.queries.lines`."""

from chesslake.queries.shared_sql import GAME_COLUMNS_SQL, WHITESPACE_CHARS
from chesslake.schemas import GAME_KEYS

_FIRST_VALUES = ", ".join(
    f"first(tag_value ORDER BY line_no) FILTER (tag_key = '{key}') AS {column}"
    for column, key in GAME_KEYS.items()
)

TAG_LINES = rf"""
    SELECT file_id, line_no,
        if(starts_with(line_text, '1.'), 'Moves',
            regexp_extract(line_text, '\[([^{WHITESPACE_CHARS}]*)[{WHITESPACE_CHARS}]', 1)) AS tag_key,
        if(starts_with(line_text, '1.'), line_text,
            regexp_extract(line_text, '(?s)"(.*)"', 1)) AS tag_value
    FROM pgn_lines WHERE line_text <> '' AND NOT contains(line_text, 'UTCTime')"""

_NUMBERED_LINES = f"""
    SELECT *, (tag_key = 'Event')::INT AS start_of_game,
        count(*) FILTER (tag_key = 'Event') OVER (PARTITION BY file_id ORDER BY line_no) AS game_id
    FROM ({TAG_LINES})"""

RUNNING_GAME_ID = (
    f"SELECT file_id, line_no, start_of_game, game_id FROM ({_NUMBERED_LINES})"
)

PIVOT_TAGS = (
    f"SELECT file_id, game_id, {_FIRST_VALUES} FROM ({_NUMBERED_LINES}) GROUP BY ALL"
)

PARSE_CHUNKS_TRIMMED = f"""
    WITH split AS (
        SELECT chunk_id, string_split(replace(pgn_text, chr(13), ''), chr(10)) AS lines
        FROM pgn_chunks
    ),
    pgn_lines AS (
        SELECT chunk_id AS file_id, generate_subscripts(lines, 1) AS line_no,
            unnest(lines) AS line_text
        FROM split
    )
    SELECT chunk_id, game_id, file_month, {GAME_COLUMNS_SQL}
    FROM ({PIVOT_TAGS}) JOIN pgn_chunks ON chunk_id = file_id
    QUALIFY game_id > 0 AND game_id < count(*) OVER (PARTITION BY chunk_id) - 1"""
