"""The results of :mod:`chesslake.queries.chunks` in DuckDB SQL.

Where the queries stitch the edges of chunks, these simply join each month's text and cut it into
lines.
"""

from chesslake.queries.curation_sql import CURATED_CTE
from chesslake.queries.shared_sql import GAME_COLUMNS_SQL, VALID_DATE
from chesslake.schemas import GAME_TAGS

_SCHEMA_TAGS = ", ".join(f"'{tag}'" for tag in GAME_TAGS.values())
_FIRST_VALUES = ", ".join(
    f"first(value ORDER BY line_no) FILTER (name = '{tag}') AS {column}"
    for column, tag in (GAME_TAGS | {"utc_time": "UTCTime"}).items()
)

_RECORDS_CTE = rf"""
    placed AS (
        SELECT *, chunk_no - row_number() OVER in_order AS text_no,
            sum(strlen(pgn_text)) OVER in_order - strlen(pgn_text) AS chunk_start
        FROM pgn_chunks WINDOW in_order AS (PARTITION BY file_month ORDER BY chunk_no)
    ),
    texts AS (
        SELECT file_month, text_no, min(chunk_start) AS text_start,
            string_split(string_agg(pgn_text, '' ORDER BY chunk_no), chr(10)) AS raw_lines
        FROM placed GROUP BY ALL
    ),
    raw_lines AS (
        SELECT file_month, text_no, text_start, len(raw_lines) AS last_no,
            unnest(raw_lines) AS raw, generate_subscripts(raw_lines, 1) AS line_no
        FROM texts
    ),
    clean_lines AS (SELECT *, replace(raw, chr(13), '') AS line FROM raw_lines),
    lines AS (
        SELECT *, count(*) FILTER (starts_with(line, '[Event ')) OVER in_order AS record,
            text_start + sum(strlen(raw) + 1) OVER in_order - strlen(raw) - 1
                + strpos(raw, '[') - 1 AS bracket,
            nullif(regexp_extract(line, '^\[(\w+) ".*"\]$', 1), '') AS name,
            regexp_extract(line, '^\[\w+ "(.*)"\]$', 1) AS value
        FROM clean_lines
        WINDOW in_order AS (PARTITION BY file_month, text_no ORDER BY line_no)
        QUALIFY record > 0
    ),
    marked AS (
        SELECT *, bool_or(starts_with(line, '1.'))
            OVER (PARTITION BY file_month, text_no, record ORDER BY line_no) AS in_moves
        FROM lines
    ),
    records AS (
        SELECT file_month, text_no, record, {_FIRST_VALUES},
            string_agg(line, ' ' ORDER BY line_no) FILTER (in_moves AND line <> '') AS moves,
            first(bracket ORDER BY line_no) AS record_start,
            sum(strlen(line) + 1) FILTER (line <> '' OR line_no < last_no) AS record_bytes,
            last(line ORDER BY line_no) FILTER (line <> '') AS last_line,
            (site IS NOT NULL AND ends_with(last_line, game_result)) IS TRUE AS is_whole
        FROM marked GROUP BY file_month, text_no, record
    )"""

PARSE_TO_SILVER = f"WITH {_RECORDS_CTE} SELECT file_month, {GAME_COLUMNS_SQL} FROM records WHERE is_whole"

CURATE_TO_SILVER = (
    f"WITH silver_games AS ({PARSE_TO_SILVER}), {CURATED_CTE} SELECT * FROM curated"
)

PLAIN_MONTH_FOLDERS = f"""
    WITH {_RECORDS_CTE}
    SELECT * REPLACE (nullif(utc_date, '') AS utc_date) FROM (
        SELECT file_month, {GAME_COLUMNS_SQL} FROM records WHERE is_whole
        UNION ALL
        SELECT file_month, {GAME_COLUMNS_SQL} FROM silver_games
        WHERE file_month NOT IN (SELECT file_month FROM pgn_chunks)
    )"""

RERUN_MONTH = f"""
    SELECT file_month, utc_date, count(*) AS games, count(DISTINCT site) AS sites
    FROM ({PLAIN_MONTH_FOLDERS}) GROUP BY 1, 2"""

LOOKUP_GAMES = f"""
    WITH {_RECORDS_CTE},
    unaltered AS (
        SELECT file_month, text_no, record,
            string_agg(raw || if(line_no < last_no, chr(10), ''), '' ORDER BY line_no) AS raw
        FROM lines GROUP BY ALL
    ),
    indexed AS (
        SELECT file_month, row_number() OVER in_month AS record_no, site, is_whole,
            ltrim(raw, chr(13)) || coalesce(split_part(lead(raw) OVER in_text, '[', 1), '')
                AS pgn_text
        FROM records JOIN unaltered USING (file_month, text_no, record)
        WINDOW in_month AS (PARTITION BY file_month ORDER BY record_start),
            in_text AS (PARTITION BY file_month, text_no ORDER BY record)
    ),
    answers AS (
        SELECT request_id, indexed.* FROM game_requests AS asked JOIN indexed USING (site)
        UNION ALL
        SELECT request_id, indexed.*
        FROM game_requests AS asked JOIN indexed USING (file_month, record_no)
        WHERE asked.site IS NULL
    )
    SELECT * FROM (SELECT request_id FROM game_requests) LEFT JOIN answers USING (request_id)"""

RECHUNK_RECORDS = f"""
    WITH {_RECORDS_CTE},
    dealt AS (
        SELECT *,
            sum(record_bytes) OVER (PARTITION BY file_month ORDER BY record_start)
                - record_bytes AS bytes_before,
            least((sum(record_bytes) OVER (PARTITION BY file_month) + 7) // 8, 960 * 1024 * 1024)
                AS target
        FROM records
    )
    SELECT file_month, (bytes_before // target)::BIGINT AS file_no, count(*) AS records,
        sum(record_bytes)::BIGINT AS text_bytes, min(bytes_before)::BIGINT AS first_offset
    FROM dealt GROUP BY ALL"""

BRONZE_MANIFEST = """
    SELECT chunk_id, file_month, printf('chunk_%04d.pgn', chunk_no) AS file_name,
        strlen(pgn_text) AS text_bytes,
        coalesce(sum(strlen(pgn_text)) OVER earlier, 0)::BIGINT AS byte_offset,
        chunk_no - coalesce(max(chunk_no) OVER earlier + 1, 0) AS missing_before,
        (max(landed_at) OVER earlier > landed_at) IS TRUE AS overtook,
        starts_with(pgn_text, '[Event ') AS starts_with_game
    FROM pgn_chunks
    WINDOW earlier AS (
        PARTITION BY file_month ORDER BY chunk_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""

GAME_OFFSET_INDEX = f"""
    WITH {_RECORDS_CTE}
    SELECT file_month,
        row_number() OVER (PARTITION BY file_month ORDER BY record_start) AS record_no,
        chunk_no, (record_start - chunk_start)::BIGINT AS byte_offset, site, is_whole
    FROM records JOIN placed USING (file_month)
    WHERE record_start >= chunk_start AND record_start < chunk_start + strlen(pgn_text)"""

TAG_CENSUS = f"""
    WITH {_RECORDS_CTE},
    months AS (SELECT file_month, count(*) AS all_records FROM records GROUP BY ALL)
    SELECT file_month, name AS tag_name, count(DISTINCT (text_no, record)) AS records,
        count(*) AS tag_lines, count(*) FILTER (value = '') AS empty_values,
        count(DISTINCT value) AS distinct_values,
        count(DISTINCT (text_no, record)) / max(all_records) AS coverage,
        name IN ({_SCHEMA_TAGS}) AS in_schema
    FROM lines JOIN months USING (file_month)
    WHERE name IS NOT NULL GROUP BY file_month, name"""

_STARTED_AT = rf"""CASE WHEN regexp_full_match(utc_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    THEN ({VALID_DATE}) + try_cast(utc_time AS TIME) END"""

PARSE_ALL_TAGS = f"""
    WITH {_RECORDS_CTE},
    extra AS (
        SELECT file_month, text_no, record, name, first(value ORDER BY line_no) AS value
        FROM lines WHERE name NOT IN ({_SCHEMA_TAGS}) GROUP BY ALL
    ),
    listed AS (
        SELECT file_month, text_no, record,
            list({{'name': name, 'value': value}} ORDER BY name) AS tags
        FROM extra GROUP BY ALL
    )
    SELECT file_month, site, {_STARTED_AT} AS started_at, coalesce(tags, []) AS extra_tags
    FROM records LEFT JOIN listed USING (file_month, text_no, record) WHERE is_whole"""

PLAYER_SESSIONS = f"""
    WITH {_RECORDS_CTE},
    sides AS (
        SELECT {_STARTED_AT} AS started_at, unnest([white, black]) AS player,
            unnest([game_result = '1-0', game_result = '0-1']) AS won
        FROM records WHERE is_whole
    ),
    paused AS (
        SELECT *, started_at - lag(started_at) OVER (PARTITION BY player ORDER BY started_at)
            > INTERVAL 30 MINUTE AS after_pause
        FROM sides WHERE started_at IS NOT NULL AND player NOT IN ('', '?')
    ),
    numbered AS (
        SELECT *,
            count(*) FILTER (after_pause) OVER (PARTITION BY player ORDER BY started_at) AS sitting
        FROM paused
    )
    SELECT player, min(started_at) AS session_start, max(started_at) AS session_end,
        count(*) AS games, count(*) FILTER (won) AS wins
    FROM numbered GROUP BY player, sitting"""
