"""DuckDB SQL equivalents of the queries in :mod:`chesslake.queries.streams`.

Once a stream has processed all its input, its output must exactly match its batch counterpart.
"""

from chesslake.queries.chunks_sql import PARSE_TO_SILVER
from chesslake.queries.publishing_sql import PUBLISH_DOCUMENTS
from chesslake.queries.sampling_sql import SAMPLE_STRATA_EXACT
from chesslake.queries.shared_sql import RESULT_COUNTS, TYPED_CTE
from chesslake.queries.silver_sql import DEDUPE_SILVER

STREAM_STITCH_CHUNKS = PARSE_TO_SILVER
STREAM_DEDUPE_GAMES = DEDUPE_SILVER
STREAM_BALANCED_SAMPLE = SAMPLE_STRATA_EXACT
STREAM_PUBLISH_DOCUMENTS = PUBLISH_DOCUMENTS

STREAM_DAILY_RESULTS = f"""
    WITH {TYPED_CTE} SELECT game_date, speed, {RESULT_COUNTS} FROM typed GROUP BY game_date, speed"""
