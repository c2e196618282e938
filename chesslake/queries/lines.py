"""Line-by-line parsing of PGN text."""

from pyspark.sql import DataFrame, SparkSession

from chesslake.operators import lines
from chesslake.operators.tuning import ensure_parallelism
from chesslake.sources.datasets import PGN_CHUNKS, PGN_LINES
from chesslake.sources.lake import Lake


def tag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw PGN lines into key-value pairs."""
    return lines.parse_tag_lines(PGN_LINES.read(spark, data_dir))


def running_game_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line a running game ID within its file, regardless of file size."""
    lines_with_ids = lines.with_game_ids(tag_lines(spark, data_dir))
    return lines_with_ids.select("file_id", "line_no", "start_of_game", "game_id")


def pivot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the key-value lines into one row per game."""
    return lines.pivot_games(lines.with_game_ids(tag_lines(spark, data_dir)))


def parse_chunks_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each chunk independently, dropping games at its boundaries; return the stored games."""
    trimmed_table = Lake.in_scratch(spark).trimmed
    trimmed_table.overwrite(
        lines.parse_trimmed_games(ensure_parallelism(PGN_CHUNKS.read(spark, data_dir)))
    )
    return trimmed_table.read()
