"""Queries that run each operator over the full tables of a corpus, given ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
Archives and intermediate tables are written under ``spark.checkpoint.dir``.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chesslake.llm import corpus, token_counts, warc
from chesslake.llm.corpus import read_table
from chesslake.llm.jaccard_join import jaccard_join
from chesslake.llm.line_dedup import remove_duplicate_lines
from chesslake.llm.neighbours import find_nearest_neighbours
from chesslake.llm.pieces import with_round_trip
from chesslake.llm.tables import null_to_empty
from chesslake.llm.tokenizer_files import tokenizer_path
from chesslake.scratch import new_scratch_path

QUERY_SAMPLE_INTERVAL = 100


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence and offset of every document piece."""
    return corpus.place_pieces(_read_texts(spark, data_dir))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = tokenizer_path(corpus.SENTENCEPIECE_MODEL_FILE)
    return with_round_trip(_read_texts(spark, data_dir), model_path).select(
        "doc_id",
        F.size("round_trip.ids").cast("long").alias("n_tokens"),
        (F.col("round_trip.decoded") == null_to_empty("text")).alias("decodes_exactly"),
        "round_trip.ids",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalise them, and read back each record's metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    archives = warc.write_archives(
        pages, f"{archive_dir}/monolithic", datetime.now(UTC)
    )
    normalised = warc.normalise_archives(archives, f"{archive_dir}/seekable")
    if corrupt_archive := normalised.filter(F.isnotnull("problem")).first():
        raise OSError(f"{corrupt_archive.source}: {corrupt_archive.problem}")

    is_revisit = F.col("record_type") == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("long")
    header_digest = F.substring_index("payload_digest", ":", -1)
    return warc.read_records(warc.read_index(spark, f"{archive_dir}/seekable")).select(
        warc.extract_page_id("record_id").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th embedding, searching all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and whether it is kept."""
    return corpus.classify_document_quality(_read_texts(spark, data_dir), data_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return jaccard_join(_read_texts(spark, data_dir)).classes()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    return corpus.flag_exact_duplicates(_read_texts(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many characters fit in the context window."""
    model_path = tokenizer_path(corpus.SENTENCEPIECE_MODEL_FILE)
    return token_counts.with_prefix_counts(
        _read_texts(spark, data_dir), model_path
    ).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > corpus.CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_length(corpus.CONTEXT_TOKENS).alias(
            "chars_within_limit"
        ),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return remove_duplicate_lines(_read_texts(spark, data_dir))
