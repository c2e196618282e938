"""Read the tables in a corpus directory and run operators on them with preset settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chesslake.llm import exact_dedup, packing, quality
from chesslake.llm.byte_bpe import with_token_ids
from chesslake.llm.tokenizer_files import tokenizer_path

BYTE_BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 4096

# Quality grades from worst to best: harmful, low quality, and suitable for training.
TOXIC, JUNK, CLEAN = GRADES = range(3)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``.

    Also caps the size of Arrow batches sent to Python workers, unless the session already has a
    limit configured.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def ratings(labels_df: DataFrame) -> DataFrame:
    """Derive ``grade`` from the ``quality`` and ``toxic`` flags, or null if inconclusive."""
    grade = (
        F.when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), CLEAN)
    )
    return labels_df.select("doc_id", grade.alias("grade"))


def classify_document_quality(docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Score documents with a classifier trained on ``data_dir``; flag likely clean ones as kept."""
    train_df, labels_df = (
        read_table(docs_df.sparkSession, data_dir, t) for t in ("documents", "labels")
    )
    model = quality.train_classifier(train_df, ratings(labels_df), len(GRADES))
    return quality.with_quality(docs_df, model).select(
        "doc_id",
        "quality.expected_grade",
        F.col("quality.at_least")[CLEAN].alias("clean_probability"),
        quality.meets_quality_threshold(CLEAN).alias("kept"),
    )


def flag_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Flag duplicate texts, ignoring ASCII case, and mark the largest id in each group as kept."""
    return exact_dedup.find_exact_duplicates(
        docs_df, exact_dedup.ascii_lower("text"), keep_largest=True
    )


def place_pieces(docs_df: DataFrame) -> DataFrame:
    """Return the packed position of each document piece, with a checksum instead of its ids."""
    tokenized_df = with_token_ids(
        docs_df.select("doc_id", "text"), tokenizer_path(BYTE_BPE_TOKENIZER_FILE)
    )
    pieces_df = packing.split_into_pieces(tokenized_df, SEQUENCE_TOKENS, EOS_TOKEN_ID)
    checksummed_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_sequences(checksummed_df, SEQUENCE_TOKENS)
