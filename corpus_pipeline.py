"""Filter and deduplicate raw documents, then pack them into training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. The
three filter stages preserve all columns of ``docs``, including any extra ones. They drop rows with
a null ID and remove duplicate rows. Null text is treated as an empty string, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from chesslake.llm import corpus
from chesslake.llm.jaccard_join import jaccard_join
from chesslake.llm.tables import filter_kept_documents
from chesslake.scratch import new_scratch_path, workspace


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk, toxic and empty documents using a classifier trained on the corpus labels."""
    return filter_kept_documents(docs, corpus.classify_document_quality(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest ID."""
    return filter_kept_documents(docs, corpus.flag_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (word 5-gram Jaccard >= 0.8)."""
    clusters_df = jaccard_join(docs).class_ids()
    return filter_kept_documents(
        docs, clusters_df.selectExpr("doc_id", "doc_id = class_id AS kept")
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and an offset within it."""
    return corpus.place_pieces(docs)


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each result to Parquet for the next stage to read."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = new_scratch_path(spark, name)
        with workspace(spark):
            stage(spark, docs, sf_dir).write.parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
