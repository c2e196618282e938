"""An ordinal regression classifier for text quality, trained on graded ratings.

Ordered thresholds map a single linear score over hashed text features to grades. One model thus
provides both an expected grade for ranking and the probability of reaching each grade.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chesslake.functions.text import ColumnOrName, as_column
from chesslake.llm.batches import map_slices
from chesslake.llm.ordinal import Example, OrdinalModel, fit_ordinal
from chesslake.llm.tables import (
    select_texts_with_id,
    null_to_empty,
    materialize_to_storage,
)
from chesslake.llm.text_features import NUM_FEATURES, Featuriser

MAX_EXAMPLES = 20_000

_SPARSE_ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f2")])
_QUALITY_SCHEMA = "struct<expected_grade: double, at_least: array<double>>"


def _serialize_features(featurise: Featuriser, texts: pa.Array) -> pa.Array:
    row_indices, features, values = featurise(texts)
    entries = np.rec.fromarrays([features, values], dtype=_SPARSE_ENTRY_DTYPE)[
        np.argsort(row_indices, stable=True)
    ]
    end_offsets = np.cumsum(np.bincount(row_indices, minlength=len(texts)))
    return pa.array(
        [vector.tobytes() for vector in np.split(entries, end_offsets[:-1])],
        pa.binary(),
    )


def _deserialize_example(packed: bytes, grade: int) -> Example:
    entries = np.frombuffer(packed, _SPARSE_ENTRY_DTYPE)
    return entries["feature"], entries["value"], grade


def train_classifier(
    docs: DataFrame,
    ratings: DataFrame,
    num_grades: int,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text: ColumnOrName = "text",
) -> OrdinalModel:
    """Fit a model on ``ratings``, which label ids with a ``grade`` from 0 to ``num_grades`` - 1.

    Up to ``max_examples`` rated documents are sampled by id hash and used without truncation.
    Ratings with a null or unknown id or grade are ignored, as are texts with no words. An id with
    multiple ratings gets the lowest, and copies with the same grade are deduplicated. With no
    training examples, the model predicts the top grade as the most likely for every text.
    """
    texts = select_texts_with_id(docs, id_column, text)
    sampled_ratings = materialize_to_storage(
        ratings.filter(F.col("grade").between(0, num_grades - 1))
        .groupBy(F.col(id_column).alias("doc_id"))
        .agg(F.min("grade").cast("int").alias("grade"))
        .join(texts, "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    vector = map_slices(
        docs.sparkSession,
        "text",
        "binary",
        lambda: partial(_serialize_features, Featuriser()),
    )
    vectors = texts.join(F.broadcast(sampled_ratings), "doc_id").withColumn(
        "vector", vector
    )
    examples = vectors.groupBy("doc_id", "grade").agg(F.min("vector").alias("vector"))
    examples = (
        examples.filter("length(vector) > 0").select("vector", "grade").distinct()
    )
    # Sort deterministically so that the same sample reproduces exactly the same model.
    rows = examples.orderBy(F.xxhash64("vector"), "grade").toLocalIterator()
    return fit_ordinal(
        itertools.starmap(_deserialize_example, rows), NUM_FEATURES, num_grades
    )


class _QualityScorer:
    def __init__(
        self, features: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
    ) -> None:
        self._model = OrdinalModel(
            np.bincount(features, weights, NUM_FEATURES), thresholds
        )
        self._featurise = Featuriser()

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        row_indices, features, values = self._featurise(texts)
        scores = np.bincount(
            row_indices, self._model.weights[features] * values, len(texts)
        )
        has_words = np.bincount(row_indices, minlength=len(texts)) > 0
        tail_probs = self._model.tails(scores) * has_words[:, None]
        at_least = np.insert(tail_probs, 0, 1.0, axis=1)
        return pa.StructArray.from_arrays(
            [tail_probs.sum(axis=1), pa.array(list(at_least))],
            ["expected_grade", "at_least"],
        )


def with_quality(
    docs: DataFrame,
    model: OrdinalModel,
    text: ColumnOrName = "text",
    name: str = "quality",
) -> DataFrame:
    """Add struct column ``name`` with the ``expected_grade`` and an ``at_least`` array.

    ``at_least[g]`` is the probability of grade g or higher. Rows are scored independently on their
    full text. Null texts and texts with no words get grade 0 with probability 1.
    """
    nonzero_features = np.flatnonzero(model.weights)
    scorer_args = nonzero_features, model.weights[nonzero_features], model.thresholds
    quality = map_slices(
        docs.sparkSession,
        null_to_empty(text),
        _QUALITY_SCHEMA,
        _QualityScorer,
        *scorer_args,
    )
    return docs.withColumn(name, quality)


def meets_quality_threshold(
    grade: int, min_probability: float = 0.5, quality: ColumnOrName = "quality"
) -> Column:
    """Return whether the probability of ``grade`` or higher is at least ``min_probability``."""
    return as_column(quality)["at_least"][grade] >= min_probability
