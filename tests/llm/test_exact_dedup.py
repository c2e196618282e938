"""Test quotient filters against ``Counter`` and exact deduplication against reference SQL."""

from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chesslake.llm import corpus, queries, queries_sql, tables
from chesslake.llm.exact_dedup import ascii_lower, find_exact_duplicates
from chesslake.llm.quotient_filter import QuotientFilter
from tests.helpers import assert_same_rows
from tests.llm.invented import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)

COUNTS_STRATEGY = st.dictionaries(
    st.integers(0, 2**62), st.integers(1, 3) | st.sampled_from([257, 70_000])
)


def _run_reference_sql(docs_df):
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.filter("doc_id IS NOT NULL").toArrow())
        return connection.sql(queries_sql.EXACT_DUPLICATES).to_arrow_table()


@settings(deadline=None)
@given(st.lists(COUNTS_STRATEGY, min_size=1, max_size=4), st.integers(0, 62))
def test_filter_serialization_and_merge_preserve_counts(partitions, bits):
    partitions = [
        np.repeat(np.array(list(part), np.int64), list(part.values()))
        for part in partitions
    ]
    partitions = [part % (1 << bits) for part in partitions]
    serialized = [QuotientFilter.of(part, bits).to_bytes() for part in partitions]
    merged = QuotientFilter.merge(map(QuotientFilter.from_bytes, serialized))
    assert list(zip(*merged.items())) == sorted(
        Counter(np.concatenate(partitions).tolist()).items()
    )


def test_filter_stores_duplicates_compactly():
    assert len(QuotientFilter.of(np.full(1_000_000, 12345), 56).to_bytes()) < 64


@pytest.mark.parametrize(("bits", "broadcast_rows"), [(56, 10**6), (2, -1)])
def test_duplicate_groups_are_exact_with_fingerprint_collisions_and_edge_cases(
    spark, configure, monkeypatch, bits, broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_rows)
    texts = [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        LONG_TEXT,
        LONG_TEXT.upper(),
        LONG_TEXT + ".",
        *["hot"] * 3000,
    ]
    edge_case_ids_df = documents(
        spark, ["hot", "twice", "twice", "other"], [None, -1, -1, -1]
    )
    docs_df = with_conflicting_columns(documents(spark, texts).union(edge_case_ids_df))
    result_df = find_exact_duplicates(
        docs_df, ascii_lower("text"), keep_largest=True, fingerprint_bits=bits
    )
    assert_same_rows(result_df, _run_reference_sql(docs_df))


def test_default_is_case_sensitive_and_keeps_smallest_id(spark):
    result_df = find_exact_duplicates(documents(spark, ["a", "A", "a"])).drop(
        "text_sha256"
    )
    assert sorted(result_df.collect()) == [
        (0, 0, 2, True),
        (1, 1, 1, True),
        (2, 0, 2, False),
    ]
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = _run_reference_sql(corpus.read_table(spark, sample_dir, "documents"))
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)
