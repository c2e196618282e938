"""Test LSH banding, union-find and the n-gram Jaccard join against brute-force references."""

import random
from collections import Counter

import pytest

from chesslake.llm import queries, tables
from chesslake.llm.banding import Banding
from chesslake.llm.jaccard_join import JoinSettings, jaccard_join
from chesslake.llm.union_find import find_roots
from tests.helpers import read_rows
from tests.llm.brute_force import (
    find_connected_components,
    shingles,
    find_similar_pairs,
)
from tests.llm.invented import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    with_conflicting_columns,
    words,
)


def _expected_similar_pairs(texts: dict[int, str | None]) -> dict[tuple, float]:
    tokens = {
        doc_id: tuple((text or "").lower().split()) for doc_id, text in texts.items()
    }
    return find_similar_pairs(
        {doc_id: shingles(tokens[doc_id], 5) for doc_id in tokens}
    )


def _expected_clusters(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    edges = _expected_similar_pairs(texts)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (node, root, degrees[node])
        for node, root in find_connected_components(texts, edges).items()
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Build a corpus of near-duplicate and edge-case texts.

    It includes a dense cluster around the similarity threshold, a chain of near-duplicates,
    exact duplicates, and a pair with a Jaccard similarity of exactly 0.8.
    """
    rng = random.Random(1)
    base = words(rng, 120)
    chain = [words(rng, 100)]
    boundary_doc = words(rng, 14)
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 2))
    cluster = [replace_random_words(rng, base, rng.randint(0, 3)) for _ in range(150)]
    docs = [
        *cluster,
        *chain,
        *chain[:5],
        boundary_doc,
        boundary_doc[:12],
        boundary_doc[1:12],
    ]
    docs += [words(rng, 50) for _ in range(30)]
    docs = [
        *map(" ".join, docs),
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "Another start " + LONG_TEXT,
    ]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.9), (1.0, 0.99)]
)
def test_selects_most_selective_banding_that_meets_target_recall(threshold, recall):
    banding = Banding.for_recall(threshold, recall, 200)
    assert banding.hashes <= 200 and banding.recall(threshold) >= recall
    assert (
        Banding(200 // (banding.rows + 1), banding.rows + 1).recall(threshold) < recall
    )


def test_union_find_handles_long_paths_and_large_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(1000), 1000)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((node, node + 1) for node in range(2000, 2200)),
    ]
    edges += [(9999, node) for node in range(3000, 5000)] + [(7000, 7000)]
    roots_df = find_roots(
        spark.createDataFrame([*edges, *edges, (None, 1)], "a long, b long")
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots_df.collect()) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


@pytest.mark.parametrize(("block_nodes", "broadcast_rows"), [(256, 10**6), (16, -1)])
def test_clusters_and_pairs_match_brute_force(
    spark, configure, monkeypatch, texts, block_nodes, broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs_df = with_conflicting_columns(documents(spark, texts))
    join = jaccard_join(docs_df, JoinSettings(block_nodes=block_nodes))
    expected_clusters = _expected_clusters(dict(enumerate(texts)))
    assert sorted(join.classes().collect()) == expected_clusters
    assert sorted(join.class_ids().collect()) == [row[:2] for row in expected_clusters]

    expected_pairs = _expected_similar_pairs(
        {row.node: texts[row.node] for row in join.members.collect()}
    )
    assert 0.8 in expected_pairs.values()
    assert sorted(join.pairs().collect()) == sorted(
        (*pair, sim) for pair, sim in expected_pairs.items()
    )
    max_tile_size_df = (
        join.tiles().groupBy("cell", "low", "high").count().groupBy().max("count")
    )
    assert max_tile_size_df.first()[0] <= 3 * block_nodes


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = documents(spark, ["b", "b", "b", "a", "b", "a"], [None, 1, 1, 2, 2, 3])
    expected = [(1, 1, 1), (1, 1, 1), (2, 1, 1), (2, 1, 1), (3, 3, 0)]
    assert sorted(jaccard_join(docs_df).classes().collect()) == expected
    assert jaccard_join(documents(spark, [])).classes().collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    assert sorted(
        queries.near_duplicates(spark, sample_dir).collect()
    ) == _expected_clusters(texts)
