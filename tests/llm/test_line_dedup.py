"""Test fuzzy line deduplication against a brute-force reference."""

import random
import re

import pytest

from chesslake.llm import line_dedup, queries, tables
from chesslake.llm.line_dedup import (
    LineDedupSettings,
    find_duplicate_lines,
    remove_duplicate_lines,
)
from tests.helpers import get_physical_plan, read_rows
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


def _expected_deduplicated_texts(texts: dict[int, str | None]) -> dict[int, str | None]:
    first_seen = {}
    for doc_id in sorted(texts):
        for line_no, line in enumerate((texts[doc_id] or "").split("\n")):
            if re.search(r"(?a)\S", line):
                first_seen.setdefault(line, (doc_id, line_no))
    shingle_sets = {pos: shingles(line, 8) for line, pos in first_seen.items()}
    kept_positions = set(
        find_connected_components(
            shingle_sets, find_similar_pairs(shingle_sets)
        ).values()
    )

    def deduplicate_text(doc_id, text):
        lines = (((doc_id, i), line) for i, line in enumerate(text.split("\n")))
        return "\n".join(
            line
            for pos, line in lines
            if line not in first_seen or pos in kept_positions
        )

    return {
        doc_id: text and deduplicate_text(doc_id, text)
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(("pivot_growth", "broadcast_rows"), [(64, 10**6), (12, -1)])
def test_dense_clusters_chains_and_edge_cases_match_brute_force(
    spark, configure, monkeypatch, stored_plans, pivot_growth, broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(line_dedup, "_PIVOT_GROWTH", pivot_growth)
    rng = random.Random(1)
    base, chain = words(rng, 40), [words(rng, 40)]
    for _ in range(20):
        chain.append(replace_random_words(rng, chain[-1], 1))
    cluster = [replace_random_words(rng, base, rng.randint(0, 3)) for _ in range(200)]
    lines = [*map(" ".join, cluster + chain), *["Menu", "", " "] * 30]
    lines += ["é" * 8 + "abcd", "é" * 8 + "abc"]
    rng.shuffle(lines)
    texts = [*("\n".join(lines[start::40]) for start in range(40)), *EDGE_CASE_TEXTS]
    texts += [LONG_TEXT, f"Menu\n{LONG_TEXT} and more\n"]

    docs_df = with_conflicting_columns(documents(spark, texts))
    result_df = remove_duplicate_lines(docs_df, LineDedupSettings(recall=0.999999))
    assert result_df.columns == [*docs_df.columns, "lines_removed"]
    assert dict(
        result_df.select("doc_id", "text").collect()
    ) == _expected_deduplicated_texts(dict(enumerate(texts)))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian",
        "".join([get_physical_plan(result_df), *stored_plans]),
    )


def test_recall_near_threshold_for_short_long_and_repetitive_lines(spark):
    rng, texts = random.Random(2), []
    for word_count, repeats in [(4, 1), (30, 1), (400, 1), (30, 20)] * 250:
        line = " ".join(words(rng, word_count)) + " "
        suffix_len = len(shingles(line * repeats, 8)) // 4
        texts.append(
            f"{line * repeats}\n{line * repeats}{''.join(words(rng, suffix_len))[:suffix_len]}"
        )
    duplicates_df = find_duplicate_lines(documents(spark, texts)).where(
        "doc_id = keep_id AND line_no = 1"
    )
    counts_by_case = dict(
        duplicates_df.groupBy(duplicates_df.doc_id % 4).count().collect()
    )
    assert len(counts_by_case) == 4 and min(counts_by_case.values()) >= 0.97 * 250


def test_minhash_runs_once_per_distinct_line_and_generate_does_not_hash_shingles(
    spark, stored_plans
):
    lines_df = line_dedup._explode_lines(
        documents(spark, ["Menu\nMenu", "Menu"]), "doc_id", "text"
    )
    assert line_dedup._compute_minhash_signatures(lines_df, LineDedupSettings()).select(
        "copies"
    ).collect() == [(3,)]
    after_shuffle, before_shuffle = stored_plans[-1].split("Exchange hashpartitioning")
    assert "crc32" in after_shuffle and "crc32" not in before_shuffle

    bitmaps_df = line_dedup._compute_parity_bitmaps(
        lines_df.selectExpr("key AS node", "line"), 8
    )
    assert not re.search("Generate.*lambdafunction", get_physical_plan(bitmaps_df))


def test_shingle_counts_are_exact_across_block_boundaries(spark):
    lines = [("aé€𝄞 bcdefghijklmnopqrstuvw" * 3)[:length] for length in range(1, 75)]
    encoded_df = documents(spark, lines).withColumn(
        "line", line_dedup._encode_fixed_width("text")
    )
    for line, hashes in encoded_df.select(
        "text", line_dedup._hash_shingles("line", 8)
    ).collect():
        assert len(hashes) == max(len(line) - 7, 1)
        assert len(set(hashes)) == len(shingles(line, 8))


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = documents(
        spark, ["a\na", "a\nb\na", "a\nb\na", "b\nc", "d\na"], [None, 1, 1, 2, 2]
    )
    assert remove_duplicate_lines(docs_df).orderBy("doc_id", "text").collect() == [
        (None, "a\na", 0),
        (1, "a\nb", 1),
        (1, "a\nb", 1),
        (2, "c", 1),
        (2, "d", 1),
    ]
    assert remove_duplicate_lines(documents(spark, [])).collect() == []


def test_small_sample_matches_brute_force(spark, snapshots):
    data_dir = str(snapshots / "sf0.001")
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(data_dir, "documents")}
    result_df = queries.deduplicated_lines(spark, data_dir).select("doc_id", "text")
    assert dict(result_df.collect()) == _expected_deduplicated_texts(texts)
