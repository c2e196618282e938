"""Tests for stratified sampling: sample sizes, bias and reproducibility."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chesslake.operators import keys, sampling
from chesslake.operators.sampling import STRATUM_KEYS, SamplingConfig
from chesslake.queries import curation_sql, sampling_sql
from chesslake.queries import sampling as queries
from tests.helpers import assert_same_rows, collect_rows, run_sql, values


def _count_by(rows, *columns) -> Counter:
    return Counter(
        tuple(row[column] for column in columns) for row in collect_rows(rows)
    )


def _create_games_df(
    spark, count: int, site: str = "string(id)", elo_range: str = "1500"
):
    return spark.range(count).selectExpr(
        "'2024-03' AS file_month",
        "'Blitz' AS event_name",
        f"int({elo_range}) AS elo_range",
        f"{site} AS site",
    )


@pytest.fixture(scope="module")
def quotas(data_dir):
    rows = run_sql(data_dir, sampling_sql.STRATUM_QUOTAS).to_pylist()
    return {tuple(row[column] for column in STRATUM_KEYS): row for row in rows}


@pytest.fixture(scope="module")
def candidates(data_dir):
    return _count_by(
        run_sql(data_dir, curation_sql.CURATE_GAMES), *STRATUM_KEYS, "site"
    )


def test_gold_sample_meets_quotas_with_contiguous_ids(
    spark, data_dir, quotas, candidates
):
    sample = collect_rows(queries.sample_to_gold(spark, data_dir))
    assert _count_by(sample, *STRATUM_KEYS) == +Counter(
        {key: row["quota"] for key, row in quotas.items()}
    )
    assert _count_by(sample, *STRATUM_KEYS, "site") <= candidates

    ids_by_month = defaultdict(list)
    ids_by_event = defaultdict(list)
    for row in sorted(
        sample, key=lambda row: (row["event_name"], row["numeric_game_id"])
    ):
        ids_by_month[row["file_month"]].append(row["numeric_game_id"])
        ids_by_event[row["file_month"], row["event_name"]].append(
            row["numeric_game_id"]
        )
    assert all(ids == list(range(1, len(ids) + 1)) for ids in ids_by_month.values())
    for row in sample:
        ids = ids_by_event[row["file_month"], row["event_name"]]
        assert (row["min_game_id"], row["max_game_id"]) == (ids[0], ids[-1])
        assert row["doc_id"] == f"{row['file_month']}-{row['numeric_game_id']}"


def test_bernoulli_sample_approximates_quotas(spark, data_dir, quotas, candidates):
    sample = collect_rows(queries.sample_strata_bernoulli(spark, data_dir))
    assert _count_by(sample, *STRATUM_KEYS, "site") <= candidates
    sizes = _count_by(sample, *STRATUM_KEYS, "sample_fraction")
    for stratum, row in quotas.items():
        quota = row["quota"]
        fraction = row["sample_fraction"]
        size = sizes.pop((*stratum, fraction), 0)
        assert abs(size - quota) <= 5 * math.sqrt(quota * (1 - fraction))
    assert not sizes


@pytest.mark.parametrize("draw", [sampling.draw_games, sampling.bernoulli_sample])
def test_sample_depends_on_seed_but_not_partitioning_or_order(spark, draw):
    games = _create_games_df(spark, 900, "nullif(string(id % 700), '5')")
    config = SamplingConfig(cap=50)
    baseline = collect_rows(draw(games.coalesce(1), config))
    assert_same_rows(
        draw(games.orderBy(F.desc("site")).repartition(7), config), baseline
    )
    assert _count_by(draw(games, SamplingConfig(cap=50, seed=11)), "site") != _count_by(
        baseline, "site"
    )


@pytest.mark.parametrize("draw", [sampling.draw_games, sampling.bernoulli_sample])
def test_hot_key_is_sampled_proportionally(spark, draw):
    sites = values(
        draw(_create_games_df(spark, 60_000, "if(id % 3 = 0, 'hot', string(id))")),
        "site",
    )
    assert sites.count("hot") == pytest.approx(2000 / 3, abs=90)
    assert len(set(sites)) == len(sites) - sites.count("hot") + 1


def test_caps_large_strata_and_drops_small_strata(spark):
    games = _create_games_df(
        spark, 7099, elo_range="if(id < 99, 0, if(id < 3000, 1200, 1500))"
    )
    assert _count_by(sampling.draw_games(games), "elo_range") == {
        (1200,): 2000,
        (1500,): 2000,
    }


def test_stratum_of_only_duplicates_meets_quota(spark):
    sample_df = sampling.draw_games(
        _create_games_df(spark, 500, "'same'"), SamplingConfig(cap=30)
    )
    assert values(keys.assign_sample_ids(sample_df), "numeric_game_id") == list(
        range(1, 31)
    )


def test_sample_ids_are_uncorrelated_with_elo_range(spark):
    sample_df = keys.assign_sample_ids(
        sampling.draw_games(_create_games_df(spark, 2300, elo_range="id DIV 2000"))
    )
    assert abs(sample_df.stat.corr("numeric_game_id", "elo_range")) < 0.15


def test_pruned_counts_yield_same_sample_after_appending_games(spark):
    config = SamplingConfig(min_games=20, cap=25)
    initial_counts = sampling.count_games_per_site(
        _create_games_df(spark, 600, "string(id % 250)", "id DIV 590")
    )
    new_counts = sampling.count_games_per_site(
        _create_games_df(spark, 300, "string(id + 100)", "id DIV 288")
    )
    pruned_counts = sampling.prune_site_counts(initial_counts, config)
    assert max(_count_by(pruned_counts, "elo_range").values()) <= config.cap
    assert_same_rows(
        sampling.sample_sites(pruned_counts.union(new_counts), config),
        sampling.sample_sites(initial_counts.union(new_counts), config),
    )
