"""Stratified sampling that makes every rating range of an event equally likely.

Ratings cluster around 1500, so a quiz sampled from all games could be won by always answering 1500.
A *stratum* is a month, an event and a rating range. Within a month and event, every stratum that
meets the minimum size contributes the same *quota* of games.

All randomness comes from hashing the games with the seed, so a sample does not depend on row order,
file layout or task retries. Duplicate rows are aggregated into counts before any shuffle, so a
heavily duplicated game costs no more than any other.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chesslake.operators.ranking import deduplicate_by_key
from chesslake.scratch import materialize

EVENT_KEYS = ("file_month", "event_name")
STRATUM_KEYS = (*EVENT_KEYS, "elo_range")


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling settings: skip strata under ``min_games`` and take at most ``cap`` games from each."""

    min_games: int = 100
    cap: int = 2000
    seed: int = 10

    def __post_init__(self) -> None:
        if self.min_games < 1 or self.cap < 1:
            raise ValueError(f"min_games and cap must be positive, got {self}")

    def quota(self) -> Column:
        """Return the quota of each row's stratum, given the stratum size in ``games``."""
        is_eligible = F.col("games") >= self.min_games
        min_size = F.min(F.when(is_eligible, F.col("games"))).over(
            Window.partitionBy(*EVENT_KEYS)
        )
        return F.when(is_eligible, F.least(min_size, F.lit(self.cap))).otherwise(0)

    def uniform(self, *columns: Column | str) -> Column:
        """Hash the seed and the columns to a uniform value strictly between 0 and 1."""
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), *columns), 24) + 0.5
        ) / 2**40


def _fingerprint(columns: Sequence[str]) -> Column:
    # Spark's hashes skip nulls, so include null flags to keep (x, null) and (null, x) distinct.
    return F.expr(
        f"xxhash64({', '.join(f'`{name}`, isnull(`{name}`)' for name in columns)})"
    )


def _sort_key_bucket(sort_key: Column) -> Column:
    """Assign positive random sort keys to log-scale buckets, each about 20% wider than the last.

    Even a very large stratum then has few buckets, and the lowest ones contain few games.
    """
    return F.floor(4 * F.log2(sort_key))


def count_games_per_stratum(games: DataFrame) -> DataFrame:
    """Count the ``games`` in each stratum."""
    return games.groupBy(*STRATUM_KEYS).agg(F.count("*").alias("games"))


def with_quotas(
    stratum_sizes: DataFrame, balance: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Add each stratum's ``quota`` and the corresponding ``sample_fraction`` of its games."""
    quotas = stratum_sizes.withColumn("quota", balance.quota())
    return quotas.withColumn("sample_fraction", F.col("quota") / F.col("games"))


def sweep_quota_params(
    stratum_sizes: DataFrame, minimums: Sequence[int], caps: Sequence[int]
) -> DataFrame:
    """Compute sample sizes per month and event for each combination of minimum size and cap."""
    is_eligible = F.col("games") >= F.col("min_games")
    elo_range = F.when(is_eligible, F.col("elo_range"))
    return (
        stratum_sizes.withColumn("min_games", F.explode(F.lit(list(minimums))))
        .groupBy(*EVENT_KEYS, "min_games")
        .agg(
            F.count_if(is_eligible).alias("strata"),
            F.coalesce(F.min(F.when(is_eligible, F.col("games"))), F.lit(0)).alias(
                "smallest"
            ),
            F.min(elo_range).alias("lowest_range"),
            F.max(elo_range).alias("highest_range"),
        )
        .withColumn("cap", F.explode(F.lit(list(caps))))
        .withColumn("quota", F.least("smallest", "cap"))
        .withColumn("sampled_games", F.col("strata") * F.col("quota"))
        .select(
            *EVENT_KEYS,
            *("min_games", "cap", "strata", "quota", "sampled_games"),
            *("lowest_range", "highest_range"),
        )
    )


def bernoulli_sample(
    games: DataFrame, balance: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Sample each game with its stratum's ``sample_fraction``, meeting the quotas in expectation.

    For duplicate rows, the expected number of copies is kept, using stochastic rounding.
    """
    row_counts = materialize(
        games.groupBy(*games.columns).agg(F.count("*").alias("copies"))
    )
    quotas = with_quotas(
        row_counts.groupBy(*STRATUM_KEYS).agg(F.sum("copies").alias("games")), balance
    )
    random_value = balance.uniform(_fingerprint(games.columns))
    sampled_copies = F.floor(
        F.col("copies") * F.col("sample_fraction") + random_value
    ).cast("int")
    return (
        row_counts.join(materialize(quotas.filter("quota > 0")), list(STRATUM_KEYS))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(True), sampled_copies)))
        .select(*games.columns, "sample_fraction")
    )


def _limit_per_stratum(
    candidates: DataFrame,
    order_by: Sequence[Column | str],
    limit: Column,
    balance: SamplingConfig,
) -> DataFrame:
    """Rank each stratum's candidates and keep those with fewer than ``limit`` games ``ahead``.

    A candidate represents ``copies`` games and is sorted by its bucket (``band``), then by
    ``order_by``. ``limit`` may reference the stratum's ``games`` and ``quota``, which are also
    returned. Buckets are counted first, so only the few within the limit are shuffled and sorted.
    """
    candidates = materialize(candidates)
    stratum_window = Window.partitionBy(*STRATUM_KEYS)
    copies = F.col("copies")
    top_buckets = (
        candidates.groupBy(*STRATUM_KEYS, "band")
        .agg(F.sum(copies).alias("copies"))
        .repartition(*EVENT_KEYS)
        .withColumn("games", F.sum(copies).over(stratum_window))
        .withColumn(
            "ahead", F.sum(copies).over(stratum_window.orderBy("band")) - copies
        )
        .withColumn("quota", balance.quota())
        .filter(F.col("ahead") < limit)
        .drop("copies")
    )
    bucket_window = Window.partitionBy(*STRATUM_KEYS, "band").orderBy(*order_by)
    return (
        candidates.join(materialize(top_buckets), [*STRATUM_KEYS, "band"])
        .withColumn(
            "ahead", F.col("ahead") + F.sum(copies).over(bucket_window) - copies
        )
        .filter(F.col("ahead") < limit)
    )


def count_games_per_site(games: DataFrame) -> DataFrame:
    """Project curated games to site counts for :func:`sample_sites`, with ``copies`` = 1 per row."""
    return games.select(*STRATUM_KEYS, "site", F.lit(1).cast("long").alias("copies"))


def _select_top_sites(
    site_counts: DataFrame, limit: Column, balance: SamplingConfig
) -> DataFrame:
    sort_key = F.md5(F.concat(F.coalesce("site", F.lit("")), F.lit(f"|{balance.seed}")))
    candidates = (
        site_counts.groupBy(*STRATUM_KEYS, "site")
        .agg(F.sum("copies").alias("copies"))
        .withColumn(
            "band",
            _sort_key_bucket(
                F.conv(F.substring(sort_key, 1, 12), 16, 10).cast("long") + 1
            ),
        )
    )
    return _limit_per_stratum(
        candidates, [sort_key, F.asc_nulls_last("site")], limit, balance
    )


def sample_sites(
    site_counts: DataFrame, balance: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Sample exactly the quotas, ordered by ``md5(site + '|' + seed)`` and numbered by ``draw_no``.

    The sample is reproducible from the game URLs. Duplicates of a site get consecutive numbers.
    """
    last_draw_no = F.least(F.col("ahead") + F.col("copies"), "quota")
    draw_no = F.explode(F.sequence(F.col("ahead") + 1, last_draw_no)).alias("draw_no")
    return _select_top_sites(site_counts, F.col("quota"), balance).select(
        *STRATUM_KEYS, draw_no, "site"
    )


def prune_site_counts(
    site_counts: DataFrame, balance: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Prune site counts to at most ``cap`` rows per stratum without affecting future samples.

    New games can only move a site later in the sort order, so sites beyond the cap are never
    sampled. Their counts are added to the last retained site to preserve the stratum size.
    """
    preceding_games = F.col("ahead")
    copies = F.col("copies")
    copies = F.when(
        preceding_games + copies >= balance.cap, F.col("games") - preceding_games
    ).otherwise(copies)
    top_sites = _select_top_sites(site_counts, F.lit(balance.cap), balance)
    return top_sites.select(*STRATUM_KEYS, "site", copies.alias("copies"))


def _build_sample_candidates(
    fingerprint_counts: DataFrame, balance: SamplingConfig
) -> DataFrame:
    """Expand each fingerprint's ``all_copies`` into candidates with a uniform sort key, ``due``.

    Only the first ``cap`` copies can be sampled. If there are more, the next order statistic is
    generated directly from a sum of exponential spacings (Renyi, 1953). That candidate represents
    all remaining copies, and the first ``cap`` keys are distributed uniformly below it.
    """
    all_copies = F.col("all_copies")
    copy_no = F.col("copy")

    def add_spacing(acc: Column, index: Column) -> Column:
        return acc - F.log(balance.uniform("fingerprint", -index)) / (
            all_copies - index
        )

    spacing_sum = F.aggregate(
        F.sequence(F.lit(0), F.lit(balance.cap)), F.lit(0.0), add_spacing
    )
    max_sort_key = F.when(all_copies > balance.cap, -F.expm1(-spacing_sum)).otherwise(
        1.0
    )
    is_overflow = copy_no > balance.cap
    fraction = F.when(is_overflow, 1.0).otherwise(
        balance.uniform("fingerprint", copy_no)
    )
    return (
        fingerprint_counts.withColumn("due", max_sort_key)
        .selectExpr(
            "*", f"explode(sequence(1, least(all_copies, {balance.cap + 1}))) AS copy"
        )
        .withColumn("due", F.col("due") * fraction)
        .withColumn("band", _sort_key_bucket(F.col("due")))
        .withColumn(
            "copies", F.when(is_overflow, all_copies - balance.cap).otherwise(1)
        )
        .drop("all_copies")
    )


def draw_games(
    games: DataFrame, balance: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Sample exactly the quotas uniformly without replacement, counting each duplicate separately.

    Adds ``lot``, a random sort key for the sampled games. Sampling runs on fingerprints; full rows
    are only fetched for the selected games.
    """
    games = games.withColumn("fingerprint", _fingerprint(games.columns))
    row_keys = [*STRATUM_KEYS, "fingerprint"]
    candidates = _build_sample_candidates(
        games.groupBy(*row_keys).agg(F.count("*").alias("all_copies")), balance
    )
    top_candidates = _limit_per_stratum(
        candidates, ["due", "fingerprint", "copy"], F.col("quota"), balance
    )
    sampled_keys = materialize(
        top_candidates.select(*row_keys, F.xxhash64("copy", "fingerprint").alias("lot"))
    )
    distinct_rows = deduplicate_by_key(
        games.join(sampled_keys, row_keys, "left_semi"), row_keys, [F.lit(0)]
    )
    return distinct_rows.join(sampled_keys, row_keys).drop("fingerprint")
