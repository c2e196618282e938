"""Streaming jobs that consume parsed or sampled games."""

from pyspark.sql import DataFrame

from chesslake.analytics import outcomes
from chesslake.months import collect_distinct_months
from chesslake.operators import dedupe, sampling
from chesslake.operators.curation import QuizRules, curate
from chesslake.operators.sampling import SamplingConfig
from chesslake.plans import publish
from chesslake.scratch import materialize
from chesslake.sources.lake import Lake
from chesslake.sources.versions import Batch
from chesslake.streaming.runner import Stream


def daily_results(lake: Lake, games: DataFrame) -> Stream:
    """Maintain game and result counts per day and speed in ``lake.daily_results``.

    The state store holds only a few counts per day, so no watermark is needed and late games are
    never dropped.
    """

    def process_batch(counts_df: DataFrame, batch: Batch) -> None:
        lake.daily_results.overwrite(counts_df)

    return Stream(
        lake, "daily_results", outcomes.daily_results(games), process_batch, "complete"
    )


def dedupe_games(lake: Lake, games: DataFrame) -> Stream:
    """Deduplicate games into ``lake.latest_games``, keeping the most recently loaded version."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        lake.games_without_site.append(dedupe.filter_missing_site(batch_df), batch)
        lake.latest_games.upsert(
            dedupe.to_game_versions(batch_df), "site", dedupe.last_loaded, batch
        )

    return Stream(lake, "dedupe_games", games, process_batch)


def balanced_sample(
    lake: Lake,
    games: DataFrame,
    rules: QuizRules = QuizRules(),
    balance: SamplingConfig = SamplingConfig(),
) -> Stream:
    """Maintain the few candidates per stratum that can still be sampled, without rereading games.

    Use :func:`current_sample` to sample from them at any time.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_counts_df = materialize(batch_df)
        lake.sample_candidates.update(
            collect_distinct_months(new_counts_df),
            lambda existing_df: sampling.prune_site_counts(
                existing_df.unionByName(new_counts_df), balance
            ),
            batch,
        )

    return Stream(
        lake,
        "balanced_sample",
        sampling.count_games_per_site(curate(games, rules)),
        process_batch,
    )


def current_sample(lake: Lake, balance: SamplingConfig = SamplingConfig()) -> DataFrame:
    """Return an exactly balanced sample of all games :func:`balanced_sample` has processed."""
    return sampling.sample_sites(lake.sample_candidates.read(), balance)


def publish_documents(lake: Lake, gold_games: DataFrame) -> Stream:
    """Upsert gold games into the document store; an older run never overwrites a newer one."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        publish.upsert_games(lake, batch_df, batch)

    return Stream(lake, "publish_documents", gold_games, process_batch)
