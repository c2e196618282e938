"""Jobs recover from task failures, and intermediate results are written to shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from chesslake import scratch
from chesslake.operators.curation import curate
from chesslake.operators.sampling import SamplingConfig
from chesslake.plans import ingest, month_run, quiz
from chesslake.sources.archives import land_archives
from chesslake.sources.datasets import PGN_ARCHIVES, SILVER_GAMES
from chesslake.sources.files import new_file
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    list_visible_files,
    create_df,
    select_columns,
    read_rows,
    values,
)
from tests.invented import EPOCH, archive, game


def fail_first_task_attempts(df):
    """Return the same rows, but fail each task's first attempt after it emits all its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.fixture
def shared(spark, tmp_path, monkeypatch) -> Path:
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    return tmp_path / "shared"


def test_task_retries_do_not_drop_or_duplicate_games(spark, lake, awkward_dir):
    land_archives(
        fail_first_task_attempts(PGN_ARCHIVES.read(spark, awkward_dir)), lake.raw_folder
    )
    months = lake.raw_months()
    ingest.parse_to_silver(
        lake, fail_first_task_attempts(ingest.read_archive_blocks(lake, months)), months
    )
    expected = brute_force.parse_archives(read_rows(awkward_dir, "pgn_archives"))
    assert_same_rows(
        lake.silver.read().select("archive_id", "record_no"),
        select_columns(
            (row for row in expected if not row["reason"]), "archive_id", "record_no"
        ),
    )


def test_task_retries_produce_same_sample_and_ids(spark, lake):
    curated_df = curate(
        create_df(
            spark, (game(number % 40) for number in range(60)), SILVER_GAMES.schema
        )
    )
    samples = []
    for games in (curated_df, fail_first_task_attempts(curated_df)):
        quiz.sample_to_gold(
            lake, games, ["2024-03"], SamplingConfig(min_games=2, cap=25), EPOCH
        )
        samples.append(lake.quiz_games.read())
    assert samples[0].count() == 25
    assert_same_rows(*samples)


def test_partially_written_file_is_not_visible(tmp_path):
    with pytest.raises(InterruptedError), new_file(f"{tmp_path}/games.pgn") as file:
        file.write(b"half")
        raise InterruptedError
    assert list_visible_files(str(tmp_path)) == []


def test_workspace_cleans_up_only_its_own_tables(spark, shared):
    outer_df = scratch.materialize(spark.range(3))
    files_before = list_visible_files(str(shared))
    with pytest.raises(InterruptedError), scratch.workspace(spark):
        assert scratch.materialize(outer_df).count() == 3
        assert list_visible_files(str(shared)) != files_before
        raise InterruptedError
    assert list_visible_files(str(shared)) == files_before
    assert values(outer_df, "id") == [0, 1, 2]


def test_month_run_cleans_up_intermediate_tables(spark, lake, shared):
    archive_rows = [archive(1, [game(1), game(2)])]
    land_archives(create_df(spark, archive_rows, PGN_ARCHIVES.schema), lake.raw_folder)
    month_run.run_quiz_month(lake, "2024-03", balance=SamplingConfig(min_games=2))
    assert list(shared.iterdir()) == []
    assert lake.store.read().count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(**settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    configured_session = make_cluster_session(
        **{"spark.checkpoint.dir": "hdfs://cluster.example/work/"}
    )
    assert scratch.shared_folder(configured_session) == "hdfs://cluster.example/work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_cluster_session())
