"""Check that the physical plans scale to large inputs."""

import re

import pytest

from chesslake.operators import records
from chesslake.operators.curation import curate
from chesslake.operators.tuning import ensure_parallelism
from chesslake.queries import chunks, curation, lines, players, reports, sampling
from chesslake.schemas import GAME_SCHEMA
from chesslake.sources.pgn_text import read_pgn
from tests.helpers import (
    assert_same_rows,
    list_visible_files,
    create_df,
    get_physical_plan,
)
from tests.invented import game, pgn


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Simulate large inputs: disable automatic broadcast joins and split scans across all cores."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.maxMetadataStringLength": "5000",
        }
    )


def _get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", "".join(re.findall("ReadSchema: struct(<.*>)", plan)))
    )


def test_parsing_and_curation_do_not_shuffle_text_or_pass_it_to_python(spark, tmp_path):
    (tmp_path / "games.pgn").write_text(pgn(game()))
    games = curate(
        records.filter_complete_games(
            records.parse_records(read_pgn(spark, [str(tmp_path)]))
        )
    )
    (python_node,) = re.findall(
        r"\w*(?:Exchange|Python|Arrow).*", get_physical_plan(games)
    )
    assert "_opens_its_split(xxhash64(" in python_node and "value" not in python_node
    assert games.count() == 1


def test_only_required_tags_are_extracted(spark, tmp_path):
    parsed_df = records.filter_complete_games(
        records.parse_records(read_pgn(spark, [str(tmp_path)]))
    )
    extracted_tags = re.findall(
        r'\\\[(\w+) \("', get_physical_plan(parsed_df.select("eco"))
    )
    assert sorted(extracted_tags) == ["ECO", "Result", "Site"]


@pytest.mark.parametrize(
    "query",
    [
        curation.curate_games,
        curation.annotate_moves,
        lines.tag_lines,
        reports.ply_table,
    ],
)
def test_row_level_transforms_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        lines.pivot_tags,
        chunks.bronze_manifest,
        chunks.player_sessions,
        sampling.assign_contiguous_ids,
        sampling.sample_strata_exact,
        sampling.sample_strata_bernoulli,
        players.tournament_standings,
        players.player_records,
    ],
)
def test_plan_has_no_single_partition_broadcast_cross_join_or_python_udf(
    spark, sample_dir, stored_plans, query
):
    forbidden_nodes = "SinglePartition|Broadcast|CartesianProduct|BatchEvalPython"
    for plan in [get_physical_plan(query(spark, sample_dir)), *stored_plans]:
        assert not re.search(forbidden_nodes, plan)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.top_openings, {"opening"}),
        (reports.white_win_rate, {"game_result"}),
        (players.head_to_head, {"white", "black", "game_result"}),
        (players.player_retention, {"white", "black", "file_month"}),
        (reports.time_trouble_blunders, {"event_name", "moves"}),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, query, columns):
    assert _get_scanned_columns(get_physical_plan(query(spark, sample_dir))) == columns


def test_cheap_quiz_filters_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(curation.select_quiz_games(spark, sample_dir))
    pushed_filters = re.search("PushedFilters: (.*)", plan).group(1)
    assert (
        "StringContains(moves,eval)" in pushed_filters
        and "In(termination" in pushed_filters
    )


def test_top_n_limits_apply_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        reports.top_openings(spark, sample_dir)
    )
    leaderboard_plan = get_physical_plan(players.monthly_leaderboard(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", leaderboard_plan)


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        ensure_parallelism(spark.range(100, numPartitions=cores))
    )
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == cores
    )


def test_plain_copy_does_not_shuffle_or_sort(spark, lake):
    dates = [
        f"2024.{month:02d}.{day:02d}" for month in range(1, 7) for day in range(1, 26)
    ]
    dates += [None, "", "????.??.??", "1 March"]
    games = create_df(
        spark,
        ({"file_month": "2024-03", "utc_date": date} for date in dates * 2),
        GAME_SCHEMA,
    )
    lake.silver.overwrite(games)
    lake.plain_silver.refresh()

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "plain_games/_staged" in plan and not re.search("Exchange|Sort", plan)
    assert len(list_visible_files(lake.plain_silver.root)) <= len(dates)
    assert_same_rows(
        spark.read.parquet(lake.plain_silver.root).select(GAME_SCHEMA.names), games
    )
