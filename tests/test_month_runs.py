"""Tests for monthly runs and backfills: layers, reruns, failure handling and the CLI."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chesslake import cli
from chesslake.operators.sampling import SamplingConfig
from chesslake.plans import analysis, ingest, month_run, publish
from tests.helpers import assert_same_rows, list_visible_files, collect_rows, values
from tests.invented import compress, game, pgn

SMALL_BALANCE = SamplingConfig(min_games=2, cap=3)


def write_raw_dump(lake, month: str, games: list[dict], tail: str = "") -> None:
    """Write a month's dump and a truncated archive to the raw folder, named like real downloads."""
    folder = Path(lake.raw_folder.removeprefix("file:"))
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"rated_{month}.pgn.zst").write_bytes(
        compress("".join(map(pgn, games)) + tail)
    )
    (folder / f"rated_{month}_cut.pgn.zst").write_bytes(compress(pgn(game(999)))[:-5])


@pytest.fixture
def march(lake):
    games = [game(number) for number in range(5)]
    games += [game(number, event_name="Rated Bullet game") for number in (5, 6)]
    games.append(game(7, moves="1. e4 1-0", utc_date="2024.03.06"))
    write_raw_dump(lake, "2024-03", games, tail='[Event "cut off"]\n')
    return "2024-03"


@pytest.mark.parametrize("run", [month_run.run_month, month_run.run_quiz_month])
@pytest.mark.parametrize(
    "month", ["", "2024-3", "2024-13", "2024-03\n", "../x", None, ["2024-03"]]
)
def test_rejects_invalid_month(lake, run, month):
    with pytest.raises(ValueError, match="expected a month"):
        run(lake, month)


def test_month_without_archives_raises(lake, march):
    with pytest.raises(FileNotFoundError, match="2024-04"):
        month_run.run_month(lake, "2024-04")


def test_rerun_overwrites_only_its_month_in_every_layer(lake, march):
    write_raw_dump(lake, "2024-04", [game(100)])
    month_run.run_months(lake, [march, "2024-04"])
    (march_folder,), april_folders = (
        lake.silver.locations([march]),
        lake.silver.locations()[1:],
    )
    date_partitions = {path.parent.name for path in list_visible_files(march_folder)}
    assert date_partitions == {"utc_date=2024.03.05", "utc_date=2024.03.06"}
    assert lake.games_with_eval.read([march]).count() == 7
    assert values(ingest.count_rejects(lake, [march]), "reason") == [
        "damaged_archive",
        "no_site",
    ]

    write_raw_dump(lake, march, [game(50)])
    month_run.run_month(lake, march)
    for table in (lake.silver, lake.games_with_eval):
        assert values(table.read(), "site") == [game(100)["site"], game(50)["site"]]
    assert lake.silver.locations(["2024-04"]) == april_folders
    assert [
        path.read_text() for path in list_visible_files(*lake.bronze.locations([march]))
    ] == [pgn(game(50))]
    assert values(ingest.count_rejects(lake, [march]), "reason") == ["damaged_archive"]


def test_rejected_records_are_stored_outside_silver_root(spark, lake, march):
    month_run.run_month(lake, march)
    assert lake.rejected_records.read().count() == 1
    assert spark.read.parquet(lake.silver.root).count() == 8


def test_plain_copy_reflects_only_successful_loads(spark, lake, march, call):
    write_raw_dump(lake, "2024-04", [])
    month_run.run_months(lake, [march, "2024-04"])
    root = call("plain-copy")
    april_files = list_visible_files(lake.plain_silver.location("2024-04"))
    assert spark.read.parquet(root).count() == 8
    with pytest.raises(Exception, match="bad row"):
        lake.silver.update(
            [march], lambda games: games.filter("raise_error('bad row')")
        )
    assert spark.read.parquet(root).count() == 8

    write_raw_dump(lake, march, [game(50, utc_date="????.??.??")])
    call("run", march)
    for folder in (root, lake.plain_silver.location(march)):
        assert pq.read_table(folder.removeprefix("file:"))["utc_date"].to_pylist() == [
            "????.??.??"
        ]
    assert list_visible_files(lake.plain_silver.location("2024-04")) == april_files
    assert spark.read.parquet(lake.plain_silver.location("2024-04")).isEmpty()


def test_failure_skips_downstream_stages(lake, march, monkeypatch):
    def read_then_delete_file(lake, months, original_read=ingest.bronze_text):
        text_df = original_read(lake, months)
        list_visible_files(*lake.bronze.locations())[0].unlink()
        return text_df

    monkeypatch.setattr(ingest, "bronze_text", read_then_delete_file)
    with pytest.raises(Exception, match="FileNotFoundError"):
        month_run.run_month(lake, march)
    assert lake.silver.months() == lake.month_reports.months() == []


def test_reingesting_reordered_games_yields_same_documents(lake):
    games = [game(number) for number in range(20)]
    snapshots = []
    for download in (games, games[::-1]):
        write_raw_dump(lake, "2024-03", download)
        month_run.run_quiz_month(lake, "2024-03", balance=SMALL_BALANCE)
        snapshots.append(publish.read_store(lake).drop("updated"))
    assert snapshots[0].count() == SMALL_BALANCE.cap
    assert_same_rows(*snapshots)


def test_custom_analysis_reads_one_month_and_overwrites_its_result(spark, lake, march):
    write_raw_dump(lake, "2024-04", [game(100)])
    ingest.backfill(lake)
    spark.range(3).createOrReplaceTempView("games")
    query = (
        "WITH mine AS (SELECT * FROM games) SELECT count(*) AS n FROM mine -- {all}\n;"
    )
    for month in (march, "2024-04", march):
        table = analysis.run_analysis(lake, month, "size", query)
    assert values(table.read(), "n") == [1, 8]
    assert spark.table("games").count() == 3

    table = analysis.run_analysis(
        lake, march, "dates", lambda df: df.groupBy("utc_date").count()
    )
    assert values(table.read(), "count") == [1, 7]
    with pytest.raises(ValueError, match="plain name"):
        analysis.run_analysis(lake, march, "../silver", query)


@pytest.fixture
def call(spark, lake, capsys, monkeypatch):
    """Return a function that runs the CLI against the lake and returns its stdout."""
    monkeypatch.setattr(cli, "get_session", lambda master: spark)

    def run_cli(*args):
        cli.main(["--lake", lake.root, *args])
        return capsys.readouterr().out.strip()

    return run_cli


def test_cli_run_export_and_locate(spark, lake, march, call):
    assert "Test Opening: Main Line" in call("run", march)
    assert "2024-03-Bullet" in call("quiz", march, "--min-games", "2", "--cap", "3")
    assert spark.read.parquet(call("locate", "silver")).count() == 8
    assert (
        spark.read.text(call("export", march, "pgn"))
        .filter("value LIKE '[Site%'")
        .count()
        == 8
    )

    documents = collect_rows(spark.read.json(call("export", march, "documents")))
    assert [len(document) for document in documents] == [25] * 5
    assert {(row["_id"] == row["GameID"], row["EloRange"]) for row in documents} == {
        (True, "1500")
    }

    keys = collect_rows(spark.read.json(call("export-keys")).orderBy("ID"))
    entries = [{"Month": march, "Range": {"Min": 1, "Max": 3}}]
    assert keys[0] == {"Event": "Blitz", "GameIDs": entries, "ID": "Blitz"}

    lake.create_views()
    assert spark.sql("SELECT * FROM silver JOIN store USING (site)").count() == 5
    for invalid_args in (["run", "March"], ["run", "2020-01"], ["locate", "nothing"]):
        with pytest.raises(SystemExit, match="2"):
            call(*invalid_args)


def test_cli_sync_and_audit(lake, march, call):
    month_run.run_quiz_month(lake, march, balance=SMALL_BALANCE)
    assert call("audit") == ""
    lake.quiz_games.update([march], lambda games: games.filter("event_name = 'Blitz'"))
    assert "delete" in call("sync", march)
    assert lake.store.read().count() == 3
    with pytest.raises(SystemExit, match="1"):
        call("audit")


def test_cli_ingests_late_files_and_compacts(lake, march, call):
    call("follow", "silver")
    late_file = Path(lake.raw_folder.removeprefix("file:")) / f"late_{march}.pgn.zst"
    late_file.write_bytes(compress(pgn(game(50))))
    call("follow", "silver")
    assert call("compact") == f"silver: {march}"
    assert lake.silver.read().count() == 9


def test_cli_loads_indexes_and_analyses_chunks(lake, call, tmp_path):
    folder = Path(lake.chunk_folder.removeprefix("file:")) / "2024-03"
    folder.mkdir(parents=True)
    text = pgn(game(1)) + pgn(game(2)) * 2
    (folder / "chunk_0000.pgn").write_text(text[:-100])
    (folder / "chunk_0001.pgn").write_text(text[-100:])
    (tmp_path / "sites.sql").write_text("SELECT max(site) AS last_site FROM games")

    call("load-chunks", "2024-03")
    assert game(2)["site"] in call("analyse", "2024-03", str(tmp_path / "sites.sql"))
    call("index", "2024-03")
    assert call("find", game(2)["site"]) == "\n".join([pgn(game(2))] * 2).strip()
