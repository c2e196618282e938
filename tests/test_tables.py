"""Test table storage: partition overwrites, upserts, cleanup and partition values."""

import itertools
from datetime import timedelta

import pytest

from chesslake.operators.ranking import desc_integer_terms, deduplicate_by_key
from chesslake.schemas import LONG, STRING, build_schema
from tests.helpers import list_visible_files, create_df, get_physical_plan, values

SCHEMA = build_schema(file_month=STRING, day=STRING, n=LONG)


def latest(versions):
    return deduplicate_by_key(versions, ["day"], desc_integer_terms("n"))


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(
        spark, (dict(zip(SCHEMA.names, row)) for row in records), SCHEMA
    )


@pytest.fixture
def table(lake, rows):
    table = lake.table("test", SCHEMA, ["day"])
    table.overwrite(rows(("2024-01", "a", 1), ("2024-01", "b", 2), ("2024-02", "a", 3)))
    return table


def test_overwrite_replaces_whole_month_without_modifying_existing_files(table, rows):
    snapshot_df = table.read()
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in list_visible_files(table.root)
    }
    january_location, february_location = table.locations()
    table.overwrite(rows(("2024-01", "a", 4)))

    assert values(table.read(), "n") == [3, 4]
    assert table.locations(["2024-02"]) == [february_location]
    assert table.superseded_locations() == [january_location]
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes
    assert values(snapshot_df, "n") == [1, 2, 3]


def test_empty_overwrite_clears_month_and_marks_it_written(table, rows):
    table.overwrite(rows(), ["2024-01", "2024-03"])
    assert values(table.read(), "n") == [3]
    assert table.require(["2024-03"]) == ["2024-03"]
    with pytest.raises(FileNotFoundError, match="2024-04"):
        table.require(["2024-04"])


@pytest.mark.parametrize(
    ("month", "months"), [("2024-03", ["2024-01"]), (None, None), ("x", None)]
)
def test_overwrite_rejects_rows_from_unexpected_months(table, rows, month, months):
    with pytest.raises(ValueError):
        table.overwrite(rows((month, "a", 4)), months)
    assert values(table.read(), "n") == [1, 2, 3]


def test_upsert_rewrites_only_loads_with_matching_keys(table, rows):
    january_location, february_location = table.locations()
    table.upsert(rows(("2024-01", "c", 4)), "day", latest)
    assert {january_location, february_location} < set(table.locations())
    table.upsert(rows(("2024-02", "b", 5), ("2024-02", "b", 6)), "day", latest)
    assert table.superseded_locations() == [january_location]
    assert values(table.read(["2024-01"]), "n") == [1, 4]
    assert values(table.read(["2024-02"]), "n") == [3, 6]


def test_upsert_write_amplification_does_not_grow_with_table_size(lake, rows):
    table = lake.table("keyed", SCHEMA)
    stored_counts = [0]
    merge_input_counts = []

    def count_and_deduplicate(versions):
        merge_input_counts.append(versions.count())
        return latest(versions)

    for batch in range(10):
        # Insert 20 new keys; update one key from the previous batch and one from the first.
        keys = [*range(20 * batch, 20 * batch + 20), max(20 * batch - 1, 0), batch]
        table.upsert(
            rows(*(("2024-01", str(key), batch) for key in keys)),
            "day",
            count_and_deduplicate,
        )
        stored_counts.append(lake.spark.read.parquet(table.root).count())
    assert (
        max(after - before for before, after in itertools.pairwise(stored_counts)) <= 60
    )
    assert max(merge_input_counts) == 24
    assert table.read().count() == 200
    assert values(table.read().filter("day IN ('9', '10', '179')"), "n") == [0, 9, 9]


def test_cleanup_deletes_only_own_superseded_loads_past_retention(lake, table, rows):
    rerun_table = lake.table("test", SCHEMA, ["day"])
    other_run_locations = table.locations(["2024-01"])
    rerun_table.overwrite(rows(("2024-01", "a", 4), ("2024-03", "a", 5)))
    rerun_table.overwrite(rows(("2024-01", "a", 6)))
    assert not rerun_table.free_replaced(timedelta(hours=1))
    with rerun_table.new_load(["2024-04"]) as uncommitted_path:
        rows(("2024-04", "a", 7)).write.partitionBy("file_month", "day").parquet(
            uncommitted_path
        )
        assert list(rerun_table.free_replaced(timedelta(0))) == ["2024-01"]
    assert not rerun_table.free_replaced(timedelta(0))
    assert values(rerun_table.read(), "n") == [3, 5, 6, 7]
    assert rerun_table.superseded_locations() == other_run_locations


def test_partition_column_round_trips_arbitrary_strings(table, rows):
    days = [
        "",
        " ",
        "..",
        "007",
        "????.??.??",
        "__HIVE_DEFAULT_PARTITION__",
        "a/b=%",
        "é" * 300,
    ]
    table.overwrite(rows(*(("2024-03", day, 0) for day in [*days, None])))
    assert values(table.read(["2024-03"]), "day") == [*days, None]


def test_day_filter_prunes_other_partitions(table):
    for path in list_visible_files(table.root):
        if "day=a" in path.parts:
            path.write_bytes(b"deliberately corrupted")
    filtered_df = table.read().filter("day = 'b'")
    assert values(filtered_df, "n") == [2]
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(filtered_df)
