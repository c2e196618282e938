"""Tests that WARC archives round-trip and that normalisation preserves every record."""

import gzip
import random
import zlib
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest

from chesslake.llm import queries, queries_sql, warc
from tests.helpers import assert_same_rows, list_visible_files, collect_rows, values
from tests.llm.invented import LONG_TEXT, EDGE_CASE_TEXTS, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
CRAWLED_AT = datetime(2024, 3, 1, tzinfo=UTC)


def _make_warc_record(record_id: int, block: bytes) -> bytes:
    """Build a synthetic WARC record, formatted as a third-party crawler might write it."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


BLOCKS = [
    b"",
    b"text",
    _make_warc_record(9, b"nested"),
    random.Random(1).randbytes(5 << 20),
    b"last",
]
RECORDS = [
    _make_warc_record(record_id, block) for record_id, block in enumerate(BLOCKS)
]
WARC_BYTES = b"".join(RECORDS)


def _normalise(spark, base_dir: Path, **archives: bytes):
    for name, content in archives.items():
        (base_dir / f"{name}.warc.gz").write_bytes(content)
    paths = [(str(base_dir / f"{name}.warc.gz"),) for name in archives]
    paths_df = spark.createDataFrame([*paths, *paths, (None,)], "path string")
    return warc.normalise_archives(paths_df, str(base_dir / "out"))


@pytest.mark.parametrize("cut", [0, 100])
def test_each_record_becomes_an_indexed_gzip_member(spark, tmp_path, cut):
    archive = gzip.compress(WARC_BYTES[:cut], 1) + gzip.compress(WARC_BYTES[cut:], 1)
    for _ in range(2):
        (result,) = _normalise(spark, tmp_path, crawl=archive).collect()
    content = Path(result.path.removeprefix("file:")).read_bytes()
    assert result.records == len(RECORDS) and gzip.decompress(content) == WARC_BYTES

    index_df = warc.read_index(spark, str(tmp_path / "out"))
    for entry, record in zip(
        index_df.orderBy("offset").collect(), RECORDS, strict=True
    ):
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(content[entry.offset :][: entry.length]) == record
        )
        assert decompressor.eof and not decompressor.unused_data
    assert values(warc.read_records(index_df.repartition(3)), "payload") == sorted(
        BLOCKS
    )
    record_df = warc.read_records(index_df.filter("record_id = '<urn:test:4>'"))
    assert values(record_df, "payload") == [b"last"]


def test_corrupt_archives_are_reported_and_produce_no_output(spark, tmp_path):
    # Each archive is deliberately corrupt.
    results_df = _normalise(
        spark,
        tmp_path,
        cut_stream=gzip.compress(RECORDS[1])[:-4],
        cut_record=gzip.compress(RECORDS[1] + RECORDS[2][:-10]),
        wrong_length=gzip.compress(RECORDS[1].replace(b"length: 4", b"length: 3")),
        no_length=gzip.compress(b"WARC/1.1\r\n\r\n"),
        no_warc=gzip.compress(b"<html>"),
        no_gzip=RECORDS[1],
    )
    assert results_df.filter("problem IS NOT NULL AND path IS NULL").count() == 6
    assert list_visible_files(str(tmp_path / "out")) == []


def test_edge_case_long_and_duplicate_pages_round_trip(spark, tmp_path):
    # The CRLF in the URL simulates a header injection attempt.
    rows = [
        (-i, "https://a.example/é\r\nX: 1", html)
        for i, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(1, None, LONG_TEXT), *[(2, "", LONG_TEXT)] * 2, (None, None, "no id")]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    archives_df = warc.write_archives(pages_df, str(tmp_path / "my crawl"), CRAWLED_AT)
    warc.normalise_archives(archives_df, str(tmp_path / "my index"))
    records_df = warc.read_records(warc.read_index(spark, str(tmp_path / "my index")))

    actual = records_df.select(
        warc.extract_page_id("record_id"), "payload", warc.extract_page_id("refers_to")
    ).collect()
    expected = [
        (page_id, (html or "").encode(), None) for page_id, _, html in rows[:-3]
    ] + [(2, b"", 1)] * 2
    assert sorted(actual) == sorted(expected)
    assert set(values(records_df, "url")) == {
        "about:blank",
        "https://a.example/%C3%A9%0D%0AX:%201",
    }
    assert set(values(records_df, "date")) == {"2024-03-01T00:00:00Z"}


@pytest.mark.parametrize(
    "htmls", [None, [], [None, "", "x" * 99, "x" * 100, "é" * 50] * 3]
)
def test_revisit_records_match_reference_sql(spark, sample_dir, tmp_path, htmls):
    if htmls is not None:
        rows = [(100 - i, "https://a.example/", html) for i, html in enumerate(htmls)]
        spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(
            str(tmp_path / "pages.parquet")
        )
    data_dir = sample_dir if htmls is None else str(tmp_path)
    with duckdb.connect() as connection:
        connection.register(
            "pages", spark.read.parquet(f"{data_dir}/pages.parquet").toArrow()
        )
        expected = connection.sql(queries_sql.ARCHIVED_PAGES).to_arrow_table()
    assert_same_rows(collect_rows(queries.archived_pages(spark, data_dir)), expected)
