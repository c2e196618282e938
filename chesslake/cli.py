"""Command-line interface: ``python -m chesslake --lake FOLDER COMMAND``."""

import argparse
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import functions as F

from chesslake.months import validate_months
from chesslake.operators import keys
from chesslake.operators.sampling import SamplingConfig
from chesslake.plans import analysis, export, ingest, lookup, month_run, publish
from chesslake.scratch import workspace
from chesslake.session import get_session
from chesslake.sources.archives import read_archive_stream
from chesslake.sources.chunks import read_chunks, read_chunk_stream
from chesslake.sources.lake import Lake
from chesslake.streaming import archives, chunks

_ARCHIVE_STREAMS = {
    "silver": archives.archives_to_silver,
    "curated": archives.curate_upsert,
    "quiz": archives.quiz_months,
    "sessions": archives.sessions,
}
_SHOWN_ROWS = 100


def _run_pipeline(lake: Lake, options: argparse.Namespace) -> None:
    """Load a month's archives into silver and build the gold reports."""
    month_run.run_month(lake, options.month)
    report = lake.month_reports.read([options.month])
    report.orderBy("report", "games", ascending=[True, False]).show(
        _SHOWN_ROWS, truncate=False
    )
    ingest.count_rejects(lake, [options.month]).show(truncate=False)


def _build_quiz(lake: Lake, options: argparse.Namespace) -> None:
    """Build a stratified sample from a month's archives and publish it to the document store."""
    sampling_config = SamplingConfig(options.min_games, options.cap, options.seed)
    month_run.run_quiz_month(lake, options.month, balance=sampling_config)
    lake.keys.read([options.month]).orderBy("min_game_id").show(
        _SHOWN_ROWS, truncate=False
    )
    ingest.count_rejects(lake, [options.month]).show(truncate=False)


def _load_chunks(lake: Lake, options: argparse.Namespace) -> None:
    """Load a month's chunk files into silver."""
    months = [options.month]
    load_fn = ingest.curate_to_silver if options.curate else ingest.parse_to_silver
    load_fn(lake, ingest.read_chunk_blocks(lake, months), months)
    ingest.count_rejects(lake, months).show(truncate=False)


def _index_chunks(lake: Lake, options: argparse.Namespace) -> None:
    """Index the start offset of each game in a month's chunk files."""
    lookup.index_chunks(lake, [options.month])


def _find_games(lake: Lake, options: argparse.Namespace) -> None:
    """Look up games by site URL in the indexed chunk files and print their PGN text."""
    matching_games = lookup.find_games(lake, F.col("site") == options.site)
    if matching_games.isEmpty():
        raise ValueError(f"no indexed game has the address {options.site!r}")
    for game in matching_games.orderBy("file_month", "record_no").toLocalIterator():
        print(game.pgn_text)


def _export_parquet(lake: Lake, options: argparse.Namespace) -> None:
    """Refresh the plain Parquet copy of silver for external readers and print its fixed path."""
    lake.plain_silver.refresh()
    print(lake.plain_silver.root)


def _backfill(lake: Lake, options: argparse.Namespace) -> None:
    """Load every archived month that is missing from silver."""
    print("loaded:", ", ".join(ingest.backfill(lake)) or "nothing")


def _run_sql_analysis(lake: Lake, options: argparse.Namespace) -> None:
    """Run an SQL file over a month's `games` and save the result in gold under the file's name."""
    sql_path = options.sql_file
    table = analysis.run_analysis(
        lake, options.month, sql_path.stem, sql_path.read_text()
    )
    table.read([options.month]).show(_SHOWN_ROWS, truncate=False)


def _export_month(lake: Lake, options: argparse.Namespace) -> None:
    """Export a month's games as PGN or its documents as JSON Lines, and print the output path."""
    months = [options.month]
    if options.what == "pgn":
        export.export_pgn(lake, lake.silver.read(lake.silver.require(months)))
        print(*lake.pgn_export.locations(months), sep="\n")
    else:
        export.export_documents(lake, months)
        print(*lake.document_export.locations(months), sep="\n")


def _export_keys(lake: Lake, options: argparse.Namespace) -> None:
    """Export all months' key ranges as JSON Lines for the application, and print the output path."""
    export.export_keys(lake)
    print(*lake.key_export.locations())


def _sync_store(lake: Lake, options: argparse.Namespace) -> None:
    """Sync the store with a month's sample, deleting stale documents from earlier, larger samples."""
    sample = lake.quiz_games.read(lake.quiz_games.require([options.month]))
    publish.sync_months(lake, sample).groupBy("action").count().show()


def _audit_key_ranges(lake: Lake, options: argparse.Namespace) -> None:
    """Check key ranges for gaps, overlaps and missing or mismatched documents; exit 1 on failure."""
    key_ranges = lake.keys.read()
    audit_results = [
        keys.audit_contiguity(key_ranges).filter("status != 'ok' OR copies > 1"),
        keys.audit_coverage(key_ranges, lake.store.read()).filter(
            "missing_ids > 0 OR wrong_event > 0"
        ),
    ]
    failed_audits = [
        violations for violations in audit_results if not violations.isEmpty()
    ]
    for violations in failed_audits:
        violations.show(_SHOWN_ROWS, truncate=False)
    if failed_audits:
        raise SystemExit(1)


def _follow(lake: Lake, options: argparse.Namespace) -> None:
    """Process the files that have arrived since the stream last ran."""
    if options.stream == "chunks":
        chunk_files = read_chunk_stream(lake.spark, lake.chunk_folder)
        stream = chunks.stitch_chunks(lake, read_chunks(chunk_files))
    else:
        stream = _ARCHIVE_STREAMS[options.stream](
            lake, read_archive_stream(lake.spark, lake.raw_folder)
        )
    if options.every:
        stream.run(processingTime=options.every)
    else:
        stream.catch_up()


def _finish_chunks(lake: Lake, options: argparse.Namespace) -> None:
    """Stop waiting for chunks that `follow chunks` has not received."""
    chunks.finish_chunks(lake)


def _compact(lake: Lake, options: argparse.Namespace) -> None:
    """Compact the month partitions that streaming writes have split into many small files."""
    for name, table in lake.tables().items():
        if months := table.compact():
            print(f"{name}:", ", ".join(months))


def _locate_table(lake: Lake, options: argparse.Namespace) -> None:
    """Print a table's current storage paths, for use by other tools."""
    folder = lake.contents().get(options.table)
    if folder is None:
        raise ValueError(
            f"no table {options.table!r}; there are {', '.join(lake.contents())}"
        )
    for location in (
        folder.superseded_locations() if options.superseded else folder.locations()
    ):
        print(location)


def _parse_month(text: str) -> str:
    try:
        return validate_months([text])[0]
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chesslake")
    parser.add_argument("--lake", required=True, help="the lake's root folder")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, handler, takes_month=True):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        if takes_month:
            subparser.add_argument("month", type=_parse_month, help="yyyy-MM")
        return subparser

    add_command("run", _run_pipeline)
    quiz_parser = add_command("quiz", _build_quiz)
    quiz_parser.add_argument(
        "--min-games",
        type=int,
        default=SamplingConfig.min_games,
        help="smallest stratum",
    )
    quiz_parser.add_argument(
        "--cap", type=int, default=SamplingConfig.cap, help="most games per stratum"
    )
    quiz_parser.add_argument("--seed", type=int, default=SamplingConfig.seed)
    load_chunks_parser = add_command("load-chunks", _load_chunks)
    load_chunks_parser.add_argument(
        "--curate", action="store_true", help="load the quiz games only"
    )
    add_command("index", _index_chunks)
    add_command("find", _find_games, takes_month=False).add_argument("site")
    add_command("plain-copy", _export_parquet, takes_month=False)
    add_command("backfill", _backfill, takes_month=False)
    add_command("analyse", _run_sql_analysis).add_argument("sql_file", type=Path)
    add_command("export", _export_month).add_argument(
        "what", choices=["pgn", "documents"]
    )
    add_command("export-keys", _export_keys, takes_month=False)
    add_command("sync", _sync_store)
    add_command("audit", _audit_key_ranges, takes_month=False)
    follow_parser = add_command("follow", _follow, takes_month=False)
    follow_parser.add_argument("stream", choices=[*_ARCHIVE_STREAMS, "chunks"])
    follow_parser.add_argument(
        "--every", help="keep running and look this often, such as '10 minutes'"
    )
    add_command("finish-chunks", _finish_chunks, takes_month=False)
    add_command("compact", _compact, takes_month=False)
    locate_parser = add_command("locate", _locate_table, takes_month=False)
    locate_parser.add_argument("table")
    locate_parser.add_argument(
        "--superseded", action="store_true", help="print the replaced folders"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid input, print an error message and exit with status 2."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = get_session(options.master)
    try:
        with workspace(spark):
            options.action(Lake(spark, options.lake), options)
    except (FileNotFoundError, ValueError) as error:
        parser.error(str(error))
