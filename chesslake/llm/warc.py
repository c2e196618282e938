"""Write WARC archives, convert them to a splittable format, and read them in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
:func:`normalise_archives` incurs that cost once, rewriting each record as a separate gzip member
and storing the member offsets in a sidecar index. After that, any task can seek to any record.
"""

import gzip
import hashlib
import itertools
import json
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType

from chesslake.functions.text import ColumnOrName, regexp_extract_or_null
from chesslake.llm.batches import iter_record_batches
from chesslake.llm.tables import (
    broadcast_if_small,
    null_to_empty,
    materialize_to_storage,
)
from chesslake.llm.warc_records import (
    PAGE_URN_PREFIX,
    build_page_record,
    parse_record,
    split_records,
)
from chesslake.schemas import BINARY, LONG, STRING, build_schema
from chesslake.sources.files import RowDict, map_files, new_file, open_file
from chesslake.sources.folders import make_folder, qualify_path

# Below this size, a revisit record would be longer than the response that it replaces.
MIN_REVISIT_BYTES = 100
INDEX_SUFFIX = ".index.jsonl"

ARCHIVE_SCHEMA = build_schema(path=STRING, records=LONG)
NORMALISED_ARCHIVE_SCHEMA = build_schema(ARCHIVE_SCHEMA, source=STRING, problem=STRING)
INDEX_ENTRY_SCHEMA = build_schema(
    archive=STRING,
    offset=LONG,
    length=LONG,
    record_id=STRING,
    record_type=STRING,
    url=STRING,
)
RECORD_SCHEMA = build_schema(
    INDEX_ENTRY_SCHEMA,
    date=STRING,
    refers_to=STRING,
    payload_digest=STRING,
    http_headers=MapType(STRING, STRING),
    payload=BINARY,
)

_COMPRESSION_LEVEL = 2
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Records that start within the same byte range of this size are fetched in one request.
_FETCH_BYTES = 4 << 20


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to``, the id of a duplicate's original page. Matches on payload SHA-256 only."""
    digests = materialize_to_storage(
        pages.where(F.length("payload") >= min_bytes).select("digest", "page_id")
    )
    originals = materialize_to_storage(
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    revisits = (
        digests.join(broadcast_if_small(originals), "digest")
        .where("page_id > refers_to")
        .distinct()
    )
    return pages.join(
        broadcast_if_small(materialize_to_storage(revisits)),
        ["digest", "page_id"],
        "left",
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row into a new folder.

    Each task writes one archive as a single gzip stream. Returns the ``path`` and ``records`` count
    of each archive. Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id
    gets a response record and the others get revisit records. Null html becomes an empty payload
    and a null URL becomes ``about:blank``. Rows with a null id are dropped, and duplicate rows
    produce duplicate records.
    """
    folder = qualify_path(pages.sparkSession, folder)
    warc_date = crawled_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = (
        pages.where(F.isnotnull("page_id"))
        .select("page_id", "url", null_to_empty("html").cast("binary").alias("payload"))
        .withColumn("digest", F.unhex(F.sha2("payload", 256)))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{folder}/pages-{TaskContext.get().partitionId():06}.warc.gz"
        record_count = 0
        with (
            new_file(path) as file,
            gzip.GzipFile("", "wb", _COMPRESSION_LEVEL, file, mtime=0) as stream,
        ):
            for batch in itertools.chain([first_batch], batches):
                stream.writelines(
                    build_page_record(page, warc_date) for page in batch.to_pylist()
                )
                record_count += len(batch)
        yield pa.record_batch({"path": [path], "records": [record_count]})

    return materialize_to_storage(
        _with_revisits(pages, min_revisit_bytes).mapInArrow(
            write_partition, ARCHIVE_SCHEMA
        )
    )


def _normalise(source_path: str, target_path: str) -> int:
    """Rewrite an archive with one gzip member per record. The index is committed after the archive."""
    record_count = 0
    with (
        new_file(target_path + INDEX_SUFFIX) as index_file,
        new_file(target_path) as archive_file,
        open_file(source_path) as source_file,
        gzip.open(pa.BufferedInputStream(source_file, _FETCH_BYTES)) as stream,
    ):
        for record_count, (fields, chunks) in enumerate(split_records(stream), 1):
            offset, compressor = archive_file.tell(), zlib.compressobj(
                _COMPRESSION_LEVEL, wbits=_GZIP_WBITS
            )
            archive_file.writelines(filter(None, map(compressor.compress, chunks)))
            archive_file.write(compressor.flush())
            entry = {
                "archive": target_path.rpartition("/")[2],
                "offset": offset,
                "length": archive_file.tell() - offset,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
            }
            index_file.write(f"{json.dumps(entry)}\n".encode())
    return record_count


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archive at each ``path`` into ``folder``, indexed, with one gzip member per record.

    Input archives may have any number of members and records of any size. Record bytes are
    preserved. Returns each ``source`` with its new ``path`` and ``records`` count; a corrupt archive
    reports its error in ``problem`` and produces no file. Null paths are ignored and duplicate paths
    are processed once. Idempotent: a rerun writes the same files.
    """
    folder = qualify_path(archives.sparkSession, folder)
    make_folder(archives.sparkSession, folder)

    def normalise_archive(archive: RowDict) -> Iterator[RowDict]:
        source_path = archive["source"]
        stem = (
            source_path.rpartition("/")[2]
            .removesuffix(".gz")
            .removesuffix(".warc")
            .lstrip("._")
        )
        target_path = f"{folder}/{stem}-{hashlib.sha256(source_path.encode()).hexdigest()[:16]}.warc.gz"
        try:
            yield {"path": target_path, "records": _normalise(source_path, target_path)}
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"records": 0, "problem": str(error)}

    sources = materialize_to_storage(
        archives.selectExpr("path AS source").dropna().distinct()
    )
    return materialize_to_storage(
        map_files(
            sources.repartition(sources.count() or 1),
            normalise_archive,
            NORMALISED_ARCHIVE_SCHEMA,
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record offset index of a normalised folder. Filter it to read a subset of records."""
    entries = spark.read.json(
        folder, INDEX_ENTRY_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return entries.withColumn(
        "archive", F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "archive")
    )


def _fetch_records(entries: Iterator[RowDict]) -> Iterator[RowDict]:
    for path, archive_entries in itertools.groupby(entries, itemgetter("archive")):
        with open_file(path) as archive_file:
            for _, range_entries in itertools.groupby(
                archive_entries, lambda e: e["offset"] // _FETCH_BYTES
            ):
                range_entries = sorted(range_entries, key=itemgetter("offset"))
                start, end = (
                    range_entries[0]["offset"],
                    range_entries[-1]["offset"] + range_entries[-1]["length"],
                )
                data = memoryview(archive_file.read_at(end - start, start))
                for entry in range_entries:
                    member = data[entry["offset"] - start :][: entry["length"]]
                    yield entry | parse_record(zlib.decompress(member, _GZIP_WBITS))


def read_records(index: DataFrame) -> DataFrame:
    """Read and decompress each indexed record independently. Revisits have an empty ``payload``."""
    schema = to_arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _fetch_records(
            entry for batch in batches for entry in batch.to_pylist()
        )
        return iter_record_batches(
            records, schema, lambda record: record["length"] + len(record["payload"])
        )

    return index.select(INDEX_ENTRY_SCHEMA.names).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def extract_page_id(record_id: ColumnOrName) -> Column:
    """Extract the page id from a record id generated by :func:`write_archives`, otherwise null."""
    return regexp_extract_or_null(
        record_id, rf"\A<{PAGE_URN_PREFIX}.*:(-?\d+)>\z"
    ).cast("long")
