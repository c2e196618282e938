"""Helpers for reading and writing files as byte streams on executors.

A monthly archive far exceeds the 2 GB per-row limit of Spark's ``binaryFile`` source, so tasks
receive file paths and stream the content through ``pyarrow.fs``.
"""

import heapq
import math
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chesslake.schemas import BINARY, TIMESTAMP, INT, LONG, STRING, build_schema
from chesslake.session import get_int_setting
from chesslake.sources.folders import make_folder

MIB = 1 << 20
# A late-arriving file may have an old modification time, and streams would skip it by default.
MAX_FILE_AGE = "36500d"

RowDict = dict[str, Any]

_LISTING_SCHEMA = build_schema(path=STRING, modificationTime=TIMESTAMP, length=LONG)
_BYTES_PER_TASK = 128 * MIB
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 16 * 1024
_MAX_TASKS_PER_CORE = 32
_BYTES_PER_ARROW_BATCH = 2 * MIB
# Use large reads, since each read is a separate request on an object store.
_READ_BYTES = 4 * MIB


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow file system and a path on it."""
    if location.startswith(("/", "file:")):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", location), safe="/:@")
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_bytes(
    location: str, size: int = _READ_BYTES, start: int = 0, end: int = sys.maxsize
) -> Iterator[bytes]:
    """Yield a file's bytes between two offsets, at most ``size`` at a time."""
    with open_file(location) as file:
        end = min(end, file.size())
        for offset in range(start, end, size):
            yield file.read_at(min(size, end - offset), offset)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it on success, so task retries are safe."""
    filesystem, path = _resolve_filesystem(location)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        yield file
    filesystem.move(temp_path, path)


def move_file(source: str, target: str) -> None:
    """Move a file, unless the target already exists from an earlier task attempt."""
    (filesystem, source_path), (_, target_path) = _resolve_filesystem(
        source
    ), _resolve_filesystem(target)
    if not filesystem.get_file_info(target_path).is_file:
        filesystem.create_dir(target_path.rpartition("/")[0])
        filesystem.move(source_path, target_path)


def task_count(spark: SparkSession, total_bytes: int, bytes_per_task: int) -> int:
    """Return the number of tasks to use for ``total_bytes``, as a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(total_bytes / bytes_per_task / cores) or 1
    return cores * min(
        tasks_per_core, get_int_setting(spark, "maxTasksPerCore", _MAX_TASKS_PER_CORE)
    )


def _assign_files_to_tasks(sizes: Iterable[int], num_tasks: int) -> Iterator[int]:
    """Greedily assign each file to the least-loaded task, yielding the task index."""
    loads = [(0, task) for task in range(num_tasks)]
    for size in sizes:
        load, task = loads[0]
        heapq.heapreplace(loads, (load + size + _OPEN_COST_BYTES, task))
        yield task


def _iter_file_metadata(
    location: str, suffix: str
) -> Iterator[tuple[str, datetime, int]]:
    filesystem, path = _resolve_filesystem(location)
    file_infos = [filesystem.get_file_info(path)]
    if file_infos[0].type == pyarrow.fs.FileType.Directory:
        file_infos = filesystem.get_file_info(
            pyarrow.fs.FileSelector(path, recursive=True)
        )
    for info in file_infos:
        if info.is_file and info.base_name.endswith(suffix):
            yield location + info.path.removeprefix(path), info.mtime, info.size


def list_files_distributed(
    spark: SparkSession, locations: Iterable[str], suffix: str
) -> DataFrame:
    """Like :func:`list_files`, but lists on executors to scale to millions of small files.

    The listing is recomputed on every action, so materialize it if it is used more than once.
    """

    def list_location(row: RowDict) -> Iterator[RowDict]:
        return (
            dict(zip(_LISTING_SCHEMA.names, file))
            for file in _iter_file_metadata(row["location"], suffix)
        )

    locations_df = spark.createDataFrame(
        pa.table({"location": pa.array(locations, pa.string())})
    )
    return map_files(locations_df, list_location, _LISTING_SCHEMA)


def list_files(spark: SparkSession, locations: Iterable[str], suffix: str) -> DataFrame:
    """List the files at or under ``locations``, balanced across partitions by size.

    Unlike Spark's file sources, this includes empty files, because an empty archive indicates a
    failed download. The listing is held in driver memory, which is fine for archives and bronze
    files (a few thousand per month).
    """
    files = [
        file for location in locations for file in _iter_file_metadata(location, suffix)
    ]
    files.sort(key=lambda file: (-file[2], file[0]))

    sizes = [size for _, _, size in files]
    num_tasks = task_count(spark, sum(sizes), _BYTES_PER_TASK)
    schema = build_schema(_LISTING_SCHEMA, task=INT)
    rows = [
        dict(zip(schema.names, (*file, task)))
        for file, task in zip(files, _assign_files_to_tasks(sizes, num_tasks))
    ]
    listing = spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
    return listing.repartitionById(num_tasks, "task").drop("task")


def watch_files(
    spark: SparkSession, folder: str, suffix: str, files_per_batch: int
) -> DataFrame:
    """Stream the non-empty files arriving under ``folder``, with the schema of :func:`list_files`."""
    make_folder(spark, folder)
    return (
        spark.readStream.format("binaryFile")
        .schema(build_schema(_LISTING_SCHEMA, content=BINARY))
        .options(
            pathGlobFilter=f"*{suffix}",
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=MAX_FILE_AGE,
        )
        .load(folder)
        .select(_LISTING_SCHEMA.names)
    )


def map_files(
    files: DataFrame,
    process: Callable[[RowDict], Iterable[RowDict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``process`` to each row of ``files`` on executors, buffering only a few MiB of output.

    Output rows inherit any columns they do not set from the input row. Row size is estimated from
    the binary ``content`` or ``pieces`` column.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_file(file: RowDict) -> Iterator[RowDict]:
        try:
            yield from process(file)
        except Exception as error:
            if "path" in file:
                error.add_note(f"while working on {file['path']}")
            raise

    def process_batches(batches):
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for result in process_file(file):
                rows.append(file | result)
                buffered_bytes += sum(
                    map(len, result.get("pieces") or [result.get("content", b"")])
                )
                if buffered_bytes >= _BYTES_PER_ARROW_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(process_batches, schema)


def for_each_file(files: DataFrame, action: Callable[[RowDict], None]) -> None:
    """Run ``action`` on each row of ``files`` on executors. The action must be idempotent."""

    def process(file):
        action(file)
        return ()

    map_files(files, process, build_schema(path=STRING)).write.format("noop").mode(
        "append"
    ).save()


def _write_file(file: RowDict) -> None:
    with new_file(file["path"]) as output:
        output.write(file["content"])


def write_files(files: DataFrame) -> None:
    """Write each row's binary ``content`` to its ``path``."""
    for_each_file(files, _write_file)
