"""Path lookups and marker files on any Hadoop-compatible file system that Spark can access."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chesslake.functions.text import regexp_extract_or_null
from chesslake.months import MONTH_PATTERN


def get_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, which resolves identically on every node."""
    filesystem, path = get_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = get_hadoop_path(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, path = get_hadoop_path(spark, folder)
    filesystem.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder, raising ``OSError`` if the target exists or the rename fails."""
    filesystem, path = get_hadoop_path(spark, target)
    filesystem.mkdirs(path.getParent())
    if filesystem.exists(path) or not filesystem.rename(
        get_hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"cannot move {source} to {target}")


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    filesystem, path = get_hadoop_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


@contextmanager
def passing_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique temporary folder path under ``parent`` and delete the folder on exit."""
    temp_folder = f"{parent}/{label}-{uuid.uuid4().hex}"
    try:
        yield temp_folder
    finally:
        filesystem, path = get_hadoop_path(spark, temp_folder)
        filesystem.delete(path, True)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or ``[]`` if it does not exist."""
    filesystem, path = get_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    entries = filesystem.listStatus(path)
    names = (entries[index].getPath().getName() for index in range(len(entries)))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_marker(spark: SparkSession, location: str) -> str:
    """Read the content of a small text file."""
    filesystem, path = get_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_marker(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a small text file. Return ``False`` if it already exists."""
    filesystem, path = get_hadoop_path(spark, location)
    _, temp_path = get_hadoop_path(
        spark, f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    )
    stream = filesystem.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not filesystem.exists(path) and filesystem.rename(temp_path, path)


def locations_by_month(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Group the files and subfolders of ``folder`` by the month in their names."""
    locations: dict[str, list[str]] = {}
    for name in list_entry_names(spark, folder):
        if month_match := re.search(MONTH_PATTERN, name):
            locations.setdefault(month_match.group(), []).append(
                f"{qualify_path(spark, folder)}/{name}"
            )
    return locations


def month_locations(
    spark: SparkSession, folder: str, months: Sequence[str]
) -> list[str]:
    """Return the paths in ``folder`` for the given months.

    A missing month raises ``FileNotFoundError``, so that a wrong path cannot overwrite a loaded
    month with empty data.
    """
    available = locations_by_month(spark, folder)
    if missing_months := sorted(set(months) - set(available)):
        raise FileNotFoundError(
            f"{folder} holds nothing for {', '.join(missing_months)}"
        )
    return [location for month in months for location in available[month]]


def extract_month_from_path() -> Column:
    """Extract the month from the parent folder name in ``path``, falling back to the file name."""
    month = regexp_extract_or_null("path", rf"({MONTH_PATTERN})[^/]*(?:/[^/]*)?\z")
    return F.coalesce(
        month, F.raise_error(F.concat(F.lit("no month in the name of "), "path"))
    )
