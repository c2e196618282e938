"""Partitioned tables with an explicit schema and month-level overwrites."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from chesslake.functions.text import is_full_match
from chesslake.schemas import LONG, REJECTED_COLUMN, STRING, build_schema
from chesslake.scratch import materialize, workspace
from chesslake.session import tuned_file_listing, parallel_partition_writes
from chesslake.sources.folders import exists, move, list_entry_names, passing_folder
from chesslake.sources.versions import LOAD, SET_ASIDE, Batch, VersionedFolder

type Transform = Callable[[DataFrame], DataFrame]

# Partition values that round-trip through a directory name on any file system. Spark reads '' back
# as null and fails on long names, so other values go to the null partition and are stored in the
# data files instead.
_PARTITION_VALUE_PATTERN = "[A-Za-z0-9?.-]{1,64}"

_ROW_POSITION_COLUMNS = ["_file", "_row"]
# This many row positions take about 40 MB.
_MAX_BROADCAST_MATCHES = 200_000

_PARQUET_OPTIONS = {
    # Compresses movetext to half the size that Snappy does, and is no slower.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # These columns are nearly unique, so dictionary encoding would be wasted work.
    "parquet.enable.dictionary#moves": "false",
    "parquet.enable.dictionary#site": "false",
}


def _verbatim(column: str) -> str:
    return f"{column}_verbatim"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


class Table(VersionedFolder):
    """A table with a fixed schema, partitioned by month and then by ``partition_by``.

    Every write is atomic. Writes that specify a micro-batch are also idempotent, so a replayed
    batch is committed only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        *,
        month_column: str | None = "file_month",
        optional: Sequence[str] = (),
        quarantine: "Table | None" = None,
        file_format: str = "parquet",
    ):
        """Define a table whose ``optional`` columns default to null when missing from the input.

        Input rows with a non-null ``rejected`` column are excluded, and that column's value is
        written to ``quarantine``. A single job writes both valid and rejected rows, so their shared
        input is computed only once.
        """
        if LOAD in map(str.lower, schema.names):
            raise ValueError(
                f"{LOAD!r} names a table's folders and cannot name a column"
            )
        super().__init__(spark, root, month_column)
        self.schema = schema
        self._optional = optional
        self._quarantine = quarantine
        self._file_format = file_format
        self._partition_by = partition_by
        self._free_text = [
            column for column in partition_by if schema[column].dataType == STRING
        ]

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of ``months`` (all by default) that is isolated from later writes."""
        return self._scan(self.locations(months)).drop(LOAD)

    def overwrite(
        self,
        df: DataFrame,
        months: Sequence[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the partitions for ``months``, defaulting to those present in ``df``."""
        if not self.has_taken(batch):
            with self.new_load(months, batch=batch) as load_dir:
                self._write(df, load_dir)
                if self._has_rejects(df):
                    with self._rejects_in(load_dir) as rejected_df:
                        self._quarantine.overwrite(rejected_df, months, batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append the rows of ``df`` to their month partitions."""
        if not self.has_taken(batch):
            version = self.version()
            existing_paths = set(self.locations())
            with self.new_load(
                keep=existing_paths, batch=batch, based_on=version
            ) as load_dir:
                self._write(df, load_dir)
                if self._has_rejects(df):
                    with self._rejects_in(load_dir) as rejected_df:
                        self._quarantine.append(rejected_df, batch)

    def update(
        self,
        months: Sequence[str] | None,
        transform: Transform,
        batch: Batch | None = None,
    ) -> None:
        """Rewrite ``months`` by applying ``transform`` to their rows, without reading the rest."""
        if not self.has_taken(batch):
            months = self.months() if months is None and self.month_column else months
            with self.new_load(months, batch=batch) as load_dir:
                self._write(transform(self.read(months)), load_dir)

    def merge(
        self,
        source_df: DataFrame,
        find_matches: Transform,
        merge_rows: Transform,
        batch: Batch | None = None,
    ) -> None:
        """Merge ``source_df`` with the existing rows selected by ``find_matches``.

        ``merge_rows`` receives the union of both, and its result replaces the matched rows as a new
        load. For each load and month with matches, the unmatched rows are copied to a separate
        replacement load without being sorted or merged. Existing loads therefore only shrink, and a
        batch with no matches is simply appended.
        """
        if self.has_taken(batch):
            return
        version = self.version()
        existing_paths = self.locations()
        with (
            workspace(self.spark),
            passing_folder(self.spark, self.root, "_merging") as staging_dir,
        ):
            matches_df = find_matches(self._scan(existing_paths, placed=True))
            matches_df = materialize(
                matches_df.select(LOAD, self.month_column, *_ROW_POSITION_COLUMNS)
            )
            match_counts = matches_df.groupBy(LOAD, self.month_column).count().collect()
            affected_paths = [
                self._location(load, month) for load, month, _ in match_counts
            ]
            if sum(count for *_, count in match_counts) <= _MAX_BROADCAST_MATCHES:
                matches_df = F.broadcast(matches_df)

            load_mapping = {
                load: self._name_load()
                for load in {"", *(load for load, *_ in match_counts)}
            }
            target_df = self._scan(affected_paths, placed=True)
            replaced_df = target_df.join(
                matches_df, _ROW_POSITION_COLUMNS, "left_semi"
            ).select(self.schema.names)
            merged_df = self._conform(
                merge_rows(replaced_df.union(self._conform(source_df)))
            )
            unmatched_df = target_df.join(
                matches_df, _ROW_POSITION_COLUMNS, "left_anti"
            ).select(*self.schema.names, LOAD)
            output_df = unmatched_df.union(
                merged_df.withColumn(LOAD, F.lit(""))
            ).replace(load_mapping, subset=LOAD)
            self._save(output_df, staging_dir, LOAD)

            for name in list_entry_names(self.spark, staging_dir):
                move(self.spark, f"{staging_dir}/{name}", f"{self.root}/{name}")
        new_loads = sorted(load_mapping.values())
        months = {month for _, month, _ in match_counts}.union(
            *map(self._months_in, new_loads)
        )
        self._publish_loads(
            new_loads, months, set(existing_paths) - set(affected_paths), batch, version
        )

    def upsert(
        self,
        source_df: DataFrame,
        key: str,
        deduplicate: Transform,
        batch: Batch | None = None,
    ) -> None:
        """Upsert ``source_df``, using ``deduplicate`` to select one row per ``key``."""
        keys_df = source_df.select(key).distinct()
        self.merge(
            source_df,
            lambda target_df: target_df.join(keys_df, key, "left_semi"),
            deduplicate,
            batch,
        )

    def compact(self) -> list[str]:
        """Compact the months that streaming writes split across multiple loads, and return them."""
        months = [
            month for month, loads in self.version().loads.items() if len(loads) > 1
        ]
        if months:
            rebalance_columns = [self.month_column] if self.month_column else []
            self.update(months, lambda df: df.hint("rebalance", *rebalance_columns))
        return sorted(months)

    def _scan(self, locations: list[str], placed: bool = False) -> DataFrame:
        """Read rows with their load ID, plus their file and row index if ``placed`` is set."""
        schema = build_schema(self.schema, **{LOAD: STRING})
        storage_schema = build_schema(
            schema, **{_verbatim(column): STRING for column in self._free_text}
        )
        if placed:
            schema = build_schema(
                schema, **dict(zip(_ROW_POSITION_COLUMNS, (STRING, LONG)))
            )
        if not locations:
            return create_empty_df(self.spark, schema)
        with tuned_file_listing(self.spark):
            df = self.spark.read.load(
                locations, self._file_format, storage_schema, basePath=self.root
            )
        if placed:
            relative_path = F.substring_index("_metadata.file_path", f"/{LOAD}=", -1)
            df = df.withColumns(
                dict(
                    zip(
                        _ROW_POSITION_COLUMNS,
                        (relative_path, F.col("_metadata.row_index")),
                    )
                )
            )
        for column in self._free_text:
            # Use two scans instead of a coalesce so filters on the column still prune partitions.
            null_partition_df = df.filter(F.isnull(column)).withColumn(
                column, F.col(_verbatim(column))
            )
            df = df.filter(F.isnotnull(column)).union(null_partition_df)
        return df.to(schema)

    def _conform(self, df: DataFrame, **extra_columns: DataType) -> DataFrame:
        """Select, reorder and cast columns to match the table schema plus ``extra_columns``."""
        missing_columns = set(self.schema.names) - set(df.columns)
        if missing_required := sorted(missing_columns - set(self._optional)):
            raise ValueError(
                f"the rows for {self.root} lack {', '.join(missing_required)}"
            )
        null_columns = {name: F.lit(None) for name in sorted(missing_columns)}
        return df.withColumns(null_columns).to(
            build_schema(self.schema, **extra_columns)
        )

    def _has_rejects(self, df: DataFrame) -> bool:
        return self._quarantine is not None and REJECTED_COLUMN in df.columns

    def _set_rejects_aside(self, df: DataFrame) -> DataFrame:
        is_valid = F.isnull(REJECTED_COLUMN)
        partition_values = {
            name: F.when(is_valid, F.col(name)) for name in self._partition_by
        }
        partition_values[self.month_column] = F.when(
            is_valid, F.col(self.month_column)
        ).otherwise(SET_ASIDE)
        return self._conform(
            df, **{REJECTED_COLUMN: self._quarantine.schema}
        ).withColumns(partition_values)

    @contextmanager
    def _rejects_in(self, load_dir: str) -> Iterator[DataFrame]:
        """Yield the rejected records staged in a new load, then delete them from that load."""
        load = load_dir.rpartition(f"/{LOAD}=")[2]
        schema = self._quarantine.schema
        if not exists(self.spark, location := self._location(load, SET_ASIDE)):
            yield create_empty_df(self.spark, schema)
            return
        rejected_df = self.spark.read.load(
            location, self._file_format, build_schema(**{REJECTED_COLUMN: schema})
        )
        yield rejected_df.select(f"{REJECTED_COLUMN}.*")
        self._remove_own(load, SET_ASIDE)

    def _write(self, df: DataFrame, output_dir: str) -> None:
        df = self._set_rejects_aside(df) if self._has_rejects(df) else self._conform(df)
        self._save(df, output_dir)

    def _save(self, df: DataFrame, output_dir: str, *outer_partitions: str) -> None:
        for column in self._free_text:
            is_path_safe = is_full_match(column, _PARTITION_VALUE_PATTERN)
            value = F.col(column)
            df = df.withColumns(
                {
                    column: F.when(is_path_safe, value),
                    _verbatim(column): F.when(~is_path_safe, value),
                }
            )
        partition_columns = [
            *outer_partitions,
            *filter(None, [self.month_column]),
            *self._partition_by,
        ]
        if self._partition_by:
            # Rebalance for a few well-sized files per partition: small partitions share a task and
            # skewed ones are split.
            df = df.hint("rebalance", *partition_columns)
        writer = df.write.options(
            **(_PARQUET_OPTIONS if self._file_format == "parquet" else {})
        )
        with (
            parallel_partition_writes(self.spark)
            if self._partition_by
            else nullcontext()
        ):
            writer.save(output_dir, self._file_format, partitionBy=partition_columns)
