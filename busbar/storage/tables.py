"""Time-partitioned Parquet tables whose writes can be retried after a failure.

Each table supports a single writer, except that loads with disjoint keys may be appended concurrently.
"""

import time
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from busbar.operators.frames import coerce_types, evaluate_once, with_formulas
from busbar.operators.keys import filter_new_rows
from busbar.runtime import materialize
from busbar.schemas import Schema, to_ddl
from busbar.storage.files import COMPRESSION, HadoopFileSystem

# SQL templates that truncate a timestamp to its period start date, by partition grain.
PERIOD_START = {
    "month": "trunc(CAST({time} AS DATE), 'MONTH')",
    "day": "CAST({time} AS DATE)",
}
# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Above this many series in a batch, skip the series filter and match against all stored series for its dates.
MAX_LISTED_SERIES = 2_000
# Once upserts have appended this many files to a partition, the next upsert to it triggers compaction.
MAX_ADDED_FILES = 24
_ADDED_FILE_PREFIX = "added-"


@dataclass(frozen=True)
class TableSpec:
    """A table's location, schema and key. Rows with the same `key` have the same `time` and `series`."""

    layer: str
    name: str
    schema: Schema
    key: tuple[str, ...]
    time: str = "timestamp"
    series: str | None = None

    @property
    def full_name(self) -> str:
        """The layer-qualified table name used in reports and SQL."""
        return f"{self.layer}_{self.name}"


def _generate_monotonic_name(after: str = "") -> str:
    """Generate a unique, time-ordered name that sorts later than `after` even if the clock moves backwards."""
    return f"{max(time.time_ns(), int(after.partition('-')[0] or 0) + 1)}-{uuid.uuid4().hex[:8]}"


def _date_in_sql(date_expr: str, dates: Iterable[str]) -> str:
    """Build a SQL predicate that checks whether `date_expr` is in `dates`. `NULL_PARTITION` matches null."""
    dates = sorted(dates)
    literals = (
        ", ".join(f"DATE '{day}'" for day in dates if day != NULL_PARTITION) or "NULL"
    )
    return f"({date_expr} IN ({literals}){f' OR {date_expr} IS NULL' * (NULL_PARTITION in dates)})"


class PartitionedTable:
    """A Parquet table partitioned by period, so that writes touch only the affected periods."""

    partition_schema: Schema = {"period": "date"}

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, grain: str
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.layer}/{spec.name}"
        self._grain = grain
        self._partitioning = {"period": PERIOD_START[grain].format(time=spec.time)}
        self._files = HadoopFileSystem(spark, root)
        self._files.make_folder(self.path)

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(
            self._files.names(self.path, f"{next(iter(self.partition_schema))}=")
        )

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to `periods`. The result is empty if the table does not exist."""
        return self._read(
            "true" if periods is None else _date_in_sql("period", periods)
        )

    def read_existing(self) -> DataFrame:
        """Read a table written by an upstream job, raising `FileNotFoundError` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(
                f"There is no table at {self.path}; run the {self.spec.layer} job first."
            )
        return self.read()

    def read_span(self, start_date: date, end_date: date) -> DataFrame:
        """Read the partitions that overlap an inclusive date range."""
        return self._read(
            f"period BETWEEN DATE '{self._period_of(start_date.isoformat())}' AND DATE '{end_date}'"
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the existing rows that could share a key with `df`, filtering by its dates and series."""
        if not self.exists():
            return self.read([])
        date_expr = PERIOD_START["day"].format(time=self.spec.time)
        dates = self._distinct_days(df, date_expr)
        stored_df = self.read({self._period_of(day) for day in dates}).where(
            _date_in_sql(date_expr, dates)
        )
        if self.spec.series is None:
            return stored_df
        series = [
            name
            for [name] in df.select(self.spec.series)
            .distinct()
            .limit(MAX_LISTED_SERIES + 1)
            .collect()
        ]
        return (
            stored_df
            if len(series) > MAX_LISTED_SERIES
            else stored_df.where(F.col(self.spec.series).isin(series))
        )

    def as_sql(self) -> str:
        """Return a SELECT over the full table that lists the table's files again on every execution."""
        return f"SELECT {', '.join(f'`{name}`' for name in self.spec.schema)} FROM parquet.`{self.path}`"

    def periods_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct periods in `df`. The result size is bounded by the date range."""
        return self._distinct_days(df, self._partitioning["period"])

    def rows_in_periods(self, df: DataFrame, periods: Collection[str]) -> DataFrame:
        """Filter `df` to the rows whose timestamp falls in `periods`.

        Uses partition pruning if `df` still has the `period` column, and timestamp range filters otherwise.
        """
        non_null_periods = sorted(set(periods) - {NULL_PARTITION})
        if "period" in df.columns:
            return df.where(_date_in_sql("period", non_null_periods)).drop("period")
        starts = {date.fromisoformat(period) for period in non_null_periods}
        max_period_length = timedelta(days=31 if self._grain == "month" else 1)
        ends = {
            date.fromisoformat(self._period_of(str(start + max_period_length)))
            for start in starts
        }
        ranges = zip(sorted(starts - ends), sorted(ends - starts))
        filters = (
            f"{self.spec.time} >= DATE '{start}' AND {self.spec.time} < DATE '{end}'"
            for start, end in ranges
        )
        return df.where(" OR ".join(filters) or "false")

    def _period_of(self, day: str) -> str:
        return day if day == NULL_PARTITION or self._grain == "day" else f"{day[:-2]}01"

    def _distinct_days(self, df: DataFrame, date_expr: str) -> list[str]:
        dates_df = df.selectExpr(f"{date_expr} AS day").distinct()
        return [
            day or NULL_PARTITION
            for [day] in dates_df.selectExpr("STRING(day)").collect()
        ]

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(
            to_ddl({**self.spec.schema, **self.partition_schema})
        ).parquet(self.path)

    def _read(self, partition_filter: Column | str) -> DataFrame:
        return self._scan().where(partition_filter).drop(*self.partition_schema)

    def _writer(self, df: DataFrame, whole: bool = False) -> DataFrameWriter:
        """Build a writer that emits few, time-sorted files per partition. Rebalancing still splits large partitions.

        A full write (`whole`) partitioned only by month has so few partitions that it skips the shuffle.
        """
        output_df = with_formulas(
            coerce_types(df, self.spec.schema), self._partitioning
        )
        partition_cols = list(self._partitioning)
        if not (whole and self._grain == "month" and partition_cols == ["period"]):
            output_df = output_df.hint("rebalance", *partition_cols)
        sorted_df = output_df.sortWithinPartitions(*partition_cols, self.spec.time)
        return sorted_df.write.option("compression", COMPRESSION).partitionBy(
            partition_cols
        )

    def _staging(self, name: str) -> str:
        """Return a staging path that readers of the table ignore."""
        return f"{self.path}/_staging/{name}"

    def _stored_periods(self, path: str) -> list[str]:
        return self._files.names(path, "period=")

    def _write_schema(self, path: str) -> None:
        """Write an empty Parquet file so that any reader can infer the schema of an empty table."""
        empty_df = self.spark.range(0).selectExpr(
            *(f"NULL AS `{name}`" for name in self.spec.schema)
        )
        partition = "/".join(f"{name}={NULL_PARTITION}" for name in self._partitioning)
        coerce_types(empty_df, self.spec.schema).write.mode("append").parquet(
            f"{path}/{partition}"
        )


class AppendOnlyTable(PartitionedTable):
    """A table that is appended to in loads and never updates existing rows.

    Each load is staged and then committed atomically with a single rename. Load IDs increase monotonically,
    so a reader can track its progress with a single ID.
    """

    partition_schema: Schema = {"load": "string", "period": "date"}

    def loads(self) -> list[str]:
        """Return the committed load IDs, oldest first."""
        return self._files.names(self.path, "load=")

    def last_load(self) -> str:
        """Return the latest load ID, or a sentinel that sorts before all IDs if there are no loads."""
        return max(self.loads(), default="0")

    def read_since(self, load_id: str) -> DataFrame:
        """Read all loads committed after `load_id`."""
        return self._read(F.col("load") > load_id)

    def read_between(self, after: str, until: str) -> DataFrame:
        """Read the loads in the range (`after`, `until`], keeping the `period` column for `rows_in_periods`."""
        return (
            self._scan()
            .where((F.col("load") > after) & (F.col("load") <= until))
            .drop("load")
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over all existing and future loads."""
        reader = self.spark.readStream.schema(to_ddl(self.spec.schema)).option(
            "recursiveFileLookup", True
        )
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).parquet(self.path)

    def append(self, df: DataFrame, full_history: bool = False) -> None:
        """Append `df` as one load, optionally the `full_history`. The first load creates the table, even if empty."""
        staging_path = self._staging(_generate_monotonic_name())
        self._writer(df, whole=full_history).parquet(staging_path)
        if not self._stored_periods(staging_path):
            if self.exists():
                self._files.remove_staging(staging_path)
                return
            self._write_schema(staging_path)
        self._files.rename(
            staging_path,
            f"{self.path}/load={_generate_monotonic_name(after=self.last_load())}",
        )

    def insert_unseen(self, df: DataFrame) -> None:
        """Idempotently append the rows whose key is not yet in the table. `df` is evaluated twice."""
        self.append(filter_new_rows(df, self.read_around(df), self.spec.key))


class RewritableTable(PartitionedTable):
    """A table that is overwritten in full or by partition. Series may be hashed into `buckets` within each period."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        grain: str,
        buckets: int = 1,
    ) -> None:
        super().__init__(spark, root, spec, grain)
        if spec.series and buckets > 1:
            self._partitioning["bucket"] = f"pmod(hash({spec.series}), {buckets})"
            self.partition_schema = {**self.partition_schema, "bucket": "int"}

    def periods(self) -> list[str]:
        """Return the table's `period` partition values."""
        return self._stored_periods(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`, which must not be derived from this table."""
        self._writer(df, whole=True).option("partitionOverwriteMode", "static").mode(
            "overwrite"
        ).parquet(self.path)
        if not self.exists():
            self._write_schema(self.path)

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`, which must not be derived from this table."""
        writer = self._writer(df, whole=not self.exists())
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )

    def upsert(
        self,
        df: DataFrame,
        dedup_fn: Callable[[DataFrame], DataFrame] | None = None,
        match_sql: str | None = None,
    ) -> None:
        """Upsert `df`, which must have unique keys. Repeating the same upsert writes nothing.

        An incoming row replaces the existing row with the same key, unless `dedup_fn` is given to reduce both to one
        row per key. `df` is evaluated several times. A caller that has already diffed `df` against the table can skip
        the comparison by passing `match_sql`, a SQL predicate that is true for rows whose key already exists.

        Inserts are appended as new files. A partition is rewritten only for updates or compaction, and is fully
        staged first. If the overwrite is interrupted, the next upsert completes it from the staged copy, so
        existing rows are never lost.
        """
        self.recover()
        if not self.exists():
            self.replace_periods(df)
            return

        partition_path = F.concat_ws(
            "/",
            *(
                F.expr(f"'{name}=' || coalesce(STRING({name}), '{NULL_PARTITION}')")
                for name in self._partitioning
            ),
        )
        diff_df = (
            with_formulas(df, {"replaces": match_sql})
            if match_sql
            else materialize(self._changes(df, dedup_fn))
        )
        changes_df = with_formulas(diff_df, self._partitioning)
        affected = dict(
            changes_df.groupBy(partition_path).agg(F.max("replaces")).collect()
        )
        file_counts = {
            name: len(self._files.names(f"{self.path}/{name}", _ADDED_FILE_PREFIX))
            for name in affected
        }
        to_rewrite = [
            name
            for name, updated in affected.items()
            if updated or file_counts[name] >= MAX_ADDED_FILES
        ]
        if to_rewrite:
            upserts_df = changes_df.where(partition_path.isin(to_rewrite)).select(
                *self.spec.schema
            )
            retained_df = self._read(partition_path.isin(to_rewrite)).join(
                upserts_df, list(self.spec.key), "left_anti"
            )
            self._rewrite(retained_df.unionByName(upserts_df))
        if len(to_rewrite) < len(affected):
            self._add(changes_df.where(~partition_path.isin(to_rewrite)))

    def recover(self) -> None:
        """Complete any partition overwrite left pending by an interrupted upsert."""
        for commit_id in self._files.names(self.path, "_pending-"):
            self._finish(commit_id)

    def _changes(
        self, df: DataFrame, dedup_fn: Callable[[DataFrame], DataFrame] | None
    ) -> DataFrame:
        """Return the new and changed rows to upsert, with a `replaces` column that is true for updates."""
        df = coerce_types(df, self.spec.schema)
        key_cols = list(self.spec.key)
        existing_df = self.read_around(df).join(
            df.select(key_cols), key_cols, "left_semi"
        )
        resolved_df = dedup_fn(existing_df.unionByName(df)) if dedup_fn else df
        row_struct = f"struct({', '.join(f'`{name}`' for name in self.spec.schema)})"
        joined_df = resolved_df.join(
            existing_df.selectExpr(*key_cols, f"{row_struct} AS stored"),
            key_cols,
            "left",
        )
        diff_df = evaluate_once(
            joined_df, replaces="stored IS NOT NULL", same=f"{row_struct} <=> stored"
        )
        return diff_df.where("NOT same").select(*self.spec.schema, "replaces")

    def _add(self, df: DataFrame) -> None:
        """Stage new files and move them in one at a time. After a failure, a retried upsert adds only missing rows."""
        staging_path = self._staging(_generate_monotonic_name())
        self._writer(df).parquet(staging_path)
        for file in self._files.below(staging_path, "part-"):
            partition, _, name = file.rpartition("/")
            self._files.make_folder(f"{self.path}/{partition}")
            self._files.rename(
                f"{staging_path}/{file}",
                f"{self.path}/{partition}/{_ADDED_FILE_PREFIX}{name}",
            )
        self._files.remove_staging(staging_path)

    def _rewrite(self, df: DataFrame) -> None:
        commit_id = _generate_monotonic_name()
        df.write.parquet(self._staging(commit_id))
        self._files.touch(f"{self.path}/_pending-{commit_id}")
        self._finish(commit_id)
        self._files.remove_staging(self._staging(commit_id))

    def _finish(self, commit_id: str) -> None:
        self.replace_periods(
            self.spark.read.schema(to_ddl(self.spec.schema)).parquet(
                self._staging(commit_id)
            )
        )
        self._files.make_folder(f"{self.path}/_applied")
        self._files.rename(
            f"{self.path}/_pending-{commit_id}", f"{self.path}/_applied/{commit_id}"
        )
