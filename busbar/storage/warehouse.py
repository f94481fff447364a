"""Warehouse layers and their table definitions."""

from pyspark.sql import DataFrame, SparkSession

from busbar import schemas
from busbar.runtime import scratch_folder
from busbar.schemas import READING_KEY
from busbar.storage.files import COMPRESSION, Bookmark, HadoopFileSystem
from busbar.storage.tables import (
    PERIOD_START,
    AppendOnlyTable,
    RewritableTable,
    PartitionedTable,
    TableSpec,
)

DEFAULT_GRAIN = "day"
DEFAULT_BUCKETS = 4

FUEL_KEY = (*READING_KEY, "fuel_type")

BRONZE_DEMAND = TableSpec(
    "bronze", "demand", schemas.BRONZE_DEMAND, READING_KEY, series="region"
)
BRONZE_GENERATION = TableSpec(
    "bronze", "generation", schemas.BRONZE_GENERATION, FUEL_KEY, series="region"
)
BRONZE_WEATHER = TableSpec(
    "bronze", "weather", schemas.BRONZE_WEATHER, READING_KEY, series="region"
)
BRONZE_LOAD = TableSpec(
    "bronze", "load", schemas.BRONZE_LOAD, ("country", "timestamp"), series="country"
)
QUARANTINE = TableSpec(
    "bronze", "quarantine", schemas.QUARANTINE, ("table_name", "payload_id"), "run_at"
)

SILVER_DEMAND = TableSpec(
    "silver", "demand", schemas.SILVER_DEMAND, READING_KEY, series="region"
)
SILVER_GENERATION = TableSpec("silver", "generation", schemas.SILVER_GENERATION, ())
SILVER_WEATHER = TableSpec("silver", "weather", schemas.SILVER_WEATHER, READING_KEY)

GOLD_FEATURES = TableSpec(
    "gold", "features", schemas.GOLD_FEATURES, READING_KEY, series="region"
)
FUEL_MIX = TableSpec("gold", "fuel_mix", schemas.FUEL_MIX, READING_KEY, series="region")
SPIKE_ALERTS = TableSpec("gold", "spike_alerts", schemas.SPIKE_ALERTS, READING_KEY)

PREDICTIONS = TableSpec(
    "serving",
    "predictions",
    schemas.REQUEST_PREDICTIONS,
    ("request_id",),
    "received_at",
)
REJECTIONS = TableSpec(
    "serving", "refusals", schemas.REFUSED_REQUESTS, ("request_id",), "received_at"
)

APPEND_ONLY_TABLES = (
    BRONZE_DEMAND,
    BRONZE_GENERATION,
    BRONZE_WEATHER,
    BRONZE_LOAD,
    QUARANTINE,
    PREDICTIONS,
    REJECTIONS,
)
REWRITABLE_TABLES = (
    SILVER_DEMAND,
    SILVER_GENERATION,
    SILVER_WEATHER,
    GOLD_FEATURES,
    FUEL_MIX,
    SPIKE_ALERTS,
)


class Warehouse:
    """A root directory with one namespace per layer. Namespaces and tables are created on first use.

    `grain` is the partition granularity, 'month' or 'day'. Large upsert targets also hash regions into `buckets`
    within each period. Both settings are fixed when the warehouse is created and affect only the storage layout.
    If `catalog_prefix` is set, jobs also register their tables in the `<prefix>_<layer>` databases.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: str | None = None,
        catalog_prefix: str | None = None,
        buckets: int | None = None,
    ) -> None:
        if grain not in (None, *PERIOD_START):
            raise ValueError(
                f"The grain must be one of {list(PERIOD_START)}, not {grain!r}."
            )
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_prefix = catalog_prefix
        self._files = HadoopFileSystem(spark, self.root)
        self.grain = self._settle("grain", grain, DEFAULT_GRAIN)
        # Warehouses that predate bucketing have tables but no persisted bucket count.
        default_buckets = (
            1 if any(map(self._has_layer, ("silver", "gold"))) else DEFAULT_BUCKETS
        )
        self.buckets = int(self._settle("buckets", buckets, default_buckets))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create a single-job warehouse in the shared directory. It uses few files and is deleted on exit."""
        warehouse = cls(
            spark, scratch_folder(spark, "warehouse"), grain="month", buckets=1
        )
        warehouse._files.remove_at_exit(warehouse.root)
        return warehouse

    def _has_layer(self, layer: str) -> bool:
        return self._files.exists(f"{self.root}/{layer}")

    def _settle(
        self, setting: str, requested: str | int | None, default: str | int
    ) -> str:
        persisted = self._files.names(self.root, f"_{setting}-")
        value = persisted[0] if persisted else str(requested or default)
        if requested is not None and str(requested) != value:
            raise ValueError(
                f"The warehouse at {self.root} is partitioned by {value} ({setting}), not by {requested}."
            )
        if not persisted:
            self._files.touch(f"{self.root}/_{setting}-{value}")
        return value

    def period_start(self, time_expr: str) -> str:
        """Return a SQL expression that truncates `time_expr` to the start date of its partition."""
        return PERIOD_START[self.grain].format(time=time_expr)

    def append_only(self, spec: TableSpec) -> AppendOnlyTable:
        """Return an append-only table, as used in the bronze and serving layers."""
        return AppendOnlyTable(self.spark, self.root, spec, self.grain)

    def rewritable(self, spec: TableSpec) -> RewritableTable:
        """Return a derived table that supports overwrites and upserts."""
        return RewritableTable(self.spark, self.root, spec, self.grain, self.buckets)

    def bookmark(self, name: str) -> Bookmark:
        """Return the bookmark that tracks a job's progress."""
        return Bookmark(self._files, f"{self.root}/state/bookmarks/{name}")

    def register(self, table: PartitionedTable) -> None:
        """Register a table as a view in its layer's catalog database, if `catalog_prefix` is set."""
        if self.catalog_prefix:
            database = f"`{self.catalog_prefix}_{table.spec.layer}`"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.`{table.spec.name}` AS {table.as_sql()}"
            )

    def expose(self, table: PartitionedTable) -> None:
        """Register a table and create the temporary view `<layer>_<name>` over its current contents."""
        self.register(table)
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {table.spec.full_name} AS {table.as_sql()}"
        )

    def expose_all(self) -> None:
        """Register every existing table and create its temporary view."""
        for table in (
            *map(self.append_only, APPEND_ONLY_TABLES),
            *map(self.rewritable, REWRITABLE_TABLES),
        ):
            if table.exists():
                self.expose(table)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the unpartitioned dataset `name`, such as 'reports/fuel_summary', and read it back."""
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path)

    def saved(self, name: str) -> DataFrame | None:
        """Read the dataset `name`, or return None if it is missing or incomplete."""
        path = f"{self.root}/{name}"
        return (
            self.spark.read.parquet(path)
            if self._files.exists(f"{path}/_SUCCESS")
            else None
        )
