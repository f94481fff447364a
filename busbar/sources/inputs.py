"""Read input tables from a directory, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from busbar import schemas
from busbar.schemas import to_ddl

SCHEMAS = {
    "demand_payloads": schemas.GRID_PAYLOADS,
    "generation_payloads": schemas.GRID_PAYLOADS,
    "weather_payloads": schemas.WEATHER_PAYLOADS,
    "load_payloads": schemas.LOAD_PAYLOADS,
    "bronze_demand": schemas.BRONZE_DEMAND,
    "bronze_generation": schemas.BRONZE_GENERATION,
    "bronze_weather": schemas.BRONZE_WEATHER,
    "bronze_load": schemas.BRONZE_LOAD,
    "grid_regions": schemas.GRID_REGIONS,
    "load_areas": schemas.LOAD_AREAS,
    "emission_factors": schemas.EMISSION_FACTORS,
    "score_requests": schemas.SCORE_REQUESTS,
    "saved_models": schemas.SAVED_MODELS,
}


@dataclass(frozen=True)
class InputTables:
    """Read-only access to the tables in `folder`, with declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(self._path(name))

    def read_as_written(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for historical data written by another tool."""
        return self.spark.read.parquet(self._path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of existing and newly arriving files."""
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming source rejects a single-file path, but a glob matches either a file or a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
