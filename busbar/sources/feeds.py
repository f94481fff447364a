"""Definitions of the four feeds, each mapping raw responses to rows of a bronze table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busbar.operators.frames import with_formulas
from busbar.operators.keys import first_per_key, earliest_new_rows, filter_new_rows
from busbar.sources import grid, load, lookups, weather
from busbar.sources.inputs import InputTables
from busbar.sources.responses import explode_valid_readings, filter_by_series
from busbar.storage.tables import TableSpec
from busbar.storage.warehouse import (
    BRONZE_DEMAND,
    BRONZE_GENERATION,
    BRONZE_LOAD,
    BRONZE_WEATHER,
)


@dataclass(frozen=True)
class SeriesLookup:
    """A lookup table of a feed's known series and the function that flags unknown ones."""

    table: str
    resolve: Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """Ingestion rules for one type of raw response.

    `precedence` orders readings that share a key within a run. If `keeps_repeats` is set, a daily
    load stores all of them and leaves deduplication to the silver layer.
    """

    table: TableSpec
    source: str
    series: str
    measure: str
    decoder: Callable[[DataFrame], DataFrame]
    lookup: SeriesLookup | None = None
    precedence: tuple[str, ...] = ("payload_id",)
    keeps_repeats: bool = True

    @property
    def payload_table(self) -> str:
        """The name of the raw response table."""
        return f"{self.table.name}_payloads"

    def select(self, payloads: DataFrame, series: Sequence[str] | None) -> DataFrame:
        """Filter responses to `series`, if given. Rows with a null series are kept so they can be quarantined."""
        filtered = filter_by_series(payloads, self.series, series)
        return (
            filtered
            if series is None
            else filtered.union(payloads.where(F.isnull(self.series)))
        )

    def decode(self, payloads: DataFrame, inputs: InputTables | None) -> DataFrame:
        """Decode responses, also rejecting unknown series and invalid requests. Only rejected rows keep `payload`."""
        decoded = self.decoder(payloads)
        if self.lookup:
            resolved = self.lookup.resolve(decoded, inputs.read(self.lookup.table))
            decoded = with_formulas(
                resolved, {"reason": "IF(error IS NULL, reason, 'unknown_series')"}
            )
        is_invalid_request = f"run_at IS NULL OR {self.series} IS NULL"
        decoded = with_formulas(
            decoded, {"reason": f"IF({is_invalid_request}, 'bad_request', reason)"}
        )
        return with_formulas(decoded, {"payload": "IF(reason IS NULL, NULL, payload)"})

    def refused(self, decoded: DataFrame) -> DataFrame:
        """Return rejected responses in the quarantine table schema."""
        return decoded.where("reason IS NOT NULL").select(
            F.lit(self.payload_table).alias("table_name"),
            "payload_id",
            "run_at",
            F.col(self.series).alias("series"),
            "reason",
            "payload",
        )

    def candidates(self, decoded: DataFrame) -> DataFrame:
        """Return valid readings with the lineage columns `ingested_at` (the run time) and `source`."""
        lineage_columns = {"ingested_at": F.col("run_at"), "source": F.lit(self.source)}
        return (
            explode_valid_readings(decoded)
            .withColumns(lineage_columns)
            .select(*self.table.schema, *self.precedence)
        )

    def new_rows(
        self, candidates: DataFrame, existing: DataFrame, deduplicate: bool
    ) -> DataFrame:
        """Return each new key's rows from its earliest run, as if the runs were loaded sequentially."""
        key = self.table.key
        if self.keeps_repeats and not deduplicate:
            return earliest_new_rows(candidates, existing, key, "ingested_at")
        return filter_new_rows(
            first_per_key(candidates, key, ("ingested_at", *self.precedence)),
            existing,
            key,
        )


DEMAND = Feed(BRONZE_DEMAND, "EIA_API", "region", "demand_mwh", grid.decode_demand)
GENERATION = Feed(
    BRONZE_GENERATION, "EIA_API", "region", "generation_mwh", grid.decode_generation
)
WEATHER = Feed(
    BRONZE_WEATHER,
    "OPEN_METEO",
    "region",
    "temperature_2m",
    weather.decode_weather,
    SeriesLookup("grid_regions", lookups.resolve_locations),
    precedence=weather.PRECEDENCE,
    keeps_repeats=False,
)
LOAD = Feed(
    BRONZE_LOAD,
    "ENTSO_E",
    "country",
    "load_mw",
    load.decode_load,
    SeriesLookup("load_areas", lookups.resolve_areas),
)

# The European load feed is optional, and no downstream layer reads it.
CORE_FEEDS = (DEMAND, GENERATION, WEATHER)
ALL_FEEDS = (*CORE_FEEDS, LOAD)
