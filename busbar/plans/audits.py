"""Ingestion audits: ignored source revisions and late-arriving readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from busbar.functions.times import hours_between
from busbar.operators.distributions import value_counts, quantiles
from busbar.operators.frames import summarize, union_labelled
from busbar.plans.bronze import with_numbers
from busbar.sources.feeds import ALL_FEEDS, Feed
from busbar.sources.inputs import InputTables

# A daily run has a two-day lookback, so readings that arrive later need a backfill.
LATE_AFTER_HOURS = 48


def _summarize_revisions(
    feed: Feed, stored_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    key_columns = feed.table.key

    def select_versions(df: DataFrame, landed: bool) -> DataFrame:
        return df.selectExpr(
            *key_columns,
            f"struct({landed} AS landed, ingested_at) AS load",
            f"{feed.measure} AS value",
        )

    valid_df = with_numbers(stored_df).dropna(subset=list(key_columns))
    versions_df = select_versions(valid_df, landed=False).unionByName(
        select_versions(candidates_df, landed=True)
    )
    per_key_df = summarize(
        versions_df,
        key_columns,
        kept="min(struct(load, value IS NULL AS missing, value))",
        newest="max(struct(load, value IS NOT NULL AS present, -value AS lowest_first, value))",
    )
    resent_df = per_key_df.where(
        "newest.load.landed AND newest.load > kept.load AND newest.present"
    )
    abs_change_expr = "nullif(abs(newest.value - kept.value), 0D)"
    return summarize(
        resent_df.withColumnRenamed(feed.series, "series"),
        ["series"],
        resent_keys="count(*)",
        revised_keys=f"count({abs_change_expr})",
        fillable_keys="count_if(kept.missing)",
        mean_abs_change=f"avg({abs_change_expr})",
        max_abs_change=f"max({abs_change_expr})",
    )


def audit_ignored_revisions(
    inputs: InputTables, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Compare the latest landed values with those retained by the insert-only merge, per series.

    A key is resent if a landed run supplies a value for it after an earlier load. It is revised if that value
    differs from the first load's, and fillable if the first load's was null. Within a load, the lowest value is used.
    """

    def audit_feed(feed: Feed) -> DataFrame:
        candidates_df = feed.candidates(
            feed.decode(inputs.read(feed.payload_table), inputs)
        )
        return _summarize_revisions(
            feed, inputs.read(feed.table.full_name), candidates_df
        )

    return union_labelled(
        {feed.table.full_name: audit_feed(feed) for feed in feeds}, "table_name"
    )


def audit_arrival_delays(
    bronze_tables: dict[str, DataFrame], late_after_hours: float = LATE_AFTER_HOURS
) -> DataFrame:
    """Compute exact quantiles of the hours between each key's event time and first ingestion, per table.

    The quantiles show how long a lookback the daily run needs. Weather forecasts have a negative delay.
    """

    def compute_delays(feed: Feed) -> DataFrame:
        valid_df = bronze_tables[feed.table.full_name].dropna(
            subset=list(feed.table.key)
        )
        first_loads_df = summarize(
            valid_df, feed.table.key, loaded_at="min(ingested_at)"
        )
        return first_loads_df.selectExpr(
            f"{hours_between('timestamp', 'loaded_at')} AS value"
        )

    delays_by_table = {
        feed.table.full_name: compute_delays(feed)
        for feed in ALL_FEEDS
        if feed.table.full_name in bronze_tables
    }
    frequencies_df = value_counts(
        union_labelled(delays_by_table, "table_name"), "table_name"
    )
    key_counts_df = summarize(
        frequencies_df,
        ["table_name"],
        key_count="sum(frequency)",
        late_keys=f"sum(IF(value > {late_after_hours}, frequency, 0))",
    )
    probabilities = {"median_hours": 0.5, "p99_hours": 0.99, "max_hours": 1.0}
    return key_counts_df.join(
        quantiles(frequencies_df, "table_name", probabilities), "table_name"
    )
