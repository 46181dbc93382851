"""Data quality checks for daily dataset completeness and master table consistency."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.core.frames import union_all
from chartlens.core.skew import skew_join
from chartlens.core.snapshots import get_latest_metrics
from chartlens.core.storage import create_literal_df
from chartlens.functions.parsing import epoch_to_utc_date
from chartlens.functions.text import match_key
from chartlens.operators.attribution import usable
from chartlens.schemas import TABLES

_NON_NULL_COUNT_COLUMNS = {
    "subscribers_filled": "youtube_subscribers",
    "pv_ja_filled": "wikipedia_pv_ja",
    "pv_en_filled": "wikipedia_pv_en",
}
DELIVERY_METRICS = ("row_count", *_NON_NULL_COUNT_COLUMNS)
DELIVERY_SCHEMA = ", ".join(
    [
        "dataset string",
        "data_date date",
        *(f"{name} bigint" for name in DELIVERY_METRICS),
    ]
)

# Maps each required dataset to the warning reported when it is missing.
_REQUIRED_DATASETS = {
    "artist_daily": "artist_snapshot_missing",
    "apple_chart": "apple_chart_missing",
    "line_chart": "line_chart_missing",
}


def build_delivery_aggregates(
    columns: Collection[str], condition: Column
) -> list[Column]:
    """Build the :func:`deliveries` aggregates for the given columns, counting only rows that match ``condition``."""
    non_null_counts = (
        F.count_if(condition & F.isnotnull(name)).alias(alias)
        for alias, name in _NON_NULL_COUNT_COLUMNS.items()
        if name in columns
    )
    return [F.count_if(condition).alias("row_count"), *non_null_counts]


def deliveries(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count current rows and non-null artist metrics per snapshot table and ``data_date``.

    A table projected to just its date column counts one row per date, which gives a cheap existence check.
    """

    def count_by_date(name: str, df: DataFrame) -> DataFrame:
        key_columns = [column for column in TABLES[name].key if column in df.columns]
        latest = get_latest_metrics(
            df,
            key_columns,
            *(
                column
                for column in _NON_NULL_COUNT_COLUMNS.values()
                if column in df.columns
            ),
        )
        by_date = latest.groupBy(
            F.lit(name).alias("dataset"), F.col("snapshot_date").alias("data_date")
        )
        return by_date.agg(*build_delivery_aggregates(df.columns, F.lit(True)))

    return union_all(count_by_date(name, df) for name, df in datasets.items())


def build_audit_date_range(delivery_counts: DataFrame) -> DataFrame:
    """Generate one ``audit_date`` per day from the earliest to the latest date in the :func:`deliveries` output."""
    return delivery_counts.selectExpr(
        "explode(sequence(min(data_date), max(data_date))) AS audit_date"
    )


def audit_completeness(
    delivery_counts: DataFrame, days: DataFrame, datasets: list[str]
) -> DataFrame:
    """Return delivery counts per dataset and ``audit_date``. Missing days have null counts, as distinct from 0.

    The weekly chart is not expected daily, so its latest issue is forward-filled.
    """
    expected = days.withColumn("dataset", F.explode(F.lit(datasets))).withColumn(
        "is_due", F.lit(True)
    )
    value_columns = [name for name in delivery_counts.columns if name != "dataset"]
    actual = delivery_counts.select(
        "dataset",
        F.col("data_date").alias("audit_date"),
        F.struct(*value_columns).alias("found"),
    )
    dataset_window = Window.partitionBy("dataset").orderBy("audit_date")
    forward_filled = F.when(
        F.col("dataset") == "weekly_chart",
        F.last("found", ignorenulls=True).over(dataset_window),
    )
    return (
        expected.join(actual, ["audit_date", "dataset"], "full")
        .withColumn("found", forward_filled.otherwise(F.col("found")))
        .filter("is_due")
        .select("audit_date", "dataset", "found.*")
    )


def with_warning(audit: DataFrame) -> DataFrame:
    """Add a ``warning`` to :func:`audit_completeness` rows where a required dataset is missing or lacks subscriber data."""
    warning_by_dataset = F.create_map(
        *(F.lit(part) for pair in _REQUIRED_DATASETS.items() for part in pair)
    )
    warning = F.when(
        F.isnull("row_count"), F.try_element_at(warning_by_dataset, "dataset")
    ).when(F.col("subscribers_filled") == 0, "subscribers_empty")
    return audit.withColumn("warning", warning)


def compute_arrival_delays(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count the keys of a snapshot table that first arrived, and that were last updated, at each delay in whole days."""
    delay = F.datediff(epoch_to_utc_date(F.unix_seconds("landed_at")), "snapshot_date")
    key_delays = df.groupBy(*key_columns).agg(
        F.min(delay).alias("first"), F.max_by(delay, "row_id").alias("final")
    )
    events = key_delays.selectExpr(
        "stack(2, first, 1, 0, final, 0, 1) AS (days_late, landed, settled)"
    )
    return events.groupBy("days_late").agg(
        F.sum("landed").alias("keys_landed"), F.sum("settled").alias("keys_settled")
    )


def _find_duplicate_values(
    df: DataFrame, subject_column: str, value: Column
) -> DataFrame:
    """Return the subjects whose non-empty ``value`` appears in more than one row."""
    values = df.select(
        F.col(subject_column).alias("subject"), value.alias("detail")
    ).filter("detail != ''")
    return skew_join(
        values,
        values.groupBy("detail").count().filter("count > 1"),
        "detail",
        "left_semi",
    )


def _find_dangling_references(
    df: DataFrame, subject: Column, foreign_key: str, target: DataFrame
) -> DataFrame:
    """Return the subjects whose non-null foreign key has no match in ``target``."""
    orphans = skew_join(df.dropna(subset=foreign_key), target, foreign_key, "left_anti")
    return orphans.select(subject.alias("subject"), F.col(foreign_key).alias("detail"))


def find_master_data_problems(
    roster: DataFrame, agencies: DataFrame, tracks: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Find manually maintained records that cause double counting, ambiguous matches or missing attribution."""
    provider_id = F.concat_ws(":", "platform", "external_artist_id")
    problems = {
        "shared_channel": _find_duplicate_values(
            roster, "artist_name_en", F.col("youtube_channel_id")
        ),
        "shared_store_id": _find_duplicate_values(
            roster, "artist_name_en", F.col("apple_artist_id")
        ),
        "ambiguous_name": _find_duplicate_values(
            roster, "artist_name_en", match_key("artist_name_en")
        ),
        "shared_video": _find_duplicate_values(
            tracks, "track_id", F.col("youtube_video_id")
        ),
        "unknown_agency": _find_dangling_references(
            roster, F.col("artist_name_en"), "agency", agencies
        ),
        "track_of_unknown_artist": _find_dangling_references(
            tracks, F.col("track_id"), "artist_name_en", roster
        ),
        "id_of_unknown_artist": _find_dangling_references(
            usable(crosswalk), provider_id, "artist_name_en", roster
        ),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS problem", "subject", "detail")
        for name, df in problems.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, non-null count (``filled``) and exact distinct count for every column of each table.

    All columns share one scan and one aggregation, which combines frequent values map-side.
    """

    def unpivot(table: str, df: DataFrame) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0; the two are equal but would cast to different strings.
        stack_args = (
            f"'{name}', string({name}{' + 0D' if dtype == 'double' else ''})"
            for name, dtype in df.dtypes
        )
        stack_expr = (
            f"stack({len(df.columns)}, {', '.join(stack_args)}) AS (column_name, value)"
        )
        return df.selectExpr(f"'{table}' AS table_name", stack_expr)

    key_columns = ["table_name", "column_name"]
    value_counts = (
        union_all(unpivot(table, df) for table, df in tables.items())
        .groupBy(*key_columns, "value")
        .count()
    )
    column_stats = value_counts.groupBy(key_columns).agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(if(value IS NULL, 0, count)) AS filled"),
        F.count("value").alias("distinct_values"),
    )
    table_column_pairs = [
        (table, name) for table, df in tables.items() for name in df.columns
    ]
    all_columns = create_literal_df(
        value_counts.sparkSession,
        table_column_pairs,
        "table_name string, column_name string",
    )
    return all_columns.join(column_stats, key_columns, "left").fillna(0)


def summarize_upsert_effects(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count upsert effects per date and column by comparing each record with its ``stored`` row (null for a new key).

    A stored value is ``filled`` if it was null, ``changed`` if the new value differs, and ``erased`` if set to null.
    """

    def build_effects_expr(name: str) -> str:
        return f"""struct(
            '{name}' AS column_name,
            count_if(stored IS NOT NULL AND stored.{name} IS NULL AND {name} IS NOT NULL) AS filled,
            count_if(stored.{name} != {name}) AS changed,
            count_if(stored.{name} IS NOT NULL AND {name} IS NULL) AS erased
        )"""

    daily_counts = records.groupBy("snapshot_date").agg(
        F.count_if(F.isnull("stored")).alias("new_keys"),
        F.count("stored").alias("stored_keys"),
        F.expr(f"array({', '.join(map(build_effects_expr, columns))}) AS effects"),
    )
    return daily_counts.selectExpr(
        "snapshot_date", "new_keys", "stored_keys", "inline(effects)"
    )
