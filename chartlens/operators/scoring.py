"""Normalize measures per date and blend chart points with audience metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.functions.measures import min_max, safe_divide
from chartlens.rules import ScoringRules


def _with_daily_statistics(
    df: DataFrame, date_column: str, agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Join per-date aggregates onto ``df``. They have one row per date, so they are broadcast to avoid shuffling it."""
    daily_stats = df.groupBy(date_column).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return df.join(F.broadcast(daily_stats), date_column)


def normalize(
    df: DataFrame,
    date_column: str,
    measures: Mapping[str, Column],
    method: str = "min_max",
) -> DataFrame:
    """Add a column for each measure, normalized per date using ``min_max`` or ``z_score``.

    Nulls normalize to 0. If a measure is constant on a date, all of its values on that date normalize to 0.
    """
    if method not in ("min_max", "z_score"):
        raise ValueError(f"unknown normalization method: {method}")
    agg_exprs, normalized_cols = {}, {}
    for name, value in measures.items():
        stats = F.col(f"_{name}")
        if method == "min_max":
            agg_exprs[f"_{name}"] = F.struct(
                F.min(value).alias("least"), F.max(value).alias("greatest")
            )
            normalized_cols[name] = min_max(value, stats["least"], stats["greatest"])
        else:
            agg_exprs[f"_{name}"] = F.struct(
                F.avg(value).alias("mean"), F.stddev_pop(value).alias("deviation")
            )
            normalized_cols[name] = F.coalesce(
                safe_divide(value - stats["mean"], stats["deviation"]), F.lit(0.0)
            )
    return (
        _with_daily_statistics(df, date_column, agg_exprs)
        .withColumns(normalized_cols)
        .drop(*agg_exprs)
    )


def blend_scores(
    df: DataFrame,
    chart_metric: Column,
    audience_metric: Column,
    rules: ScoringRules,
    chart_floor: Column | None = None,
) -> DataFrame:
    """Add ``chart_norm`` and ``audience_norm``, min-max normalized per ``as_of`` date, and their weighted ``score``.

    Null audience values do not affect the bounds and normalize to 0. If a date has no positive audience value,
    ``audience_norm`` is null and ``score`` falls back to ``chart_norm``. ``chart_floor`` is an aggregate expression
    that overrides the daily chart minimum, for inputs that omit their zero-valued rows.
    """
    with_bounds = _with_daily_statistics(
        df,
        "as_of",
        {
            "_chart_min": F.min(chart_metric) if chart_floor is None else chart_floor,
            "_chart_max": F.max(chart_metric),
            "_audience_min": F.min(audience_metric),
            "_audience_max": F.max(audience_metric),
        },
    )
    audience_max = F.col("_audience_max")
    chart_norm = min_max(chart_metric, F.col("_chart_min"), F.col("_chart_max"))
    audience_norm = F.when(
        audience_max > 0, min_max(audience_metric, F.col("_audience_min"), audience_max)
    )
    weighted_score = (
        F.col("chart_norm") * rules.chart_weight
        + F.col("audience_norm") * rules.audience_weight
    )
    return (
        with_bounds.withColumns(
            {"chart_norm": chart_norm, "audience_norm": audience_norm}
        )
        .withColumn("score", F.coalesce(weighted_score, "chart_norm"))
        .drop("_chart_min", "_chart_max", "_audience_min", "_audience_max")
    )
