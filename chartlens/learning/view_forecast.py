"""Forecast each video's views over the next week from its recent view rate and its age."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.scratch import materialize
from chartlens.functions.measures import age_in_days, clip_at_zero, daily_window, gain
from chartlens.learning import linear

HORIZON_DAYS = 7

_GROWTH_WINDOW_DAYS = (3, 7, 14)
_DEFAULT_AGE_DAYS = 180
# Cap on the predicted log gain. It exceeds any realistic value and keeps extreme extrapolations finite.
_MAX_LOG_GAIN = 40.0


def _log_weekly_view_rate(days: int) -> Column:
    """Return log views per week since the earliest snapshot in the last ``days`` days, which tolerates missing days."""
    lookback_window = daily_window("video_id").rangeBetween(-days, -1)
    views_gained = F.col("view_count") - F.first("view_count").over(lookback_window)
    weekly_rate = (
        views_gained
        * HORIZON_DAYS
        / F.datediff("snapshot_date", F.first("snapshot_date").over(lookback_window))
    )
    return F.when(weekly_rate >= 0, F.log1p(weekly_rate))


def _build_features() -> dict[str, Column]:
    """Build the feature columns per video and day. Videos without earlier snapshots rely on lifetime features only."""
    age = age_in_days("published_at", "snapshot_date", _DEFAULT_AGE_DAYS)
    fallback_rate = F.coalesce("seen_pace_7d", "seen_pace_14d")
    is_new = fallback_rate.isNull().cast("double")
    lifetime_features = {
        "lifetime_pace": F.log1p(clip_at_zero("view_count") * HORIZON_DAYS / (age + 1)),
        "log_age": F.log1p(age),
        "freshness": HORIZON_DAYS / (age + HORIZON_DAYS),
    }
    return {
        **{
            f"pace_{days}d": F.coalesce(f"seen_pace_{days}d", fallback_rate, F.lit(0.0))
            for days in _GROWTH_WINDOW_DAYS
        },
        **lifetime_features,
        **{f"new_{name}": value * is_new for name, value in lifetime_features.items()},
        "is_new": is_new,
    }


def forecast(
    video_days: DataFrame, cutoff: Column
) -> tuple[DataFrame, PipelineModel | None]:
    """Return a forecast, with the previous and actual gain, for each video observed on the cutoff date, and the model.

    To avoid leakage, features use no future data and the model is trained only on weeks that ended by the cutoff.
    """
    features = _build_features()
    growth_columns = {
        "previous_gain": gain("view_count", HORIZON_DAYS, "video_id"),
        "actual_gain": -gain("view_count", -HORIZON_DAYS, "video_id"),
        **{
            f"seen_pace_{days}d": _log_weekly_view_rate(days)
            for days in _GROWTH_WINDOW_DAYS
        },
    }
    daily_features = materialize(
        video_days.dropna(subset="view_count")
        .withColumns(growth_columns)
        .select(
            "video_id",
            "snapshot_date",
            "previous_gain",
            "actual_gain",
            F.datediff(cutoff, "snapshot_date").alias("days_to_cutoff"),
            *(value.alias(name) for name, value in features.items()),
        )
        .filter(
            f"days_to_cutoff = 0 OR (days_to_cutoff >= {HORIZON_DAYS} AND actual_gain >= 0)"
        )
    )
    examples = daily_features.filter("days_to_cutoff > 0").withColumn(
        "label", F.log1p("actual_gain")
    )
    model = linear.fit(examples, list(features), "gaussian")
    predictions = linear.predict(
        model,
        daily_features.filter("days_to_cutoff = 0"),
        F.col("pace_7d") + F.col("new_lifetime_pace"),
    )
    forecasts = predictions.select(
        "video_id",
        F.col("snapshot_date").alias("cutoff_date"),
        "previous_gain",
        "actual_gain",
        F.expm1(F.least(clip_at_zero("prediction"), F.lit(_MAX_LOG_GAIN))).alias(
            "predicted_gain"
        ),
    )
    return forecasts, model


def errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the forecasts and of a naive baseline that repeats last week's gain."""
    return forecasts.filter("previous_gain >= 0 AND actual_gain >= 0").selectExpr(
        "count(*) AS videos",
        "avg(abs(log1p(predicted_gain) - log1p(actual_gain))) AS model_error",
        "avg(abs(log1p(previous_gain) - log1p(actual_gain))) AS repeat_last_week_error",
    )
