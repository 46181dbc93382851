"""Predict which tracks will still be on their store chart a week later."""

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.scratch import materialize
from chartlens.functions.measures import age_in_days, daily_window, lag_by_days
from chartlens.learning import linear
from chartlens.operators.charts import get_best_track_ranks

HORIZON_DAYS = 7

_DEFAULT_AGE_DAYS = 180
_TRACK_KEY = ("chart_id", "apple_track_id")


def _over_trailing_week(agg_expr: Column, *partition_cols: str) -> Column:
    return agg_expr.over(
        daily_window(*partition_cols).rangeBetween(1 - HORIZON_DAYS, 0)
    )


def _is_present_next_week(*partition_cols: str) -> Column:
    return lag_by_days("snapshot_date", -HORIZON_DAYS, *partition_cols).isNotNull()


def _build_features() -> dict[str, Column]:
    """Build features for a track's current and weekly mean relative rank, chart presence and release age."""
    relative_rank = F.col("chart_rank") / F.col("chart_depth")
    age_days = age_in_days("release_date", "snapshot_date", _DEFAULT_AGE_DAYS)
    return {
        "depth": relative_rank,
        "depth_squared": relative_rank * relative_rank,
        "usual_depth": _over_trailing_week(F.avg("chart_rank"), *_TRACK_KEY)
        / F.col("chart_depth"),
        "presence": _over_trailing_week(F.count("*"), *_TRACK_KEY)
        / F.col("recent_issues"),
        "log_age": F.log1p(age_days),
        "freshness": HORIZON_DAYS / (age_days + HORIZON_DAYS),
    }


def _compute_chart_issue_stats(charts_df: DataFrame) -> DataFrame:
    """Return each chart issue's trailing-week maximum rank and issue count, and whether one exists a week later."""
    issues_df = charts_df.groupBy("chart_id", "snapshot_date").agg(
        F.max("chart_rank").alias("last_rank")
    )
    return issues_df.select(
        "chart_id",
        "snapshot_date",
        F.greatest(_over_trailing_week(F.max("last_rank"), "chart_id"), F.lit(1)).alias(
            "chart_depth"
        ),
        _over_trailing_week(F.count("*"), "chart_id").alias("recent_issues"),
        _is_present_next_week("chart_id").alias("has_next_issue"),
    )


def predict(
    charts_df: DataFrame, cutoff: Column
) -> tuple[DataFrame, PipelineModel | None]:
    """Return the survival probability and actual outcome of each track charting on the cutoff date, and the model.

    To avoid data leakage, features use only trailing windows and training uses only outcomes known by the cutoff.
    """
    features = _build_features()
    features_df = materialize(
        get_best_track_ranks(charts_df, _compute_chart_issue_stats(charts_df))
        .select(
            *_TRACK_KEY,
            "snapshot_date",
            "chart_rank",
            F.datediff(cutoff, "snapshot_date").alias("days_to_cutoff"),
            F.when(F.col("has_next_issue"), _is_present_next_week(*_TRACK_KEY)).alias(
                "survived"
            ),
            *(expr.alias(name) for name, expr in features.items()),
        )
        .filter(
            f"days_to_cutoff = 0 OR (days_to_cutoff >= {HORIZON_DAYS} AND survived IS NOT NULL)"
        )
    )
    train_df = features_df.filter("days_to_cutoff > 0").withColumn(
        "label", F.col("survived").cast("double")
    )
    model = linear.fit(train_df, list(features), "binomial")
    scored_df = linear.predict(
        model,
        features_df.filter("days_to_cutoff = 0"),
        1 / (1 + F.col("depth_squared")),
    )
    predictions_df = scored_df.selectExpr(
        *_TRACK_KEY,
        "snapshot_date AS cutoff_date",
        "chart_rank",
        "survived",
        "prediction AS probability",
    )
    return predictions_df, model


def quality(predictions_df: DataFrame) -> DataFrame:
    """Compute calibration metrics and ROC AUC for the predictions with known outcomes."""
    labeled_df = predictions_df.dropna(subset="survived").withColumn(
        "label", F.col("survived").cast("double")
    )
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labeled_df
    )
    return labeled_df.agg(
        F.count("*").alias("tracks"),
        F.avg("label").alias("share_survived"),
        F.avg("probability").alias("mean_probability"),
        F.expr("avg(pow(probability - label, 2)) AS brier_score"),
        F.when(F.min("label") < F.max("label"), roc_auc).alias("area_under_roc"),
    )
