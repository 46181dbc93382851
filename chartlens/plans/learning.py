"""Jobs that fit a model, save it under ``models/`` and report evaluation metrics on held-out data."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.core.scratch import frees_scratch, materialize
from chartlens.core.snapshots import get_latest_metrics, newest_date
from chartlens.learning import (
    chart_survival,
    cross_script,
    segments,
    transliteration,
    view_forecast,
)
from chartlens.plans.workspace import Workspace
from chartlens.schemas import ARTIST_DAY_KEY
from chartlens.session import run_concurrently


def _publish_model(
    workspace: Workspace, name: str, model: PipelineModel | None, metrics: DataFrame
) -> None:
    tasks = [lambda: workspace.write_report(f"{name}_quality", metrics)]
    if model is not None:
        tasks.append(
            lambda: model.write()
            .overwrite()
            .save((workspace.output / "models" / name).path)
        )
    run_concurrently(workspace.spark, *tasks)


@frees_scratch
def forecast_weekly_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each video's views over the last stored week, using only earlier data."""
    workspace = Workspace(spark, data_dir, output_dir)
    cutoff = F.date_sub(
        newest_date(workspace.table("video_daily")), view_forecast.HORIZON_DAYS
    )
    forecasts, model = view_forecast.forecast(workspace.video_days(), cutoff)
    _publish_model(workspace, "view_forecast", model, view_forecast.errors(forecasts))
    return forecasts


@frees_scratch
def predict_chart_survival(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which tracks stayed on their store chart over the last stored week, using only earlier data."""
    workspace = Workspace(spark, data_dir, output_dir)
    cutoff = F.date_sub(
        newest_date(workspace.table("apple_chart")), chart_survival.HORIZON_DAYS
    )
    predictions, model = chart_survival.predict(workspace.table("apple_chart"), cutoff)
    _publish_model(
        workspace, "chart_survival", model, chart_survival.quality(predictions)
    )
    return predictions


@frees_scratch
def artist_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Cluster artists into peer segments by audience size, loyalty and output, and report the centroids."""
    workspace = Workspace(spark, data_dir, output_dir)
    metrics = get_latest_metrics(
        workspace.table("artist_daily"), ARTIST_DAY_KEY, *segments.METRIC_COLUMNS
    )
    segmented = segments.segment(segments.compute_z_scores(metrics), count)
    workspace.write_report("artist_segments", segments.compute_centroids(segmented))
    return segmented


@frees_scratch
def learn_cross_script_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_probability: float = 0.5,
    rare_clue_artists: int = 16,
) -> DataFrame:
    """Propose roster matches for unmatched artist IDs with names in kana, hangul or full-width letters.

    A name or title shared by more than ``rare_clue_artists`` artists generates a candidate only if a second one also
    matches. Set it to 0 to disable this rule.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    crosswalk = workspace.table("artist_crosswalk")
    roster = workspace.current("artists")
    track_crosswalk = workspace.table("track_crosswalk")
    pairs = cross_script.candidates(
        crosswalk, track_crosswalk, roster, workspace.chart_rows(), rare_clue_artists
    )
    model = cross_script.fit(pairs)
    _publish_model(
        workspace,
        "cross_script_matches",
        model,
        cross_script.quality(crosswalk, pairs, model, min_probability),
    )
    return cross_script.propose_matches(pairs, model, min_probability)


@frees_scratch
def match_transliterated_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_shared: float = 0.35,
    min_probability: float = 0.6,
) -> DataFrame:
    """Learn kana and hangul transliterations of Latin names, and propose roster artists for unmatched catalogue names.

    A roster name is a candidate if it contains at least the fraction ``min_shared`` of a spelling's character trigrams.
    At 0, a single shared trigram is enough.
    """
    workspace = Workspace(spark, data_dir, output_dir, optional=["tracks"])
    spellings = materialize(workspace.current("artist_spellings"))
    masters = (workspace.current("artists"), workspace.table("tracks"))
    costs, readings, last_words = transliteration.fit_transliteration_model(spellings)
    matches = materialize(
        transliteration.find_best_matches(
            spellings, costs, last_words, *masters, min_shared, min_probability
        )
    )
    run_concurrently(
        spark,
        lambda: readings.write.mode("overwrite").parquet(
            (workspace.output / "models" / "transliteration").path
        ),
        lambda: workspace.write_report(
            "transliteration_quality", transliteration.quality(matches)
        ),
    )
    return transliteration.proposals(matches)
