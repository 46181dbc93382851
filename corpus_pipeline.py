"""Convert raw documents into packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last preserve
their input columns. Each result is written to Parquet before the next stage reads it, so losing an executor requires
recomputing at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.core.scratch import frees_scratch
from chartlens.llm import decontamination, jaccard, quality, queries, secret_scan
from chartlens.llm.blocks import store
from chartlens.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including empty and null texts. Keep all if no label is usable."""
    return quality.drop_low_quality(
        docs,
        queries.load_or_train_quality_model(spark, sf_dir),
        queries.QUALITY_THRESHOLD,
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by five-word shingle Jaccard similarity >= 0.8, keeping the lowest ID per connected component."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. An empty benchmark drops nothing."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders and recompute ``n_chars``.

    All rows are preserved, and null text remains null.
    """
    path_col = F.col("source") if "source" in docs.columns else F.lit(None)
    masked = secret_scan.mask_secrets(
        docs, path_col, queries.load_or_train_secret_filter(spark)
    )
    redacted = masked.withColumn(
        "text", queries.load_or_train_pii_tagger(spark).redacted("text")
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning one row per segment with its token IDs."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


@frees_scratch
def _run_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Run and materialize the first ``n_stages`` stages, deleting each stage's table once the next is written."""
    if not n_stages:
        return queries.read_table(spark, sf_dir, "documents")
    _, stage = STAGES[n_stages - 1]
    return store(stage(spark, _run_stages(spark, sf_dir, n_stages - 1), sf_dir))


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    _, last_stage = STAGES[-1]
    return last_stage(spark, _run_stages(spark, sf_dir, len(STAGES) - 1), sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and pack a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="new Parquet folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
