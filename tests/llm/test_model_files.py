"""Check that models make identical predictions after saving and loading. All names and keys are synthetic."""

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chartlens.core.storage import Location
from chartlens.llm import pii, quality, queries, secret_scan
from chartlens.llm.model_files import load_or_train
from chartlens.llm.secret_scan import SecretFilter
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import make_df, rows_to_dict


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        (" " if doc_id % 2 else "$$$ ").join(generate_words(rng, 40))
        for doc_id in range(40)
    ]
    texts += [
        "Dear Maria Okafor, call 020 7946 0018",
        f"token = {rng.randbytes(20).hex()}",
        "password: xxxxxxxxxx",
    ]
    documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS])).selectExpr(
        "doc_id", "text", "'web' AS source"
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "module", "training"),
    [
        (queries.quality_scores, quality, "train_quality_model"),
        (queries.secret_findings, secret_scan, "train_secret_filter"),
        (queries.personal_data, pii, "train_pii_tagger"),
    ],
)
def test_second_run_returns_same_rows_without_retraining(
    spark, data, tmp_path, monkeypatch, job, module, training
):
    first_run_rows = job(spark, data, str(tmp_path)).collect()
    monkeypatch.delattr(module, training)
    assert first_run_rows and sorted(
        job(spark, data, str(tmp_path)).collect()
    ) == sorted(first_run_rows)


def test_filter_without_forest_or_dictionary_round_trips(spark, tmp_path):
    model_dir = Location(spark, str(tmp_path))
    SecretFilter(None, ()).save(model_dir)
    findings_df = secret_scan.scan_secrets(
        documents(spark, [(1, "pwd=changeme")]), F.lit(""), SecretFilter.load(model_dir)
    )
    assert rows_to_dict(findings_df, "doc_id", "is_secret") == {1: True}


def test_incomplete_save_is_neither_loaded_nor_overwritten(spark, tmp_path):
    model_dir = Location(spark, str(tmp_path))
    SecretFilter(None, ("left",)).save(model_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        load_or_train(model_dir, SecretFilter, lambda: SecretFilter(None, ("new",)))
