"""End-to-end tests that the packed output reflects every stage. The documents, email address and key are synthetic."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_words,
    get_tokenizer_file,
)
from tests.support import make_df


def write_data_folder(spark, data_dir, rows, labels, benchmark_items):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def tokenizer():
    return Tokenizer.from_file(str(get_tokenizer_file("word_bpe_49k.json")))


def test_drops_low_quality_duplicate_and_contaminated_docs_and_masks_sensitive_data(
    spark, tmp_path, tokenizer
):
    rng = random.Random(1)
    clean = {
        doc_id: " ".join(generate_words(rng, 3000 if doc_id == 9 else 150))
        for doc_id in range(60)
    }
    low_quality = {
        doc_id: "$$$ ".join(generate_words(rng, 80)) for doc_id in range(100, 130)
    }
    benchmark_item = generate_words(rng, 30)
    secret = random.Random(2).randbytes(20).hex()
    injected = {
        200: clean[1],
        201: " ".join(apply_random_edits(rng, clean[2].split(), 1)),
        202: " ".join(
            generate_words(rng, 60)
            + benchmark_item[15:]
            + generate_words(rng, 60)
            + benchmark_item[:15]
        ),
        203: " ".join(
            [*generate_words(rng, 70), "kim@mail.example", *generate_words(rng, 70)]
        ),
        204: None,
        205: "",
        206: " ".join(
            [*generate_words(rng, 70), f'token = "{secret}"', *generate_words(rng, 70)]
        ),
    }
    rows = [*clean.items(), *low_quality.items(), *injected.items(), (3, clean[3])]
    labels = [
        *((doc_id, 1) for doc_id in clean),
        *((doc_id, 0) for doc_id in low_quality),
    ]
    data_dir = write_data_folder(
        spark, tmp_path, rows, labels, [(1, " ".join(benchmark_item))]
    )

    packed = defaultdict(list)
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        packed[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = {**clean, 203: injected[203].replace("kim@mail.example", "[EMAIL]")}
    expected[206] = injected[206].replace(secret, "[SECRET]")
    assert packed == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for n, text in expected.items()
    }


def test_stages_preserve_schema_and_accept_empty_tables(spark, tmp_path, tokenizer):
    data_dir = write_data_folder(spark, tmp_path, [], [], [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filtered, packed = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(df.dtypes == docs.dtypes and df.collect() == [] for df in filtered)
        and packed.collect() == []
    )
