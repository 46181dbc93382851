"""Check the jobs that can be expressed in SQL against their reference queries."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartlens.definitions import build_sql_query
from chartlens.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, generate_words
from tests.support import assert_same_rows, get_sample_data_dir


@pytest.fixture(scope="module")
def sample():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    """Write edge-case texts, near duplicates, null hosts, a host with mostly too-short documents, and synthetic chats."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    originals = [generate_words(rng, length) for length in (3, 49, 50, 120, 300, 300)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE"]
    texts += [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randrange(4)))
        for _ in range(90)
    ]
    rows = [(text, rng.choice(["a", "b", "c", None])) for text in texts]
    rows += [
        (" ".join(generate_words(rng, length)), "thin") for length in [*range(20), 200]
    ]
    doc_records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": host,
            "lang": rng.choice(["en", None, None, "und"]),
        }
        for doc_id, (text, host) in enumerate(rows)
    ]
    turn_records = [
        {
            "conv_id": conv_id,
            "turn": turn or None,
            "role": rng.choice(["user", None]),
            "text": rng.choice(EDGE_CASE_TEXTS[:5]),
        }
        for conv_id in range(-20, 200)
        for turn in range(rng.randint(1, 5))
    ]
    pq.write_table(pa.Table.from_pylist(doc_records), data_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(turn_records), data_dir / "conversations.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("corpus", ["awkward", "sample"])
@pytest.mark.parametrize(
    "job",
    [
        queries.substring_dedup,
        queries.host_quality_rules,
        queries.jaccard_join,
        queries.conversation_trie,
        queries.phrase_collocations,
        queries.suffix_array_dedup,
    ],
)
def test_job_matches_reference_sql(spark, request, job, corpus):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        for name in ("documents", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(build_sql_query(job.__name__))
        result_df = job(spark, data_dir)
        assert result_df.columns == expected.columns
        expected_rows = expected.fetchall()
        assert expected_rows
        assert_same_rows(result_df.collect(), expected_rows)
