"""Jobs that run the corpus operators on a data directory with production parameters.

A job given a ``model_dir`` saves its trained model there, and later runs load it instead of retraining.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.core.scratch import frees_scratch, create_scratch_dir
from chartlens.core.storage import Location
from chartlens.llm import (
    collocations,
    decontamination,
    host_rules,
    jaccard,
    language_model,
    packing,
    pii,
    prefix_trie,
    quality,
    repeats,
    secret_scan,
    starter_labels,
    suffix_dedup,
    warc,
)
from chartlens.llm.model_files import load_or_train

QUALITY_THRESHOLD = 0.7

_TOKENIZER_FILENAME = "word_bpe_49k.json"
_END_OF_DOCUMENT_ID = 1
# Every token of a plain document contributes to the loss, and a sequence may hold as many documents as fit.
_DOCUMENT_LIMITS = packing.SequenceLimits(tokens=2048, segments=2048, loss_tokens=2048)
_CHAT_LIMITS = packing.SequenceLimits(tokens=2048, segments=8, loss_tokens=1536)
_ARROW_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``.

    Rows are large, and by default Spark sends them to Python in Arrow batches of up to 64 MB, of which each task holds
    several off-heap copies. The session's batch size limit is therefore set to 2 MB unless it is already configured.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF_KEY, "2m")
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _fold_id(n_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its ID as a string, modulo ``n_folds``. Reproducible outside Spark."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _is_quality_test_split() -> Column:
    return _fold_id(4).eqNullSafe(2)


def _resolve_model_dir(
    spark: SparkSession, model_dir: str | None, name: str
) -> Location | None:
    return None if model_dir is None else Location(spark, str(model_dir)) / name


def load_or_train_quality_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> quality.QualityModel:
    """Load the quality classifier, or train it on a 75% split of the labels in ``data_dir``."""

    def train() -> quality.QualityModel:
        docs, labels = (
            read_table(spark, data_dir, name) for name in ("documents", "labels")
        )
        train_labels = labels.filter(~_is_quality_test_split()).selectExpr(
            "doc_id", "quality AS label"
        )
        return quality.train_quality_model(docs, train_labels)

    return load_or_train(
        _resolve_model_dir(spark, model_dir, "quality"), quality.QualityModel, train
    )


def load_or_train_pii_tagger(
    spark: SparkSession, model_dir: str | None = None
) -> pii.PiiTagger:
    """Load the PII tagger, or train it on the starter examples."""

    def train() -> pii.PiiTagger:
        return pii.train_pii_tagger(starter_labels.generate_pii_examples(spark))

    return load_or_train(
        _resolve_model_dir(spark, model_dir, "personal_data"), pii.PiiTagger, train
    )


def load_or_train_secret_filter(
    spark: SparkSession, model_dir: str | None = None
) -> secret_scan.SecretFilter:
    """Load the secret scanner's false-positive filter, or train it on the starter findings."""

    def train() -> secret_scan.SecretFilter:
        return secret_scan.train_secret_filter(
            starter_labels.generate_secret_findings(spark)
        )

    return load_or_train(
        _resolve_model_dir(spark, model_dir, "secrets"), secret_scan.SecretFilter, train
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILENAME
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences, one row per segment. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir)
    segments = packing.pack_examples(
        docs,
        tokenizer_path,
        _END_OF_DOCUMENT_ID,
        _DOCUMENT_LIMITS,
        max_padding=8,
        by_word=True,
    )
    doc_columns = ("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens")
    return segments.selectExpr(
        *doc_columns, "sequence_id", "offset", "loss_tokens", "ids"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an interpolated trigram model trained on a 90% split of the documents."""
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), training=_fold_id(10) != 0
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, in any order."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination(docs, benchmark)


def quality_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every document's quality, flagging those whose labels were held out of training."""
    score = load_or_train_quality_model(spark, data_dir, model_dir).score("text")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", _is_quality_test_split().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that appear in an earlier document, and hash the remaining words."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), window=50
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules and its source's failure rate."""
    rule_results = host_rules.apply_rules(
        read_table(spark, data_dir, "documents"), host=F.col("source")
    )
    return rule_results.selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "arrays_overlap(failed_rules, array('too_short', 'repeated_words')) AS base_failed",
        *(
            "kept",
            "array_join(failed_rules, ',') AS failed_rules",
            "host",
            "host_failure_rate",
            "host_blocked",
        ),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List candidate secrets in the documents with the forest classifier's prediction, using ``source`` as the path."""
    docs = read_table(spark, data_dir, "documents")
    return secret_scan.scan_secrets(
        docs, F.col("source"), load_or_train_secret_filter(spark, model_dir)
    )


def personal_data(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List every document's PII spans, with counts and a digest of only the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    pii_spans = load_or_train_pii_tagger(spark, model_dir).spans("text")
    tagged_docs = read_table(spark, data_dir, "documents").select(
        "doc_id", pii_spans.alias("spans")
    )
    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return tagged_docs.select(
        "doc_id",
        *map(count_spans, pii.PATTERN_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


@frees_scratch
def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with duplicates as revisit records, then read them back and build an index.

    Without ``archive_dir`` the archives are written to a scratch directory, and only the index is kept.
    """
    output_dir = archive_dir or create_scratch_dir(spark).path
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return warc.build_page_index(warc.read_warc(spark, output_dir, with_payloads=False))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    groups = jaccard.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and return each segment's position with a checksum of its tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def packed_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack up to eight chats into each padded sequence, with loss tokens capped at 75% of the sequence length."""
    chats = read_table(spark, data_dir, "conversations")
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir)
    segments = packing.pack_conversations(
        chats, tokenizer_path, _END_OF_DOCUMENT_ID, _CHAT_LIMITS, by_word=True
    )
    return packing.assemble_sequences(segments, _CHAT_LIMITS.tokens)


def build_trie_report(trie: prefix_trie.Trie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the IDs of the conversations that end there."""
    return prefix_trie.add_ending_digests(trie).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prefix trie of the chats and report the bytes saved by prefix sharing in each node's subtree."""
    return build_trie_report(
        prefix_trie.build_trie(read_table(spark, data_dir, "conversations"))
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's top 2,000 collocations of two to four words among phrases that occur at least 30 times."""
    docs = read_table(spark, data_dir, "documents")
    phrases = collocations.frequent_phrases(
        docs, F.coalesce("lang", F.lit("und")), min_count=30, max_words=4
    )
    return collocations.select_top_collocations(phrases, limit=2000).selectExpr(
        *(
            "`group` AS lang",
            "rank",
            "phrase",
            "count AS a",
            "left_count AS l",
            "right_count AS r",
        ),
        *("group_words AS n", "score"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that appear in an earlier document, and hash the remaining bytes."""
    deduplicated = suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
