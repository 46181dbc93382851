"""Validate landed provider responses and parse their bodies with the declared schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.snapshots import get_latest_records
from chartlens.schemas import PAYLOAD_SCHEMAS

REQUEST_KEY_COLUMNS = ("run_date", "request_key", "locale")

# The parser stops after the first JSON value and ignores trailing content. Placing a sentinel field after the body
# forces it to read to the end. Trailing fields could still pass that check, but are invalid inside an array, so the
# second check rejects them. Both checks skip over the body without materializing it.
_IS_JSON = """
    from_json(
        concat('{"body":', body, ',"whole":true}'),
        'whole boolean',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')
    ).whole IS TRUE
    AND json_array_length(concat('[', body, ']')) <=> 1
"""


def problem() -> Column:
    """Return a response's rejection reason, or null if it is valid."""
    return F.expr(f"""
        CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status != 200 THEN concat('http_', http_status)
            WHEN body IS NULL THEN 'empty_body'
            WHEN NOT ({_IS_JSON}) THEN 'invalid_json'
        END
    """)


def filter_by_feeds(landed_df: DataFrame, *feeds: str) -> DataFrame:
    """Return all landed responses for the given feeds, including invalid ones."""
    return landed_df.filter(F.col("feed").isin(*feeds))


def with_payload(responses_df: DataFrame, feed: str) -> DataFrame:
    """Add the parsed body as ``payload``."""
    return responses_df.withColumn(
        "payload", F.from_json("body", PAYLOAD_SCHEMAS[feed])
    )


def get_valid_payloads(
    landed_df: DataFrame, feed: str, dedup_key: Sequence[str] | None = None
) -> DataFrame:
    """Return a feed's valid responses with their ``payload``, keeping only the latest per ``dedup_key`` if given.

    A failed retry never supersedes an earlier valid response, and superseded bodies are not parsed.
    """
    valid_df = filter_by_feeds(landed_df, feed).filter(
        f"http_status = 200 AND {_IS_JSON}"
    )
    return with_payload(
        (
            get_latest_records(valid_df, dedup_key, version="file_id")
            if dedup_key
            else valid_df
        ),
        feed,
    )


def rejected(responses_df: DataFrame) -> DataFrame:
    """Return failed and malformed responses with their ``reason``, deduplicated by ``file_id``."""
    invalid_df = responses_df.withColumn("reason", problem()).filter(
        "reason IS NOT NULL"
    )
    return invalid_df.dropDuplicates(["file_id"])


def summarize_feed_health(responses_df: DataFrame) -> DataFrame:
    """Count responses by outcome, and requests that recovered on retry or never succeeded, per run and feed."""
    outcomes_df = responses_df.select(
        "feed",
        *REQUEST_KEY_COLUMNS,
        "file_id",
        F.expr("http_status <=> 200 AS answered"),
        problem().isNull().alias("usable"),
    ).distinct()
    requests_df = outcomes_df.groupBy("feed", *REQUEST_KEY_COLUMNS).agg(
        F.expr("count_if(NOT answered) AS failed"),
        F.expr("count_if(answered AND NOT usable) AS malformed"),
        F.expr("count_if(usable) AS good"),
        F.expr(
            "max(if(usable, file_id, NULL)) > min(if(usable, NULL, file_id)) AS recovered"
        ),
    )
    return requests_df.groupBy("run_date", "feed").agg(
        F.expr("sum(failed + malformed + good) AS responses"),
        F.expr("sum(failed) AS failed"),
        F.expr("sum(malformed) AS malformed"),
        F.expr("sum(good) AS good"),
        F.expr("count(*) AS requests"),
        F.expr("count_if(good = 0) AS requests_lost"),
        F.expr("count_if(recovered) AS requests_recovered"),
    )
