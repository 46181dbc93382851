"""Stateful operators that keep per-key state in Spark's state store and emit only changes. Requires pandas."""

import sys
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from chartlens.rules import IndexRules

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_READING_COLUMNS = ["day", "row_id", "is_known", "subscribers"]
_MILESTONE_COLUMNS = ["day", "milestone", "subscribers", "previous_best"]


def _encode_readings(readings: np.ndarray) -> bytes:
    """Delta-encode and compress readings. Daily changes are small, so each delta takes only a few bytes."""
    return zlib.compress(np.diff(readings, axis=0, prepend=0).astype("<i8").T.tobytes())


def _decode_readings(encoded: bytes) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(encoded), "<i8")
        .reshape(len(_READING_COLUMNS), -1)
        .cumsum(axis=1)
        .T
    )


def _compute_milestones(readings: np.ndarray, step: int) -> dict[int, list[int]]:
    days, _, _, subscribers = readings[readings[:, 2] == 1].T
    levels = subscribers[1:] // step * step
    previous_max = np.maximum.accumulate(subscribers)[:-1]
    milestones = np.column_stack([days[1:], levels, subscribers[1:], previous_max])[
        (levels > 0) & (levels > previous_max)
    ]
    return {row[0]: row for row in milestones.tolist()}


def _update_milestones(
    step: int, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator:
    stored_readings = (
        _decode_readings(state.get[0])
        if state.exists
        else np.zeros((0, len(_READING_COLUMNS)), np.int64)
    )
    readings = np.concatenate(
        [
            stored_readings,
            *(pdf[_READING_COLUMNS].to_numpy(np.int64) for pdf in batches),
        ]
    )
    readings = readings[np.lexsort((readings[:, 1], readings[:, 0]))]
    readings = readings[np.append(np.diff(readings[:, 0]) != 0, True)]
    state.update((_encode_readings(readings),))
    old_milestones = _compute_milestones(stored_readings, step)
    new_milestones = _compute_milestones(readings, step)
    changes = [
        (*key, *row, False)
        for day, row in new_milestones.items()
        if old_milestones.get(day) != row
    ]
    changes += [
        (*key, *row, True)
        for day, row in old_milestones.items()
        if day not in new_milestones
    ]
    if changes:
        yield pd.DataFrame(
            changes, columns=["artist_name", *_MILESTONE_COLUMNS, "is_removed"]
        )


def milestone_changes(snapshots: DataFrame, step: int) -> DataFrame:
    """Emit new, updated and retracted (``is_removed``) subscriber milestones from a stream of artist snapshots.

    A correction can invalidate any earlier maximum, so each artist's state holds the latest reading for every date.
    """
    readings = snapshots.selectExpr(
        *("artist_name", "unix_date(snapshot_date) AS day", "row_id"),
        *(
            "int(youtube_subscribers IS NOT NULL) AS is_known",
            "coalesce(youtube_subscribers, 0) AS subscribers",
        ),
    )
    output_schema = "artist_name string, day int, milestone long, subscribers long, previous_best long, is_removed boolean"
    changes = readings.groupBy("artist_name").applyInPandasWithState(
        partial(_update_milestones, step),
        output_schema,
        "readings binary",
        "append",
        "NoTimeout",
    )
    return changes.withColumn("snapshot_date", F.date_from_unix_date("day")).drop("day")


def _rebalance(
    size: int, _key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    (last_day, members), changes = state.get if state.exists else (None, []), []
    for day, rankings in (
        pd.concat(batches).sort_values(["pool_rank", "artist_name"]).groupby("day")
    ):
        if last_day is None or day > last_day:
            next_members = sorted(
                rankings["artist_name"].unique(), key=lambda name: name not in members
            )[:size]
            changes += [
                (day, name, "entered") for name in next_members if name not in members
            ]
            changes += [
                (day, name, "dropped") for name in members if name not in next_members
            ]
            last_day, members = int(day), next_members
    state.update((last_day, members))
    if changes:
        yield pd.DataFrame(changes, columns=["day", "artist_name", "change"])


def track_membership_changes(daily_rankings: DataFrame, rules: IndexRules) -> DataFrame:
    """Emit index entries and exits from a stream of complete daily rankings.

    The state holds the last processed date and its members; dates on or before it are ignored. Only ranks eligible
    for membership reach the stateful operator, regardless of pool size.
    """
    candidates = daily_rankings.where(F.col("pool_rank") <= rules.stay_rank).selectExpr(
        "'independents' AS index_name",
        "unix_date(as_of) AS day",
        "artist_name",
        "pool_rank",
    )
    changes = candidates.groupBy("index_name").applyInPandasWithState(
        partial(_rebalance, rules.size),
        "day int, artist_name string, change string",
        "last_day int, members array<string>",
        "append",
        "NoTimeout",
    )
    return changes.select(
        F.date_from_unix_date("day").alias("as_of"), "artist_name", "change"
    )
