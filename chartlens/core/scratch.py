"""Creation and scoped cleanup of scratch tables in the cluster's shared directory."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from chartlens.core.storage import Location, get_shared_dir

# Scratch directories owned by the innermost scope.
_SCRATCH_DIRS: ContextVar[list[Location]] = ContextVar("scratch_folders")


def create_scratch_dir(spark: SparkSession) -> Location:
    """Create an empty directory that is deleted when its scope ends, or on application exit if there is no scope."""
    scratch_dir = get_shared_dir(spark) / f"chartlens-scratch-{uuid.uuid4().hex}"
    fs, path = scratch_dir._resolve()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _SCRATCH_DIRS.get([]).append(scratch_dir)
    return scratch_dir


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table with the given Parquet options and read it back.

    Unlike a cache, the table survives executor loss. It also truncates the lineage, lets each reader prune columns
    and gives the optimizer accurate size statistics before it picks a join strategy.
    """
    scratch_dir = create_scratch_dir(df.sparkSession)
    df.write.options(**(options or {})).mode("append").parquet(scratch_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir.path)


def _get_scan_paths(leaf) -> str:
    """Return the root paths scanned by a plan's leaf node as a string, without listing their files."""
    if (
        leaf.nodeName() == "LogicalRelation"
        and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
    ):
        return leaf.relation().location().rootPaths().mkString(" ")
    return leaf.name() if leaf.nodeName() == "DataSourceV2Relation" else ""


def _find_referenced_dirs(
    df: DataFrame, scratch_dirs: list[Location]
) -> list[Location]:
    """Return the directories that ``df`` may read: all of them if it has a subquery, whose scans Spark doesn't list."""
    if (
        not scratch_dirs
        or (plan := df._jdf.queryExecution().analyzed()).subqueriesAll().nonEmpty()
    ):
        return list(scratch_dirs)
    leaves = plan.collectLeaves()
    scan_paths = " ".join(
        _get_scan_paths(leaves.apply(i)) for i in range(leaves.size())
    )
    return [
        scratch_dir
        for scratch_dir in scratch_dirs
        if scratch_dir.path.rsplit("/", 1)[-1] in scan_paths
    ]


def _delete_dir(directory: Location) -> None:
    fs, path = directory._resolve()
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def release_materialized(df: DataFrame) -> None:
    """Delete a table materialized in the current scope before the scope ends, e.g. a loop iteration's input."""
    scope_dirs = _SCRATCH_DIRS.get([])
    for scratch_dir in _find_referenced_dirs(df, scope_dirs):
        scope_dirs.remove(scratch_dir)
        _delete_dir(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the block on exit.

    Yields a ``keep`` function. Tables read by a DataFrame passed to ``keep`` move to the enclosing scope instead.
    """
    parent_dirs = _SCRATCH_DIRS.get([])
    scope_dirs = []

    def keep(df: DataFrame) -> DataFrame:
        for scratch_dir in _find_referenced_dirs(df, scope_dirs):
            scope_dirs.remove(scratch_dir)
            parent_dirs.append(scratch_dir)
        return df

    token = _SCRATCH_DIRS.set(scope_dirs)
    try:
        yield keep
    finally:
        _SCRATCH_DIRS.reset(token)
        for scratch_dir in scope_dirs:
            _delete_dir(scratch_dir)


def frees_scratch(function: Callable) -> Callable:
    """Decorate a function to run in its own scratch scope, keeping only the tables its returned DataFrames read."""

    @wraps(function)
    def wrapper(*args, **kwargs):
        with scratch_scope() as keep:
            result = function(*args, **kwargs)
            for item in result if isinstance(result, tuple) else [result]:
                if isinstance(item, DataFrame):
                    keep(item)
            return result

    return wrapper
