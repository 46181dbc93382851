"""Persist trained models to any Spark-accessible file system so that later jobs can reuse them without retraining."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Protocol, Self, TypeVar

import numpy as np
import pyarrow as pa

from chartlens.core.storage import Location

_COMPLETE = "_MODEL"


class Persistable(Protocol):
    """A model that can be saved to and loaded from a folder."""

    def save(self, folder: Location) -> None:
        """Save the model to ``folder``, which must not already contain one."""

    @classmethod
    def load(cls, folder: Location) -> Self:
        """Load the model saved in ``folder``."""


_Model = TypeVar("_Model", bound=Persistable)


def write_arrays(folder: Location, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named numeric or string arrays to a Parquet table, one row per array."""
    rows = [
        {
            "name": name,
            "type": values.dtype.str,
            "shape": list(values.shape),
            "data": values.tobytes(),
        }
        for name, values in arrays.items()
    ]
    folder.spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(
        (folder / "arrays").path
    )


def read_arrays(folder: Location) -> dict[str, np.ndarray]:
    """Read the arrays written by :func:`write_arrays`."""
    rows = folder.spark.read.parquet((folder / "arrays").path).collect()
    return {
        name: np.frombuffer(data, dtype).reshape(shape)
        for name, dtype, shape, data in rows
    }


def load_or_train(
    folder: Location | None, model_cls: type[_Model], train: Callable[[], _Model]
) -> _Model:
    """Load the model from ``folder``, or train and save it if missing. If ``folder`` is None, train without saving.

    Existing files are never overwritten, so a partially saved model causes an error instead of being loaded.
    """
    if folder is not None and (folder / _COMPLETE).exists():
        return model_cls.load(folder)
    model = train()
    if folder is not None:
        model.save(folder)
        (folder / _COMPLETE).touch()
    return model
