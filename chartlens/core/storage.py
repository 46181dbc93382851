"""Path utilities for any file system that Spark supports, including the cluster's shared directory."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlens.errors import SharedFolderError


class FileEntry(NamedTuple):
    """A file's name, size in bytes and modification time in epoch milliseconds."""

    name: str
    size: int
    modified_at: int


@dataclass(frozen=True)
class Location:
    """A file or directory accessed via the Hadoop FileSystem API, so local, HDFS and object-store paths all work."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        # Using the fully qualified class name takes one JVM lookup instead of one per package level.
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the absolute path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the qualified path as a URI, with special characters escaped."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Check whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Check whether the path is an existing directory."""
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._resolve()
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def files(self) -> Iterator[FileEntry]:
        """Lazily yield the files directly in this directory, in arbitrary order. Yield nothing if it does not exist."""
        fs, path = self._resolve()
        statuses = fs.listStatusIterator(path) if fs.exists(path) else None
        while statuses is not None and statuses.hasNext():
            if (status := statuses.next()).isFile():
                yield FileEntry(
                    status.getPath().getName(),
                    status.getLen(),
                    status.getModificationTime(),
                )

    def touch(self) -> None:
        """Create an empty marker file."""
        fs, path = self._resolve()
        fs.create(path).close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        fs, path = self._resolve()
        with closing(fs.create(path)) as output_stream:
            output_stream.write(text.encode())

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as input_stream:
            return bytes(input_stream.readAllBytes()).decode()

    def join_files(self, parts: Iterable[Location]) -> None:
        """Concatenate the part files into this file via a temporary file, so readers see it only once complete."""
        jvm = self.spark._jvm
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        output_stream = fs.create(temp_path)
        fs.deleteOnExit(temp_path)
        try:
            for part in parts:
                part_fs, part_path = part._resolve()
                input_stream = part_fs.open(part_path)
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, hadoop_conf, False
                    )
                finally:
                    input_stream.close()
        finally:
            output_stream.close()
        # Fall back to a copy, since some file systems cannot rename over an existing file.
        if not fs.rename(temp_path, path):
            jvm.org.apache.hadoop.fs.FileUtil.copy(
                fs, temp_path, fs, path, True, True, hadoop_conf
            )

    @contextmanager
    def working_folder(self) -> Iterator[Location]:
        """Yield a uniquely named subdirectory that is deleted if the block succeeds and kept if it fails."""
        working_dir = self / uuid.uuid4().hex
        yield working_dir
        fs, path = working_dir._resolve()
        fs.delete(path, True)


def get_shared_dir(spark: SparkSession) -> Location:
    """The folder named in ``spark.checkpoint.dir``; without one, a folder in the session's warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    warehouse_dir = Location(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse_dir.uri().startswith(
        "file:"
    ) and not spark.sparkContext.master.startswith("local"):
        raise SharedFolderError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return warehouse_dir / "chartlens-shared"


def read_parquet(source: Location, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with an explicit schema, or return an empty DataFrame if the path does not exist."""
    return (
        source.spark.read.schema(schema).parquet(source.path)
        if source.exists()
        else create_empty_df(source.spark, schema)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of up to a few thousand flat rows from one plan literal, so no Python worker is needed."""
    column_names = [column_def.split()[0] for column_def in schema.split(",")]
    rows_json = json.dumps(
        [dict(zip(column_names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate the joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)
