"""Read and write a JSON document of ordered sections without loading it fully into any task or process.

Each entry is on its own line. Executors serialize and sort the lines, and the part files are concatenated byte for
byte. The same layout lets Spark read the entries back in parallel.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.storage import Location, get_shared_dir
from chartlens.session import run_concurrently

_DOCUMENT_PREFIX = '{"meta":'


def _as_json(*fields: Column | str) -> Column:
    return F.to_json(
        F.struct(*fields), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )


def _list_part_files(folder: Location) -> list[Location]:
    """List the part files of a completed write, ordered by partition number."""
    if not folder.exists():
        raise ValueError("a document needs its meta and all its sections")
    names = [name for name in folder.names() if name.startswith("part-")]
    return [
        folder / name
        for name in sorted(names, key=lambda name: int(name.split("-")[1]))
    ]


@dataclass(frozen=True)
class Draft:
    """A staged document whose metadata and sections can be written in any order, or concurrently."""

    folder: Location
    sections: Sequence[str]

    def write_meta(self, meta_df: DataFrame) -> None:
        """Write the single metadata row as the document's first line."""
        header_df = meta_df.select(F.concat(F.lit(_DOCUMENT_PREFIX), _as_json("*")))
        header_df.write.text((self.folder / "meta").path, compression="none")

    def write_section(self, name: str, df: DataFrame) -> None:
        """Write a section's rows as JSON entries, ordered by their 1-based ``list_position``."""
        position = F.col("list_position")
        entry = F.concat_ws(
            "", F.when(position > 1, ","), _as_json(F.lit(name).alias("section"), "*")
        )
        folder = self.folder / f"entries-{self.sections.index(name)}"
        df.orderBy(position).select(entry).write.text(folder.path, compression="none")

    def files(self) -> list[Location]:
        """Write the section delimiter files and return all files in concatenation order."""
        files = _list_part_files(self.folder / "meta")
        closing_bracket = ""
        for index, name in enumerate(self.sections):
            (heading_file := self.folder / f"heading-{index}").write_text(
                f"{closing_bracket},{json.dumps(name)}:[\n"
            )
            files += [heading_file, *_list_part_files(self.folder / f"entries-{index}")]
            closing_bracket = "]"
        (footer_file := self.folder / "end").write_text(closing_bracket + "}\n")
        return [*files, footer_file]


@contextmanager
def new_document(target: Location, sections: Sequence[str]) -> Iterator[Draft]:
    """Yield a draft with the given sections, and overwrite ``target`` with it if the block succeeds."""
    with get_shared_dir(target.spark).working_folder() as staging_dir:
        draft = Draft(staging_dir, sections)
        yield draft
        target.join_files(draft.files())


def write_document(
    target: Location, meta_df: DataFrame, sections: Mapping[str, DataFrame]
) -> None:
    """Overwrite the document. ``meta_df`` must have one row, and each section needs a 1-based ``list_position``."""
    with new_document(target, list(sections)) as draft:
        section_writes = (
            partial(draft.write_section, name, df) for name, df in sections.items()
        )
        run_concurrently(
            target.spark, partial(draft.write_meta, meta_df), *section_writes
        )


def read_meta(document: Location, schema: str) -> DataFrame:
    """Read the ``meta`` fields listed in ``schema`` as a single row."""
    header_df = document.spark.read.text(document.path).filter(
        F.col("value").startswith(_DOCUMENT_PREFIX)
    )
    meta = F.from_json(F.substr("value", F.lit(len(_DOCUMENT_PREFIX) + 1)), schema)
    return header_df.select(meta.alias("meta")).select("meta.*")


def read_entries(document: Location, schema: str) -> DataFrame:
    """Read each entry's ``section``, ``list_position`` and the fields in ``schema``. Missing fields are null."""
    lines_df = document.spark.read.text(document.path)
    entry = F.from_json(
        F.ltrim("value", F.lit(",")), f"section string, list_position int, {schema}"
    )
    return (
        lines_df.filter(F.col("value").rlike(r'^,?\{"section":'))
        .select(entry.alias("entry"))
        .select("entry.*")
    )
