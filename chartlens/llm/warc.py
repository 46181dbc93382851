"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Spark distributes the files across tasks, and each task streams its files through ``pyarrow.fs`` in bounded chunks.
Archives and records can be of any size, on any file system that Arrow supports: local, HDFS, S3, GCS or Azure.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections import deque
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartlens.core.scratch import frees_scratch, materialize
from chartlens.core.skew import skew_join
from chartlens.core.storage import Location
from chartlens.errors import InvalidInputError
from chartlens.llm.words import batch_by_size

PAGE_ID_FIELD = "Page-ID"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 64 << 10
_INFLATED_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 2 << 10
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


class _DigestVerifier:
    """Incrementally verifies content against a base32 or hex digest. Missing or unsupported digests always pass."""

    def __init__(self, expected_digest: str | None) -> None:
        algorithm, _, self._value = (
            (expected_digest or "").lower().replace("-", "").rstrip("=").partition(":")
        )
        self._digest = (
            hashlib.new(algorithm)
            if algorithm in ("md5", "sha1", "sha256", "sha512")
            else None
        )

    def update(self, chunk: bytes) -> None:
        if self._digest is not None:
            self._digest.update(chunk)

    def agrees(self) -> bool:
        if self._digest is None:
            return True
        actual = self._digest.digest()
        return self._value in (
            base64.b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        )


def _seek_next_member(stream: pa.NativeFile, offset: int) -> int:
    """Seek to the first gzip header at or after ``offset``, or to EOF if there is none, and return the position."""
    while len(chunk := stream.read_at(_READ_BYTES, offset)) >= len(_GZIP_MAGIC):
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return stream.seek(offset + magic_index)
        offset += len(chunk) - len(_GZIP_MAGIC) + 1
    return stream.seek(stream.size())


class _GzipMemberReader:
    """Streams one gzip member, starting from buffered bytes. Once consumed, ``unread`` holds the start of the next."""

    def __init__(self, stream: pa.NativeFile, buffered: bytes) -> None:
        self.unread, self.is_whole = buffered, False
        self.pieces = self._inflate(stream)

    def _inflate(self, stream: pa.NativeFile) -> Iterator[bytes]:
        inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        while not inflater.eof:
            try:
                chunk = inflater.decompress(self.unread, _INFLATED_BYTES)
            except zlib.error:
                return
            if not (chunk or self.unread):
                return
            self.unread = (
                inflater.unused_data
                if inflater.eof
                else inflater.unconsumed_tail or stream.read(_READ_BYTES)
            )
            yield chunk
        self.is_whole = True


def _read_header(pieces: Iterator[bytes]) -> tuple[dict[str, str] | None, bytes]:
    """Return a record's header fields (None if the header is invalid) and any bytes read past the header."""
    buffer = b""
    for chunk in pieces:
        buffer += chunk
        if _BLANK_LINE in buffer or not b"WARC/".startswith(buffer[: len("WARC/")]):
            break
    raw_header, _, remainder = buffer.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    is_valid = version.startswith("WARC/") and re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    )
    return headers if is_valid else None, remainder


def _parse_record(pieces: Iterator[bytes], with_payload: bool) -> dict:
    """Parse and validate one record. The block is delimited by ``Content-Length``, regardless of its contents."""
    headers, remainder = _read_header(pieces)
    if headers is None:
        return {"problem": "bad_header"}
    remaining_bytes = int(headers["content-length"])
    is_revisit = headers.get("warc-type") == "revisit"
    block_verifier, payload_verifier = (
        _DigestVerifier(headers.get(f"warc-{part}-digest"))
        for part in ("block", "payload")
    )
    # Buffer the tail of an incomplete HTTP header, since its terminating blank line may span two chunks.
    http_tail = (
        b"" if headers.get("content-type", "").startswith("application/http") else None
    )
    sha1 = hashlib.sha1()
    payload_size = 0
    payload_parts = []
    trailer = b""
    for chunk in chain([remainder], pieces):
        part, trailer = (
            chunk[:remaining_bytes],
            (trailer + chunk[remaining_bytes:])[: len(_BLANK_LINE) + 1],
        )
        remaining_bytes -= len(part)
        block_verifier.update(part)
        if http_tail is not None:
            http_header, separator, part = (http_tail + part).partition(_BLANK_LINE)
            http_tail = None if separator else http_header[-len(_BLANK_LINE) :]
        payload_verifier.update(part)
        sha1.update(part)
        payload_size += len(part)
        if with_payload:
            payload_parts.append(part)
    checks = {
        "bad_length": trailer == _BLANK_LINE,
        "bad_block_digest": block_verifier.agrees(),
        "bad_payload_digest": is_revisit or payload_verifier.agrees(),
    }
    payload_fields = {
        "payload": b"".join(payload_parts) if with_payload else None,
        "payload_bytes": payload_size,
        "payload_digest": base64.b32encode(sha1.digest()).decode(),
    }
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        **({} if is_revisit else payload_fields),
        "problem": next(
            (problem for problem, passed in checks.items() if not passed), None
        ),
    }


def _records(stream: pa.NativeFile, with_payloads: bool) -> Iterator[dict]:
    """Yield one record per gzip member. A corrupt member is treated as extending to the next gzip header."""
    start, buffered = 0, b""
    while buffered := buffered or stream.read(_READ_BYTES):
        member = _GzipMemberReader(stream, buffered)
        fields = _parse_record(member.pieces, with_payloads)
        deque(member.pieces, maxlen=0)
        if member.is_whole:
            buffered = member.unread
            end = stream.tell() - len(member.unread)
        else:
            buffered = b""
            end = _seek_next_member(stream, start + 1)
            fields = {"problem": "bad_gzip"}
        yield {"offset": start, "stored_bytes": end - start, **fields}
        start = end


def _read_files(
    with_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[dict]:
        for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
            fs, path = _resolve_file_system(uri)
            with fs.open_input_file(path) as stream:
                yield from (
                    {"file": uri, **record}
                    for record in _records(stream, with_payloads)
                )

    for records in batch_by_size(
        iter_records(),
        lambda record: len(record.get("payload") or b"") + _HEADER_BYTES,
        _BATCH_BYTES,
    ):
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read all ``*.warc.gz`` files under ``folder`` into a DataFrame with one row per record.

    The columns are ``file``, ``offset``, ``stored_bytes``, ``record_type``, ``record_id``, ``target_uri``, ``headers``
    (keyed by lowercase name), ``payload`` (the block without any HTTP header; null for a revisit), ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1) and ``problem``. ``problem`` is null for a valid record, and otherwise one of
    ``bad_gzip``, ``bad_header``, ``bad_length``, ``bad_block_digest`` or ``bad_payload_digest``. Reading continues
    past corrupt records. An empty file or folder yields no rows.

    If ``with_payloads`` is false, ``payload`` is null and is never buffered in memory, so records of any size can be
    measured and verified.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    files_df = reader.load(folder).select("_metadata.file_path")
    return files_df.mapInArrow(
        partial(_read_files, with_payloads), from_arrow_schema(_RECORD_SCHEMA)
    )


def _make_record_id(page_id: object, content_key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {content_key}').urn}>"


def _serialize_record(captured_at: str, page: dict) -> bytes:
    """Serialize a page as a gzipped record. A revisit keeps the HTTP header and references the original's payload."""
    payload = page["payload"]
    is_revisit = page["original"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["content_key"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or b"about:blank", punctuation),
        "WARC-Refers-To": (
            _make_record_id(page["original"], page["content_key"])
            if is_revisit
            else None
        ),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        b"".join([warc_header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compresslevel=6,
        mtime=0,
    )


def _write_file(
    folder: str, captured_at: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's pages to a hidden temp file, then rename it, so a failed attempt leaves no partial archive."""
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    (fs, path), task_context = _resolve_file_system(folder), TaskContext.get()
    file_name = f"part-{task_context.partitionId():06d}.warc.gz"
    n_records = 0
    temp_path = f"{path}/.{file_name}.attempt-{task_context.taskAttemptId()}"
    fs.create_dir(path)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(_serialize_record(captured_at, page))
            n_records += 1
    fs.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch({"file": [f"{folder}/{file_name}"], "records": [n_records]})


@frees_scratch
def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``pages`` (integer ``page_id``, ``url``, ``html``) to a new or empty folder and return the files written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written as a
    response and the others as revisits of it. Only hashes are shuffled to find duplicates. Each task writes one file.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. A page with a null ID is always
    a response. Duplicate rows each produce a record, with the same type and record ID. Empty input writes no archives.
    """
    target = Location(pages.sparkSession, folder)
    if target.names():
        raise InvalidInputError(f"{folder} is not empty")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content_key"),
    )
    content_groups = keyed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content_key"
    )
    id_bounds_df = content_groups.agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("least")
    )
    originals_df = materialize(id_bounds_df.where("least < original").drop("least"))
    joined_df = skew_join(keyed_df, originals_df, "content_key", "left")
    records_df = joined_df.withColumn(
        "original", F.expr("if(page_id < original, original, NULL)")
    )
    timestamp = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    files_df = materialize(
        records_df.mapInArrow(
            partial(_write_file, target.uri(), timestamp), "file string, records long"
        )
    )
    (target / "_SUCCESS").touch()
    return files_df


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index of the page ID, payload size and payload digest of each record from ``read_warc``.

    A revisit inherits its size and digest from the response it references, whose page ID is ``refers_to``. A record is
    ``verified`` if it is valid and, for a revisit, the referenced response exists, is valid, and has the payload digest
    that the revisit declares.
    """
    entries_df = materialize(
        records.select(
            F.col("headers")[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            F.col("headers")["warc-refers-to"].alias("source_id"),
            F.col("headers")["warc-payload-digest"].alias("declared"),
            *(
                "payload_bytes",
                "payload_digest",
                "record_type",
                "record_id",
                "target_uri",
                "problem",
            ),
        )
    )
    responses_df = (
        entries_df.where("record_type = 'response' AND problem IS NULL")
        .groupBy(F.col("record_id").alias("source_id"))
        .agg(
            F.max(
                F.struct("page_id", "payload_bytes", "payload_digest", "declared")
            ).alias("source")
        )
    )
    revisits_df = skew_join(
        entries_df.where("record_type = 'revisit'"), responses_df, "source_id", "left"
    ).selectExpr(
        *(
            "page_id",
            "source.payload_bytes",
            "source.payload_digest",
            "record_type",
            "source.page_id AS refers_to",
        ),
        *(
            "target_uri",
            "problem IS NULL AND source IS NOT NULL AND declared <=> source.declared AS verified",
        ),
    )
    non_revisits_df = entries_df.where(
        "record_type IS DISTINCT FROM 'revisit'"
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "NULL",
        "target_uri",
        "problem IS NULL",
    )
    return revisits_df.union(non_revisits_df)
