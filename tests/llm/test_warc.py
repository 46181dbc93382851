"""WARC archives round-trip exactly, are readable by other tools, and isolate corruption to the affected record."""

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from chartlens.errors import InvalidInputError
from chartlens.llm import warc
from chartlens.llm.warc import build_page_index, read_warc, write_warc
from tests.llm.brute_force import digest
from tests.llm.corpus import EDGE_CASE_TEXTS, measure_peak_memory_mb
from tests.support import assert_same_rows, make_df

_PAGE_SCHEMA = "page_id bigint, url string, html string, payload string"


def pages(spark, rows):
    return make_df(spark, _PAGE_SCHEMA, [(*row, "clash") for row in rows]).repartition(
        3
    )


def make_warc_record(block, **fields):
    """Build a gzipped WARC record independently of the library's writer."""
    headers = {
        "WARC-Type": "resource",
        "Content-Length": len(block),
        **{k.replace("_", "-"): v for k, v in fields.items()},
    }
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(
        f"WARC/1.0\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_round_trip(spark, many_tasks, tmp_path, min_revisit_bytes):
    warc_framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    htmls = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        warc_framing,
        random.Random(1).randbytes(2_500_000).hex(),
        *["<p>hot</p>"] * 20,
    ]
    urls = [
        "https://example.org/a?b=c",
        None,
        "http://example.org/é \r\nWARC-Type: forged",
    ]
    rows = [(i - 3, urls[i % 3], html) for i, html in enumerate(htmls)]
    rows += [rows[0], rows[-1], (None, None, "<p>hot</p>")]
    archive_dir = tmp_path / "web archive%20"
    write_summary_df = write_warc(
        pages(spark, rows), str(archive_dir), min_revisit_bytes
    )
    records_df = read_warc(spark, str(archive_dir))

    expected_index, expected_payloads = [], []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, text in rows
            if other_id is not None and (text or "") == (html or "")
        )
        is_revisit = (
            page_id is not None
            and page_id < canonical_id
            and len(payload) >= min_revisit_bytes
        )
        expected_index.append(
            (
                page_id,
                len(payload),
                digest(html),
                *(("revisit", canonical_id) if is_revisit else ("response", None)),
                True,
            )
        )
        expected_payloads += [] if is_revisit else [payload]
    assert_same_rows(
        build_page_index(records_df).drop("target_uri").collect(), expected_index
    )
    assert sorted(
        bytes(row.payload)
        for row in records_df.filter("record_type = 'response'").collect()
    ) == sorted(expected_payloads)

    files = list(archive_dir.glob("*.warc.gz*"))
    assert sum(row.records for row in write_summary_df.collect()) == len(
        rows
    ) and write_summary_df.count() == len(files)
    for row in records_df.drop("payload").collect():
        member = (archive_dir / row.file.rsplit("/", 1)[1]).read_bytes()[
            row.offset : row.offset + row.stored_bytes
        ]
        assert gzip.decompress(member).startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )


def test_reader_reports_each_corruption_type_and_continues(spark, tmp_path):
    # The archive is deliberately corrupted for the test.
    valid_record = make_warc_record(
        b"hello",
        WARC_Block_Digest=f"sha256:{hashlib.sha256(b'hello').hexdigest()}",
        Note="one\r\n two",
    )
    members = [
        (valid_record, None),
        (valid_record[:-8] + bytes(8), "bad_gzip"),
        (make_warc_record(b"hello", Content_Length=4), "bad_length"),
        (b"junk" * 40_000, "bad_gzip"),
        (
            make_warc_record(b"hello", WARC_Block_Digest=f"sha1:{digest('other')}"),
            "bad_block_digest",
        ),
        (
            make_warc_record(b"hello", WARC_Payload_Digest=f"sha1:{digest('other')}"),
            "bad_payload_digest",
        ),
        (gzip.compress(b"not a record"), "bad_header"),
        (make_warc_record(b"", WARC_Type="revisit", WARC_Refers_To="<urn:lost>"), None),
        (valid_record[:-12], "bad_gzip"),
    ]
    (tmp_path / "damaged.warc.gz").write_bytes(
        b"".join(member for member, _ in members)
    )
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_warc(spark, str(tmp_path))
    actual = records_df.orderBy("offset").collect()
    assert [(row.stored_bytes, row.problem) for row in actual] == [
        (len(member), problem) for member, problem in members
    ]
    assert (bytes(actual[0].payload), actual[0].headers["note"]) == (
        b"hello",
        "one two",
    )
    assert build_page_index(records_df).filter("verified").count() == 1


def test_large_record_is_measured_and_verified_in_bounded_memory(spark, tmp_path):
    blocks = [
        b"first",
        b"x" * 60_000_000,
        random.Random(2).randbytes(300_000).hex().encode(),
        b"last",
    ]
    members = [
        make_warc_record(
            block, WARC_Block_Digest=f"md5:{hashlib.md5(block).hexdigest()}"
        )
        for block in blocks
    ]
    (tmp_path / "large.warc.gz").write_bytes(b"".join(members))
    actual = (
        read_warc(spark, str(tmp_path), with_payloads=False).orderBy("offset").collect()
    )
    assert [
        (row.stored_bytes, row.payload_bytes, row.payload_digest, row.problem)
        for row in actual
    ] == [
        (len(member), len(block), digest(block.decode()), None)
        for member, block in zip(members, blocks)
    ]
    assert (
        measure_peak_memory_mb(
            lambda: list(
                warc._records(pa.BufferReader(members[1]), with_payloads=False)
            )
        )
        < 10
    )


def test_parsing_is_independent_of_chunk_boundaries(monkeypatch):
    http_record = make_warc_record(
        b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\nmore", Content_Type="application/http"
    )
    archive = (
        http_record
        + gzip.compress(b"no record")
        + make_warc_record(b"long", Content_Length=2)
        + http_record[:-9]
    )
    expected = list(warc._records(pa.BufferReader(archive), with_payloads=True))
    assert [row["problem"] for row in expected] == [
        None,
        "bad_header",
        "bad_length",
        "bad_gzip",
    ]
    for chunk_size in range(1, 8):
        monkeypatch.setattr(warc, "_INFLATED_BYTES", chunk_size)
        monkeypatch.setattr(warc, "_READ_BYTES", chunk_size + 3)
        assert (
            list(warc._records(pa.BufferReader(archive), with_payloads=True))
            == expected
        )


def test_write_accepts_empty_input_and_rejects_non_empty_directory(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    assert (
        write_warc(pages(spark, []), archive_dir).collect()
        == build_page_index(read_warc(spark, archive_dir)).collect()
        == []
    )
    with pytest.raises(InvalidInputError):
        write_warc(pages(spark, []), str(tmp_path))
