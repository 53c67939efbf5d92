"""Test WARC round trips, segment reassembly across files, and reporting of corrupt records."""

import base64
import gzip
import hashlib
import random

import pytest

from musterbook.llm.warc import index_captures, read_records, write_archives
from musterbook.llm.warc_format import (
    FormatError,
    encode_record,
    encode_segments,
    extract_http_payload,
    build_http_response,
)
from tests.llm.samples import EDGE_CASE_TEXTS, prose
from tests.support import assert_same_rows, create_df

CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: gzip, Chunked\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def create_pages_df(spark, rows):
    return create_df(
        spark,
        rows,
        page_id="bigint",
        url="string",
        html="string",
        payload="string",
        page="string",
    )


def build_segments(name: str, block: bytes, **extra_headers: str) -> list[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:x:{name}>",
        "Content-Type": "application/http",
    }
    return list(
        encode_segments(
            {
                **headers,
                "WARC-Date": "2020-01-01T00:00:00Z",
                "WARC-Target-URI": name,
                **extra_headers,
            },
            block,
            50,
        )
    )


def test_pages_round_trip_across_chunks_segments_and_files(spark, tmp_path):
    rng = random.Random(4)
    # Synthetic pages, some of which mimic HTTP chunk and WARC record delimiters.
    htmls = [
        *EDGE_CASE_TEXTS,
        "0\r\n\r\n",
        "\r\n\r\nWARC/1.1\r\n",
        *[prose(rng, 20 * size, "east") for size in range(12)],
    ]
    htmls += htmls[-4:] * 2
    rows = [
        (page_id, rng.choice([None, "http://example.org/ä b\r\nX: y"]), html)
        for page_id, html in enumerate(htmls)
    ]
    archive_dir = tmp_path / "archives"
    write_archives(
        create_pages_df(spark, rows + rows[-6:]),
        str(archive_dir),
        segment_bytes=700,
        chunk_bytes=90,
        file_bytes=3000,
    )
    payloads = [(html or "").encode() for html in htmls]
    latest_page_ids = {payload: page_id for page_id, payload in enumerate(payloads)}
    expected = [
        (
            page_id,
            len(payload),
            digest(payload),
            *(
                ("response", None)
                if latest_page_ids[payload] == page_id
                else ("revisit", latest_page_ids[payload])
            ),
            "ok",
        )
        for page_id, payload in enumerate(payloads)
    ]
    records_df = read_records(spark, str(archive_dir))
    assert_same_rows(index_captures(records_df).drop("n_segments"), expected)
    responses = records_df.filter("headers['warc-type'] = 'response'").collect()
    assert {
        bytes(row.payload): int(row.headers["page-id"]) for row in responses
    } == latest_page_ids
    assert max(row.n_segments for row in responses) > 40
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.glob("*.warc.gz")
    )


def test_small_payloads_are_not_deduplicated_and_null_id_sorts_lowest(spark, tmp_path):
    rows = [(1, "a", "ab"), (2, "b", "ab"), (None, "c", "abc"), (3, "d", "abc")]
    write_archives(create_pages_df(spark, rows), f"{tmp_path}/a", min_revisit_bytes=3)
    index_df = index_captures(read_records(spark, f"{tmp_path}/a")).select(
        "page_id", "record_type", "refers_to"
    )
    assert_same_rows(
        index_df,
        [
            (1, "response", None),
            (2, "response", None),
            (None, "revisit", 3),
            (3, "response", None),
        ],
    )


def test_reassembles_segments_across_files_and_reports_corruption_type(spark, tmp_path):
    payload = bytes(range(256)) * 3
    block = build_http_response(payload, 100)
    # All corruption below is synthetic.
    records = [
        *build_segments("whole", block) * 2,
        *[record for i, record in enumerate(build_segments("gap", block)) if i != 4],
        *build_segments("no-end", block)[:-1],
        *build_segments("no-start", block)[1:],
        *[
            record.replace(b"Total-Length: ", b"Total-Length: 1")
            for record in build_segments("length", block)
        ],
        *build_segments("conflict", block),
        build_segments("conflict", block.upper())[1],
        *build_segments("framing", block[:-9]),
        *build_segments(
            "digest", block, **{"WARC-Payload-Digest": f"sha1:{digest(b'other')}"}
        ),
    ]
    random.Random(5).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    resource_record = encode_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "note"}, b"text"
    )
    (tmp_path / "c.warc").write_bytes(resource_record + resource_record[:-7])
    actual_df = read_records(spark, str(tmp_path)).selectExpr(
        "headers['warc-target-uri']", "status", "payload"
    )
    incomplete = [
        (name, "missing_segment", None) for name in ("gap", "no-end", "no-start")
    ]
    rejected = [
        ("length", "length_mismatch", None),
        ("conflict", "conflicting_segments", None),
        ("framing", "bad_framing", None),
    ]
    readable = [
        ("whole", "ok", payload),
        ("digest", "digest_mismatch", payload),
        ("note", "ok", b"text"),
    ]
    assert_same_rows(
        actual_df, [*incomplete, *rejected, *readable, (None, "damaged_file", None)]
    )


def test_chunk_extensions_and_trailers_are_dropped():
    body = b"A;name=value\r\n01234\r\n789\r\n1\r\n!\r\n0\r\nExpires: 0\r\n\r\n"
    assert extract_http_payload(CHUNKED_RESPONSE_HEADER + body) == b"01234\r\n789!"


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc", b"2\r\nabc\r\n0\r\n\r\n", b"zz\r\n", b"1\r\na\r\n"]
)
def test_malformed_chunks_raise_format_error(body):
    with pytest.raises(FormatError):
        extract_http_payload(CHUNKED_RESPONSE_HEADER + body)
