"""Write web pages to WARC archives and read them back, reassembling segmented records.

I/O uses Spark's built-in writer and reader, so any file system that Spark supports works and task
retries leave no duplicate output. On read, only segmented records are shuffled.
"""

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from musterbook import filesystem
from musterbook.llm.tasks import map_rows
from musterbook.llm.warc_format import (
    FormatError,
    Headers,
    encode_base32,
    get_int_header,
    decode_records,
    encode_segments,
    extract_http_payload,
    build_http_response,
    payload_digest,
)
from musterbook.operators.joins import skew_join
from musterbook.session import run_concurrently
from musterbook.workspace import stage

# Profile URI that the WARC standard defines for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = "file string, headers map<string,string>, n_segments int, status string, payload binary, digest string"
_SEGMENT_SCHEMA = "origin string, number bigint, file string, headers map<string,string>, block binary"
_DIGEST_HEADER_PATTERN = re.compile("SHA1:([A-Z2-7]{32})")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    file_bytes: int = 256 << 20,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``.warc.gz`` files to ``output_dir``, which must not exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response record and the rest become revisits. Payloads over ``chunk_bytes`` use chunked transfer encoding,
    blocks over ``segment_bytes`` are segmented, and each file holds at most ``file_bytes`` of blocks.

    A null html is treated as empty, a null url becomes ``about:blank`` and a null id sorts lowest.
    Duplicate rows are written with the same record id. Other columns are ignored.
    """
    spark = pages.sparkSession
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_pages(rows):
        for page, original, content_hash, sha1, payload in rows:
            block = b"" if original else build_http_response(payload, chunk_bytes)
            for record in encode_segments(
                _build_headers(page, original, content_hash, sha1, warc_date),
                block,
                segment_bytes,
            ):
                yield (_gzip_member_without_final_zero(record),)

    def rename_part_file(name: str) -> None:
        filesystem.rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )

    members = map_rows(
        _deduplicate_payloads(pages, min_revisit_bytes), encode_pages, "member binary"
    )
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", max(1, file_bytes // segment_bytes)).text(
        output_dir, "none", lineSep="\0"
    )
    run_concurrently(
        spark, rename_part_file, filesystem.list_visible_names(spark, output_dir)
    )


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``input_dir`` into one row per logical record.

    Each row has the ``file`` and ``headers`` (lowercase names) of its first segment, ``n_segments``, the
    ``payload`` without HTTP headers or chunk framing, and the payload's base32 SHA-1 ``digest``.
    Segments may be spread across files in any order. Identical segments are deduplicated.

    ``status`` is ``ok``, ``digest_mismatch`` or, with a null payload, ``missing_segment``,
    ``conflicting_segments``, ``length_mismatch`` or ``bad_framing``. A corrupt file yields the records
    before the corruption plus one ``damaged_file`` row. Each task holds one compressed file, which
    must be under 2 GB, and one logical record in memory at a time.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(input_dir).select("path", "content")
    partitioned_segments = map_rows(files, _segments, _SEGMENT_SCHEMA).repartition(
        "origin"
    )
    segments = partitioned_segments.sortWithinPartitions("origin", "number", "file")
    return map_rows(files, _whole_records, _RECORD_SCHEMA).unionByName(
        map_rows(segments, _reassembled_records, _RECORD_SCHEMA)
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Return one row per distinct response or revisit in ``records``, joining each revisit to its response.

    The columns are ``page_id``, ``payload_bytes`` and ``payload_digest`` (of the full payload),
    ``record_type``, ``refers_to`` (the response's page id), ``n_segments`` and ``status``. A revisit
    inherits the status of its response, or gets ``missing_response`` if there is no match.
    """
    headers = col("headers")
    captures = stage(
        records.filter(headers["warc-type"].isin("response", "revisit"))
        .select(
            headers["warc-record-id"].alias("record_id"),
            headers["warc-refers-to"].alias("response_id"),
            headers["page-id"].try_cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            col("digest").alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            "n_segments",
            "status",
        )
        .distinct()
    )
    responses = captures.filter(col("record_type") == "response")
    payload_columns = ["payload_bytes", "payload_digest", "status"]
    response_lookup = responses.select("record_id", "page_id", *payload_columns).toDF(
        "response_id", "refers_to", *payload_columns
    )
    revisits = skew_join(
        captures.filter(col("record_type") == "revisit").drop(*payload_columns),
        response_lookup,
        ["response_id"],
    )
    resolved_captures = responses.unionByName(
        revisits.fillna({"status": "missing_response"}), allowMissingColumns=True
    )
    return resolved_captures.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "status",
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with either the ``original`` page it duplicates or its own ``payload``.

    Duplicates are detected using hashes only, then joined back to the payloads by page, which is never a hot key.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page = struct(
        col("page_id").cast("bigint").alias("id"),
        coalesce("url", lit("about:blank")).alias("url"),
    )
    hashed_pages = pages.select(
        page.alias("page"),
        sha2(payload, 256).alias("content"),
        payload.alias("payload"),
    )
    candidates = hashed_pages.filter(length("payload") >= min_revisit_bytes).drop(
        "payload"
    )
    content_groups = candidates.groupBy("content").agg(
        F.max("page").alias("original"), count("*").alias("pages")
    )
    revisits = skew_join(
        candidates,
        content_groups.filter(col("pages") > 1).drop("pages"),
        ["content"],
        "inner",
    )
    revisits = revisits.filter(col("page") != col("original")).distinct()
    return skew_join(hashed_pages, revisits, ["page", "content"]).select(
        "page",
        "original",
        "content",
        unhex(F.sha1("payload")).alias("sha1"),
        when(isnull("original"), col("payload")).alias("payload"),
    )


def _build_headers(
    page: dict, original: dict | None, content_hash: str, sha1: bytes, warc_date: str
) -> Headers:
    def build_record_id(target: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join([warc_date, content_hash, str(target['id']), target['url']])).urn}>"

    def encode_uri(target: dict) -> str:
        return quote(target["url"], safe="%/:?#[]@!$&'()*+,;=")

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": f"sha1:{encode_base32(sha1)}",
        "Page-ID": page["id"],
    }
    if not original:
        return {**headers, "Content-Type": "application/http; msgtype=response"}
    return {
        **headers,
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": encode_uri(original),
        "WARC-Refers-To-Date": warc_date,
    }


def _gzip_member_without_final_zero(record: bytes) -> bytes:
    """Gzip ``record`` and drop the final zero byte, which the text writer's NUL line separator restores.

    A member ends with the high byte of the uncompressed length. If that is nonzero, an empty member is appended first.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _whole_records(files: Iterable[tuple]) -> Iterator[tuple]:
    for path, content in files:
        try:
            for headers, block in decode_records(content):
                if "warc-segment-number" not in headers:
                    yield path, headers, 1, *_parse_block(headers, block)
        except FormatError:
            yield path, {}, 0, "damaged_file", None, None


def _segments(files: Iterable[tuple]) -> Iterator[tuple]:
    for path, content in files:
        try:
            for headers, block in decode_records(content):
                if "warc-segment-number" in headers:
                    origin_id = headers.get("warc-segment-origin-id") or headers.get(
                        "warc-record-id"
                    )
                    yield origin_id, get_int_header(
                        headers, "warc-segment-number"
                    ), path, headers, block
        except FormatError:
            continue  # Corrupt files are reported by _whole_records.


def _reassembled_records(segments: Iterable[tuple]) -> Iterator[tuple]:
    """Validate and concatenate each record's segments. The input must be sorted by origin and segment number."""
    for _, group in groupby(segments, itemgetter(0)):
        blocks = {}
        first_segment = None
        total_length = None
        has_conflict = False
        for _, segment_number, path, headers, block in group:
            first_segment = first_segment or (path, dict(headers))
            has_conflict |= blocks.setdefault(segment_number, block) != block
            total_length = get_int_header(dict(headers), "warc-segment-total-length")
        if has_conflict:
            result = "conflicting_segments", None, None
        elif total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
            result = "missing_segment", None, None
        elif total_length != sum(map(len, blocks.values())):
            result = "length_mismatch", None, None
        else:
            result = _parse_block(first_segment[1], b"".join(blocks.values()))
        yield *first_segment, len(blocks), *result


def _parse_block(
    headers: Headers, block: bytes
) -> tuple[str, bytes | None, str | None]:
    """Return the status, payload and digest of a complete block. Revisit records have no payload."""
    if headers.get("warc-type") == "revisit":
        return "ok", None, None
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    try:
        payload = extract_http_payload(block) if is_http else block
    except FormatError:
        return "bad_framing", None, None
    digest = payload_digest(payload)
    header_match = _DIGEST_HEADER_PATTERN.fullmatch(
        headers.get("warc-payload-digest", "").upper()
    )
    return (
        "digest_mismatch" if header_match and header_match[1] != digest else "ok",
        payload,
        digest,
    )
