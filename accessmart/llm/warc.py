"""Read and write WARC 1.1 archives (ISO 28500) with payload deduplication.

Only headers are shuffled by payload digest. Spark writes and lists the files, so any file system is
supported and task retries do not produce duplicate files.
"""

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accessmart.operators.frames import alias_columns, with_columns_no_pushdown
from accessmart.operators.joins import broadcast_if_small, skew_join
from accessmart.storage.folders import Folder
from accessmart.storage.scratch import Scratch

RESPONSE, REVISIT = "response", "revisit"

# Standard profile URI for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Custom header, since the standard has no field for a page id.
PAGE_ID_HEADER = "WARC-Page-ID"

# Fallback for the mandatory target URI when a page has no URL.
NO_URL = "about:blank"

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, date string,"
    " refers_to_record string, payload_digest string, payload_bytes bigint, payload binary"
)

# Base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_CRLF = "\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4
_BATCH_BYTES = 2**22


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 of the payload, as used in WARC headers."""
    chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(chunks, lambda x: F.lpad(F.conv(x, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: Column | None = None,
    records_per_file: int = 10_000,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `*.warc.gz` files in a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id becomes
    the response and the others become revisits. Null ids rank lowest, ties go to the greater URL,
    and duplicate rows produce identical records.

    `html` may be string or binary; null is written as an empty payload. A null URL becomes
    `about:blank`, and line breaks in URLs are percent-encoded. `date` sets each record's
    `WARC-Date` and defaults to the time of the call.

    Tasks roll over to a new file after `records_per_file` records, so each file fits in a reader's
    memory regardless of partition size. Payloads are never truncated, extra columns are ignored,
    and empty input produces an empty archive.
    """
    now = F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    captures = _prepare_captures(pages, now if date is None else F.coalesce(date, now))
    with Scratch(pages.sparkSession, "revisits") as scratch:
        eligible = captures.where(F.octet_length("payload") >= min_revisit_bytes)
        revisits = scratch.stage(
            _find_revisits(scratch.stage(eligible.drop("payload")), scratch)
        )
        joined = captures.join(broadcast_if_small(revisits), "record_id", "left")
        records = joined.select(_serialize_record().alias("record"))
        _write_gzip_members(records, Folder(pages.sparkSession, path), records_per_file)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read responses and revisits from a folder's `*.warc` and `*.warc.gz` as `RECORD_SCHEMA`.

    A response's digest and size are computed from the bytes read; a revisit has no size or payload
    until `resolve_revisits` is applied. If `payloads` is false, the `payload` column is null. A
    truncated or malformed file fails the job. Each task holds a compressed file in memory and
    decompresses it one record at a time.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            for headers, block in _parse_records(content):
                if headers.get("warc-type") in (RESPONSE, REVISIT):
                    rows.append(_record_to_row(headers, block, payloads))
                    buffered_bytes += len(block) + sum(map(len, headers.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("content").mapInArrow(parse_batches, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's `payload_bytes`, `payload` and `refers_to` from its response.

    `refers_to` is the response's page id. A revisit matches the record it references or, if it has
    no reference, the response with the same digest and the highest page id. Unmatched revisits have
    nulls in all three columns. `records` is scanned several times, so it should be materialized.
    """
    is_revisit = F.col("record_type") == REVISIT
    responses = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop("payload_bytes", "payload")
    revisits = revisits.withColumn(
        "name", F.coalesce("refers_to_record", "payload_digest")
    )
    original = F.max(
        F.struct(F.col("page_id").alias("refers_to"), "payload_bytes", "payload")
    )
    originals = (
        responses.withColumn("name", F.explode(F.array("record_id", "payload_digest")))
        .join(revisits.select("name").distinct(), "name", "left_semi")
        .groupBy("name")
        .agg(original.alias("original"))
        .select("name", "original.*")
    )
    resolved = skew_join(
        revisits, originals, ["name"], "left", row_ids=["record_id"]
    ).drop("name")
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_revisit_bytes: int = 0
) -> None:
    """Rewrite the archives in `source` to `target` with new headers and deduplicated payloads.

    URLs, dates and page ids are preserved. Raises `ValueError` if a revisit's response is missing
    from `source`.
    """
    with Scratch(spark, "archives") as scratch:
        pages = scratch.stage(
            resolve_revisits(scratch.stage(read_archives(spark, source)))
        )
        if unresolved_count := pages.where(F.col("payload_bytes").isNull()).count():
            raise ValueError(
                f"{unresolved_count} revisits in {source} have no response"
            )
        pages = pages.withColumnRenamed("payload", "html")
        write_archives(pages, target, min_revisit_bytes, F.col("date"))


def _prepare_captures(pages: DataFrame, date: Column) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(NO_URL))
    for character in _CRLF:
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    columns = alias_columns({"url": url, "date": date, "payload": payload})
    normalized = pages.select(F.col("page_id").cast("long"), *columns)
    hashed = with_columns_no_pushdown(
        normalized, {"digest": payload_digest(F.col("payload"))}
    )
    # A name-based UUID is deterministic across task retries.
    record_hash = F.md5(F.concat_ws("\n", "digest", "date", "url", "page_id"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    uuid = F.regexp_replace(record_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
    return with_columns_no_pushdown(hashed, {"record_id": uuid})


def _find_revisits(headers: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each revisit's `record_id` with the id, URL and date of its original response."""
    original = F.max(F.struct("page_id", "url", "date", "record_id")).alias("original")
    groups = headers.groupBy("digest").agg(original, F.count("*").alias("count"))
    duplicates = scratch.stage(groups.where("count > 1"))
    record_digests = headers.select("digest", "record_id")
    return (
        skew_join(
            record_digests,
            duplicates,
            ["digest"],
            counts=duplicates,
            row_ids=["record_id"],
        )
        .where("record_id <> original.record_id")
        .select("record_id", "original.record_id", "original.url", "original.date")
        .toDF("record_id", "original_id", "original_url", "original_date")
        .distinct()
    )


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(start_line), *lines, F.lit(_CRLF)).cast("binary")


def _serialize_record() -> Column:
    is_revisit = F.col("original_id").isNotNull()
    size = F.octet_length("payload")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": size,
    }
    http_header = _format_header_block("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        PAGE_ID_HEADER: F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original_id"),
        "WARC-Refers-To-Target-URI": F.col("original_url"),
        "WARC-Refers-To-Date": F.col("original_date"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size),
    }
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(
        _format_header_block("WARC/1.1", fields), http_header, body, F.lit(b"\r\n\r\n")
    )


def _write_gzip_members(
    records: DataFrame, folder: Folder, records_per_file: int
) -> None:
    """Write each `record` as a separate gzip member, so records can be indexed by file offset.

    Spark's text writer outputs row bytes unchanged but requires a line separator. A NUL separator
    therefore replaces each member's last byte: the high byte of its length field, which is zero.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record, _GZIP_LEVEL, mtime=0)
        # For records of 16 MiB or more, append an empty member so the last byte is still zero.
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )

    @F.arrow_udf("binary")
    def gzip_members(column: pa.Array) -> pa.Array:
        return pa.array(
            [compress_record(value.as_py())[:-1] for value in column], pa.binary()
        )

    members = records.select(gzip_members("record").cast("string"))
    members.write.option("maxRecordsPerFile", records_per_file).text(
        folder.path, lineSep="\0"
    )
    for name in folder.names():
        if name.endswith(".txt"):
            fs, text_path = (folder / name).hadoop()
            _, archive_path = (folder / f"{name.removesuffix('.txt')}.warc.gz").hadoop()
            if not fs.rename(text_path, archive_path):
                raise OSError(f"cannot rename {text_path}")


def _parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 2**18)
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {line[:40]!r}")
        headers = {}
        while field := stream.readline().rstrip(b"\r\n"):
            name, _, value = field.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(
                f"the WARC record {headers.get('warc-record-id')} is cut off"
            )
        yield headers, block


def _record_to_row(headers: dict[str, str], block: bytes, payloads: bool) -> dict:
    page_id = headers.get(PAGE_ID_HEADER.lower())
    row = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "page_id": int(page_id) if page_id else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
    }
    if row["record_type"] == RESPONSE:
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if is_http else block
        row["payload_digest"] = base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode()
        row["payload_bytes"], row["payload"] = len(payload), (
            payload if payloads else None
        )
    return row
