"""Write pages to WARC 1.1 archives with payload deduplication, and read them back.

An archive is a series of gzip members, one per record, so a record can be fetched by its offset. Tasks stream archives
through PyArrow's file systems. Each task attempt writes to new file names, and an archive becomes visible only once
Spark commits the manifest that lists it, so failed or retried tasks do not produce duplicate records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from wearline.functions.sql import ident, to_aliased_columns
from wearline.llm.batches import SLICE_SIZE, slices
from wearline.llm.bloom import split_by_ids
from wearline.llm.tables import stored
from wearline.sources.files import Files

RESPONSE, REVISIT = "response", "revisit"
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
BLANK_LINE = b"\r\n\r\n"
GZIP = 31
COMPRESSION_LEVEL = 3
READ_BYTES = 16 << 10

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    fetched_at: str | None = None,
) -> DataFrame:
    """Write one record per page to a new folder and return its manifest, as ``list_archives`` does.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest key is written as a
    response and the rest as revisits that refer to it. An archive rolls over once it reaches ``archive_bytes``.
    Deduplication shuffles digests; payloads go directly from the scan to their archive.

    Null HTML becomes an empty payload, and payloads are never truncated. A missing URL defaults to the record ID, and a
    missing timestamp to the Unix epoch. Invalid URL characters are percent-encoded. Rows with a null key are dropped.
    Distinct pages must have distinct keys; a duplicate row is written again. Other columns are ignored, and empty input
    produces no archives.
    """
    timestamp_sql = (
        f"convert_timezone('UTC', CAST({ident(fetched_at)} AS timestamp_ntz))"
        if fetched_at
        else "NULL"
    )
    rows = pages.selectExpr(
        f"BIGINT({ident(key)}) AS id",
        f"coalesce(nullif(STRING({ident(url)}), ''), '{PAGE_URN}' || {ident(key)}) AS url",
        f"""coalesce(date_format({timestamp_sql}, "yyyy-MM-dd'T'HH:mm:ss'Z'"), '{UNKNOWN_DATE}') AS date""",
        f"coalesce(BINARY({ident(html)}), X'') AS payload",
    ).where("id IS NOT NULL")

    digests = rows.selectExpr(
        "id", "url", "date", "unhex(sha1(payload)) AS digest", "length(payload) AS size"
    )
    digests = stored(digests.where(col("size") >= min_revisit_bytes), "digests")
    originals = digests.groupBy("digest", "size").agg(
        *to_aliased_columns(original="min(struct(id, url, date))", last="max(id)")
    )
    originals = stored(originals.where("original.id < last").drop("last"), "originals")
    revisits = stored(
        digests.join(originals, ["digest", "size"]).where("id != original.id"),
        "revisits",
    )
    _, responses = split_by_ids(rows, revisits)
    uri = Files(pages.sparkSession).arrow_uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(**row)
            for batch in slices(batches, "payload")
            for row in batch.to_pylist()
        )
        fs, root = FileSystem.from_uri(f"{uri}/archives")
        for first_record in records:
            fs.create_dir(root)
            name, count = f"{uuid.uuid4().hex}.warc.gz", 0
            with fs.open_output_stream(
                f"{root}/{name}", compression=None, buffer_size=SLICE_SIZE
            ) as archive:
                for count, record in enumerate(chain([first_record], records), 1):
                    archive.write(zlib.compress(record, COMPRESSION_LEVEL, GZIP))
                    if archive.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"name": [name], "records": [count]})

    all_records = responses.unionByName(revisits, allowMissingColumns=True)
    all_records.mapInArrow(write_partition, "name string, records long").write.parquet(
        f"{folder}/manifest"
    )
    return list_archives(pages.sparkSession, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URI (``archive``) and record count (``records``) of each committed archive in a folder."""
    manifest = spark.read.schema("name string, records long").parquet(
        f"{folder}/manifest"
    )
    uri = concat(lit(f"{Files(spark).arrow_uri(folder)}/archives/"), "name")
    return manifest.select(uri.alias("archive"), "records")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _serialize_record(
    id: int,
    url: str,
    date: str,
    payload: bytes | None,
    digest: bytes | None,
    size: int | None,
    original: dict | None,
) -> bytes:
    if not original:
        digest = hashlib.sha1(payload).digest()
        size = len(payload)
    block = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode()
        + BLANK_LINE
    )
    block += payload or b""
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": f"<{PAGE_URN}{id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_base32(digest)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{PAGE_URN}{original['id']}>",
            "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
            "WARC-Refers-To-Date": original["date"],
        }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return header_text.encode() + BLANK_LINE + block + BLANK_LINE


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}."
                )
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def archive_records(path: str) -> Iterator[dict]:
    """Stream an archive's response and revisit records as ``RECORD_SCHEMA`` rows. Raise on a corrupt record."""
    fs, fs_path = FileSystem.from_uri(path)
    with fs.open_input_stream(
        fs_path, compression=None, buffer_size=SLICE_SIZE
    ) as stream:
        for offset, length, member in _iter_gzip_members(stream):
            headers, block = _split_headers_and_body(member)
            if not member.startswith(b"WARC/") or headers.get("content-length") != str(
                len(block) - len(BLANK_LINE)
            ):
                raise ValueError(
                    f"{path} does not hold exactly one record at offset {offset}."
                )
            if (record_type := headers.get("warc-type")) not in (RESPONSE, REVISIT):
                continue
            http_headers, payload = _split_headers_and_body(block[: -len(BLANK_LINE)])
            expected_digest = headers.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            )
            digest = (
                _base32(hashlib.sha1(payload).digest())
                if record_type == RESPONSE
                else expected_digest
            )
            if (
                re.fullmatch("[A-Z2-7]{32}", expected_digest)
                and digest != expected_digest
            ):
                raise ValueError(
                    f"The payload at offset {offset} of {path} does not match its digest."
                )
            payload_size = (
                str(len(payload))
                if record_type == RESPONSE
                else http_headers.get("content-length", "")
            )
            yield {
                "record_id": headers.get("warc-record-id", "").strip("<>"),
                "record_type": record_type,
                "url": headers.get("warc-target-uri", ""),
                "date": headers.get("warc-date", UNKNOWN_DATE),
                "payload_digest": digest,
                "payload_bytes": (
                    int(payload_size) if payload_size.isdecimal() else None
                ),
                "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
                "archive": path,
                "offset": offset,
                "length": length,
                "payload": payload if record_type == RESPONSE else None,
            }


def archive_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["archive"].to_pylist())


def repartition_archives(archives: DataFrame) -> DataFrame:
    """Repartition archive paths evenly. The rows are small but expensive to process, which Spark cannot estimate."""
    n_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        archives.select("archive")
        .where("archive IS NOT NULL")
        .repartition(n_partitions)
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the response and revisit records (``RECORD_SCHEMA``) from the files listed in the ``archive`` column.

    A revisit has a null ``payload`` but carries the digest and size of the payload it refers to.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(archive_records, archive_paths(batches))):
            rows.append(row)
            if (
                batch_bytes := batch_bytes + row["length"] + len(row["payload"] or b"")
            ) >= SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return repartition_archives(archives).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
