"""Read and write Zstandard-compressed WARC web archives (`.warc.zst`)."""

import io
import itertools
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoseason.llm.kernels.batches import CHUNK_BYTES, pieces
from geoseason.llm.kernels.warc_records import (
    InvalidRecord,
    format_record,
    parse_record,
)
from geoseason.llm.kernels.zstd_frames import read_frames, write_frames
from geoseason.llm.text import text_or_empty
from geoseason.operators.joins import materialised_lookup_join
from geoseason.sources.files import SharedPath

RECORD_DDL = (
    "archive string, offset bigint, error string, headers map<string,string>, "
    "http_headers map<string,string>, payload binary, payload_digest string"
)
# The standard WARC profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Hadoop-to-Arrow URI scheme mapping for the file systems that tasks can open through Arrow.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Read the `.warc.zst` files at a path or glob into one `RECORD_DDL` row per record.

    Archives are read in parallel, and each is streamed one record at a time. On file systems that
    Arrow does not support, Spark loads each archive fully into memory instead.

    Frame checksums, versions, mandatory headers, lengths and digests are validated. A corrupt or
    oversized record fails the job if `strict`; otherwise it produces a row with only `archive`,
    `offset` and `error`, and reading continues. Empty files and folders produce no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    can_stream = urlsplit(SharedPath(spark, path).uri()).scheme in ARROW_SCHEMES
    content = F.lit(None).cast("binary") if can_stream else F.col("content")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_DDL))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, data in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                with _open_archive(archive, data) as stream:
                    for rows in _iter_record_batches(
                        archive, stream, strict, max_record_bytes
                    ):
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path", content.alias("content")).mapInArrow(
        parse_partition, RECORD_DDL
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    stored as a response and its duplicates as revisit records. Each task writes one archive to a
    hidden temporary file and renames it on completion, so task retries are idempotent.

    A null html becomes an empty payload, and a null url becomes `about:blank`. Null ids sort
    lowest. Rows that tie for the largest id are all responses. Empty input writes no files.
    """
    target = SharedPath(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} already holds files.")
    target.make_folder()
    target_uri = target.uri()
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (batch[span] for batch in batches for span in pieces(batch["payload"]))
        records = (
            _format_page_record(date, **row)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        if first_record := next(records, None):
            fs, output_dir = _resolve_file_system(target_uri)
            temp_path = f"{output_dir}/.{uuid.uuid4().hex}.draft"
            with fs.open_output_stream(
                temp_path, None, buffer_size=CHUNK_BYTES
            ) as stream:
                count = write_frames(stream, itertools.chain([first_record], records))
            fs.move(
                temp_path,
                f"{output_dir}/part-{TaskContext.get().partitionId():05}.warc.zst",
            )
            yield pa.record_batch({"records": [count]})

    record_counts = _mark_duplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records bigint"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def build_page_index(records: DataFrame) -> DataFrame:
    """Return the page metadata and original payload size of each record from `write_archives`."""
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    content_length = F.col("http_headers")["content-length"].try_cast("long")
    stored_bytes = F.octet_length("payload")
    return records.select(
        headers["page-id"].try_cast("long").alias("page_id"),
        F.coalesce(F.when(is_revisit, content_length), stored_bytes).alias(
            "payload_bytes"
        ),
        "payload_digest",
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].try_cast("long").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
    )


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with `payload`, `digest` and, for duplicates, the `original` page id."""
    payload = text_or_empty("html").cast("binary").alias("payload")
    hashed = pages.select("page_id", "url", payload).withColumn(
        "digest", F.sha1("payload")
    )
    large_pages = hashed.where(F.octet_length("payload") >= min_revisit_bytes)
    agg_exprs = F.max("page_id").alias("original"), F.count("*").alias("n")
    digest_groups = large_pages.groupBy("digest").agg(*agg_exprs)
    return materialised_lookup_join(
        hashed, digest_groups.where("n > 1").drop("n"), ["digest"], "left"
    )


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page}:{digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original in (None, page_id):
        return format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "Refers-To-Page-ID": original,
    }
    return format_record(headers | revisit_headers, http_headers)


def _iter_record_batches(
    archive: str, stream: BinaryIO, strict: bool, max_bytes: int
) -> Iterator[list[dict]]:
    """Yield the rows of one archive in batches of about `CHUNK_BYTES`."""
    rows, batch_bytes = [], 0
    for offset, content, error in read_frames(stream, max_bytes):
        try:
            fields = {"error": error} if error else parse_record(content)._asdict()
        except InvalidRecord as exc:
            fields = {"error": str(exc)}
        if strict and "error" in fields:
            raise InvalidRecord(f"{archive}, byte {offset}: {fields['error']}")
        rows.append({"archive": archive, "offset": offset, **fields})
        batch_bytes += len(content or fields["error"])
        if batch_bytes >= CHUNK_BYTES:
            yield rows
            rows, batch_bytes = [], 0
    yield rows


def _open_archive(archive: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    fs, path = _resolve_file_system(archive)
    return io.BufferedReader(fs.open_input_file(path), CHUNK_BYTES)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, which is not percent-encoded."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
