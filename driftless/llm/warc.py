"""Read and write WARC archives using a table of payload chunks.

Each payload is split into rows of (``record_id``, ``chunk_no``, ``data``), so neither a shuffle nor
a Python worker has to hold a whole record. Executors open archives with ``pyarrow.fs``, so the
folder must be accessible from all of them (``file:``, ``hdfs:``, ``s3:``, ``gs:``, etc.).
"""

from __future__ import annotations

import gzip
import io
import string
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.filesystem import qualify_path, resolve_hadoop_path
from driftless.functions.names import column
from driftless.llm import warc_format
from driftless.llm.tasks import SLICE_BYTES, map_rows, utf8_bytes
from driftless.operators.lookup import skew_aware_join
from driftless.workspace import Workspace

CHUNK_BYTES = 1 << 16

# Header field that stores the id of a record's source row.
PAGE_ID_FIELD = "Page-ID"

HeaderBuilder = Callable[[str, dict], bytes]

CHUNK_SCHEMA = (
    "archive string, record_id string, chunk_no bigint, data binary, bytes_so_far bigint,"
    " digest_so_far string, is_last boolean, fields map<string, string>"
)


def archive_pages(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    **options,
) -> DataFrame:
    """Write each page as a WARC record with ``write_archives``, deduplicating payloads.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id (nulls last) becomes the response and the rest become revisits of it. Duplicates are detected
    by digest before any payload is shuffled, and the join handles skew from very common payloads.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. A row that duplicates
    another's id, URL and HTML is always a revisit. Other columns are ignored.
    """
    workspace = Workspace(pages.sparkSession)
    pages = pages.select(
        column(id_col).alias("page_id"),
        F.coalesce(column(url_col), F.lit("about:blank")).alias("url"),
        utf8_bytes(column(html_col)).alias("payload"),
    ).withColumn("record_id", _record_id("page_id", "url", F.xxhash64("payload")))
    metadata_df = pages.select(
        "record_id",
        "page_id",
        "url",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        _base32(F.sha1("payload")).alias("payload_digest"),
        # SHA-1 collisions exist in the wild, so require a second hash to match as well.
        F.xxhash64("payload").alias("payload_hash"),
    )
    metadata_df = workspace.store(metadata_df, "records")

    dedup_keys = ["payload_digest", "payload_hash"]
    first_record = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id", "url"))
    originals = (
        metadata_df.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy(dedup_keys)
        .agg(
            first_record.record_id.alias("original"),
            first_record.url.alias("original_url"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
    )
    records = skew_aware_join(
        metadata_df,
        workspace.store_counted(originals, "originals"),
        dedup_keys,
        "left",
        "n",
    )
    records = records.withColumns(
        {
            "refers_to": F.nullif("original", "record_id"),
            "refers_to_url": F.col("original_url"),
        }
    )
    return write_archives(
        records, _split_payloads(pages, chunk_bytes), folder, **options
    )


def write_archives(
    records: DataFrame,
    chunks: DataFrame,
    folder: str,
    *,
    content_type: str = "text/html; charset=utf-8",
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Stream records into ``.warc.gz`` files in a new folder; return (archive, records, bytes).

    ``records`` has ``record_id, page_id, url, payload_bytes, payload_digest``, and for revisits
    ``refers_to`` (a record id) and ``refers_to_url``. Response payloads are read from ``chunks``,
    and the job fails on a size or digest mismatch. Duplicate chunks are written once; each
    duplicate record is written as a revisit with its own id.

    Files are renamed to their final path only when complete, and task retries are idempotent. A
    ``_SUCCESS`` marker is written last, and is the only output if there are no records.
    """
    spark = records.sparkSession
    folder = qualify_path(spark, folder)
    file_system, path = resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(f"{folder} exists already")
    file_system.mkdirs(path)

    header = F.struct(
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "refers_to_url",
    )
    headers_df = records.select(
        "record_id", F.lit(-1).alias("chunk_no"), header.alias("head")
    )
    rows = headers_df.unionByName(
        chunks.select("record_id", "chunk_no", "data"), allowMissingColumns=True
    )
    rows = rows.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive,
        folder,
        partial(_build_headers, date, content_type),
        compression_level,
    )
    archives_df = map_rows(
        rows, write_partition, "archive string, records bigint, bytes bigint"
    )
    manifest = Workspace(spark).store(archives_df, "archives")
    file_system.createNewFile(resolve_hadoop_path(spark, f"{folder}/_SUCCESS")[1])
    return manifest


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a folder or glob as ``CHUNK_SCHEMA`` rows.

    Each row has the payload's cumulative size and base32 SHA-1, so the last chunk of a record
    (``is_last``) describes the whole payload; it also has the record's header ``fields``.
    A corrupt or truncated archive fails the job rather than silently dropping records.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    read_partition = partial(_read_chunks, chunk_bytes)
    return map_rows(
        files.select("path"),
        read_partition,
        CHUNK_SCHEMA,
        1 + 8 * SLICE_BYTES // chunk_bytes,
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record of a chunk table, in the schema that ``write_archives`` expects.

    Also adds ``record_type`` and ``refers_to_page_id``. Size and digest are computed from the
    payload, not copied from headers. A revisit takes them from its response, or gets nulls if the
    response is not in ``chunks``.
    """
    workspace = Workspace(chunks.sparkSession)
    fields = F.col("fields")
    records = chunks.filter("is_last").select(
        "record_id",
        fields["warc-type"].alias("record_type"),
        F.try_url_decode(fields[PAGE_ID_FIELD.lower()]).alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-refers-to"].alias("refers_to"),
        fields["warc-refers-to-target-uri"].alias("refers_to_url"),
        F.struct("bytes_so_far", "digest_so_far").alias("own"),
    )
    records = workspace.store(records, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit)
    originals = (
        non_revisits.select(
            F.col("record_id").alias("refers_to"),
            F.struct("own", "page_id").alias("found"),
        )
        .join(revisits.groupBy("refers_to").count(), "refers_to")
        .dropDuplicates(["refers_to"])
    )
    resolved_revisits = skew_aware_join(
        revisits,
        workspace.store_counted(originals, "originals"),
        ["refers_to"],
        "left",
        "count",
    )
    payload_stats = F.when(is_revisit, F.col("found.own")).otherwise(F.col("own"))
    return resolved_revisits.unionByName(non_revisits, allowMissingColumns=True).select(
        *records.drop("own").columns,
        F.col("found.page_id").alias("refers_to_page_id"),
        payload_stats["bytes_so_far"].alias("payload_bytes"),
        payload_stats["digest_so_far"].alias("payload_digest"),
    )


def _record_id(*key_cols: Column | str) -> Column:
    """Build a name-based UUID, so that ids are deterministic across tasks and retries."""
    hex_digest = F.md5(F.to_json(F.struct(*key_cols)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(hex_digest: Column) -> Column:
    """Convert a 160-bit hex digest to RFC 4648 base32, 40 bits at a time."""
    groups = F.regexp_extract_all(hex_digest, F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda g: F.lpad(F.conv(g, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _split_payloads(pages: DataFrame, chunk_bytes: int) -> DataFrame:
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("payload"), F.lit(1)), F.lit(chunk_bytes)
    )
    chunks = F.transform(
        starts, lambda start: F.substring("payload", start, chunk_bytes)
    )
    return pages.select("record_id", F.posexplode(chunks).alias("chunk_no", "data"))


def _build_headers(date: str, content_type: str, record_id: str, record: dict) -> bytes:
    """Build the WARC and HTTP headers for a response, or for a revisit, which has no body."""
    size = record["payload_bytes"]
    is_revisit = record["refers_to"] is not None
    http_headers = warc_format.format_header_block(
        "HTTP/1.1 200 OK", {"Content-Type": content_type, "Content-Length": size}
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(record["url"], string.punctuation),
        "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
        PAGE_ID_FIELD: _escape_header_value(record["page_id"], ""),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + (0 if is_revisit else size),
    }
    if is_revisit:
        fields["WARC-Profile"] = warc_format.REVISIT_PROFILE
        fields["WARC-Refers-To"] = record["refers_to"]
        fields["WARC-Refers-To-Target-URI"] = _escape_header_value(
            record["refers_to_url"], string.punctuation
        )
    return (
        warc_format.format_header_block(warc_format.VERSION_LINE, fields) + http_headers
    )


def _escape_header_value(value: object, safe: str) -> str | None:
    """Percent-encode a value to prevent header injection."""
    return None if value is None else quote(str(value), safe)


def _write_archive(
    folder: str, head: HeaderBuilder, compression_level: int, rows: Iterator[dict]
) -> Iterator[dict]:
    if (first_row := next(rows, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    file_system, root = _open_file_system(folder)
    temp_path = f"{root}/.{uuid4().hex}.draft"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as file:
        for record_id, record_rows in groupby(
            chain([first_row], rows), itemgetter("record_id")
        ):
            record_count += _write_copies(
                file, head, compression_level, record_id, record_rows
            )
        size = file.tell()
    file_system.move(temp_path, f"{root}/{file_name}")
    yield {"archive": f"{folder}/{file_name}", "records": record_count, "bytes": size}


def _write_copies(
    file: BinaryIO,
    head: HeaderBuilder,
    compression_level: int,
    record_id: str,
    rows: Iterator[dict],
) -> int:
    """Write one record and a revisit per duplicate, and return the number of records written."""
    rows_by_chunk = groupby(rows, itemgetter("chunk_no"))
    _, header_rows = next(rows_by_chunk)
    if (record := next(header_rows)["head"]) is None:
        return 0
    duplicate_count = sum(1 for _ in header_rows)
    is_response = record["refers_to"] is None
    payload = (
        next(chunk_rows)["data"] for _, chunk_rows in rows_by_chunk if is_response
    )
    size_and_digest = warc_format.write_record(
        file, head(record_id, record), payload, compression_level
    )
    if is_response:
        if size_and_digest != (record["payload_bytes"], record["payload_digest"]):
            raise ValueError(
                f"The chunks of {record_id} do not have its size and digest"
            )
        record |= {"refers_to": record_id, "refers_to_url": record["url"]}
    for i in range(duplicate_count):
        revisit_id = f"<{uuid5(NAMESPACE_URL, f'{record_id}#{i}').urn}>"
        warc_format.write_record(file, head(revisit_id, record), (), compression_level)
    return 1 + duplicate_count


def _read_chunks(chunk_bytes: int, files: Iterator[dict]) -> Iterator[dict]:
    for archive in map(itemgetter("path"), files):
        file_system, path = _open_file_system(archive)
        with file_system.open_input_stream(path, compression=None) as raw:
            file = (
                gzip.GzipFile(fileobj=raw)
                if archive.endswith(".gz")
                else io.BufferedReader(raw)
            )
            for fields, chunk in warc_format.read_records(file, chunk_bytes):
                yield chunk._asdict() | {
                    "archive": archive,
                    "record_id": fields.get("warc-record-id"),
                    "fields": fields if chunk.is_last else None,
                }


def _open_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path for Arrow, percent-encoding it and mapping ``s3a`` to ``s3``."""
    scheme, rest = path.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
