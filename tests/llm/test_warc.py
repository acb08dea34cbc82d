"""Test lossless WARC round trips, the file format and bounded memory use on synthetic pages."""

import gzip
import io
import tracemalloc
import zlib
from base64 import b32encode
from collections import defaultdict
from hashlib import sha1
from random import Random

import pytest
from pyspark.errors import PythonException

from driftless.llm import warc_format
from driftless.llm.warc import (
    archive_pages,
    describe_records,
    read_archives,
    write_archives,
)
from tests.llm.support import with_clashing_columns
from tests.support import bag, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
LARGE_PAYLOAD = Random(0).randbytes(150_000).hex() + "🙂"
NESTED_WARC_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
ROWS = [
    (5, "http://example.org/a", LARGE_PAYLOAD),
    (3, "http://example.org/ü b\r\nWARC-Type: forged", LARGE_PAYLOAD),
    (None, None, LARGE_PAYLOAD),
    (6, None, NESTED_WARC_PAYLOAD),
    (6, None, NESTED_WARC_PAYLOAD),
    (7, "", None),
    (8, "http://example.org/a", ""),
]


def digest(data):
    return b32encode(sha1(data).digest()).decode()


def expected(*refers_to_ids):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in ROWS]
    pairs = zip(payloads, refers_to_ids, strict=True)
    return bag(
        (page_id, len(data), digest(data), original_id)
        for (page_id, data), original_id in pairs
    )


def read_record_metadata(spark, archive_dir):
    records_df = describe_records(read_archives(spark, archive_dir))
    return bag(
        records_df.selectExpr(
            "INT(page_id)", "payload_bytes", "payload_digest", "INT(refers_to_page_id)"
        )
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("crawl") / "50% of it"
    manifest_df = archive_pages(
        with_clashing_columns(table(PAGES_SCHEMA, *ROWS)),
        str(archive_dir),
        chunk_bytes=999,
    )
    assert sum(row.records for row in manifest_df.collect()) == len(ROWS)
    return archive_dir


def test_identical_payloads_are_deduplicated(spark, archives):
    assert read_record_metadata(spark, str(archives)) == expected(
        3, None, 3, None, 6, None, 7
    )


def test_payloads_below_min_revisit_bytes_are_stored_as_responses(spark, tmp_path):
    archive_pages(table(PAGES_SCHEMA, *ROWS), f"{tmp_path}/out", min_revisit_bytes=1)
    assert read_record_metadata(spark, f"{tmp_path}/out") == expected(
        3, None, 3, None, 6, None, None
    )


def test_chunks_reassemble_into_payloads_with_running_digests(spark, archives):
    payloads = defaultdict(bytes)
    for row in read_archives(spark, str(archives), 7000).orderBy("chunk_no").collect():
        prefix = payloads[row.record_id] = payloads[row.record_id] + row.data
        assert len(row.data) <= 7000
        assert (row.bytes_so_far, row.digest_so_far) == (len(prefix), digest(prefix))
    assert sorted(payloads.values()) == sorted(
        [LARGE_PAYLOAD.encode(), NESTED_WARC_PAYLOAD.encode(), *[b""] * 5]
    )


def test_each_record_is_a_well_formed_gzip_member(archives):
    data = b"".join(file.read_bytes() for file in archives.glob("*.warc.gz"))
    record_types = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        header, block = decompressor.decompress(data).split(b"\r\n\r\n", 1)
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        data = decompressor.unused_data
        assert (version, block[int(fields["Content-Length"]) :]) == (
            "WARC/1.1",
            b"\r\n\r\n",
        )
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
        record_types.append(fields["WARC-Type"])
    assert sorted(record_types) == ["response"] * 3 + ["revisit"] * 4


def test_write_archives_round_trips_and_rejects_overwrite_or_missing_chunks(
    spark, archives, tmp_path
):
    chunks_df = read_archives(spark, str(archives))
    records_df = describe_records(chunks_df)
    write_archives(records_df, chunks_df, f"{tmp_path}/copy")
    assert read_record_metadata(spark, f"{tmp_path}/copy") == expected(
        3, None, 3, None, 6, None, 7
    )
    with pytest.raises(FileExistsError):
        write_archives(records_df, chunks_df, f"{tmp_path}/copy")
    with pytest.raises(PythonException, match="size and digest"):
        write_archives(
            records_df, chunks_df.filter("chunk_no <> 1"), f"{tmp_path}/broken"
        )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert archive_pages(table(PAGES_SCHEMA), f"{tmp_path}/out").collect() == []
    assert not read_record_metadata(spark, f"{tmp_path}/out")


def test_large_record_is_streamed_with_bounded_memory():
    buffer = io.BytesIO()
    chunk_data = b"x" * (1 << 16)
    num_chunks = 512
    header = warc_format.format_header_block(
        "WARC/1.0", {"Content-Length": num_chunks * len(chunk_data)}
    )
    tracemalloc.start()
    size_and_digest = warc_format.write_record(
        buffer, header, [chunk_data] * num_chunks, 1
    )
    buffer.seek(0)
    chunks = warc_format.read_records(gzip.GzipFile(fileobj=buffer), len(chunk_data))
    [last_chunk] = (chunk for _, chunk in chunks if chunk.is_last)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (last_chunk.bytes_so_far, last_chunk.digest_so_far) == size_and_digest
    assert peak_bytes < num_chunks * len(chunk_data) / 10


@pytest.mark.parametrize(
    "damaged",
    [b"WARC/1.0\r\nContent-Length: 9\r\n\r\ncut", b"<html>", b"WARC/1.0\r\n\r\n"],
)
def test_corrupt_archive_raises(damaged):
    with pytest.raises((EOFError, ValueError)):
        list(warc_format.read_records(io.BytesIO(damaged), 100))
