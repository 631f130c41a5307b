import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from geoseason.llm import warc
from geoseason.llm.kernels.warc_records import InvalidRecord, parse_record
from geoseason.llm.kernels.zstd_frames import read_frames
from geoseason.llm.warc import build_page_index, read_archives, write_archives
from tests.llm.corpora import generate_prose

PAGES_DDL = "page_id bigint, url string, html string"

# Synthetic record in the style of a third-party crawler.
WARC_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:example:1>\r\n"
    b"WARC-Date: 2020-01-01T00:00:00Z\r\nNote: folded\r\n\tline\r\nWARC-Block-Digest: sha1:"
    + base64.b32encode(hashlib.sha1(b"hello").digest())
    + b"\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def test_round_trip_stores_large_duplicates_as_revisit_records(
    spark, table, tmp_path, any_size
):
    htmls = [f"<p>{generate_prose(n % 150, 200)}</p>" for n in range(200)] + [
        "é" * 500,
        "x" * 999,
    ] * 2
    htmls += [None, "", "a\r\n\r\nWARC/1.1\r\n\r\n", generate_prose(1, 300_000)]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    rows += [(None, None, "é" * 500), (900, "bad\r\nWARC-Type: x", "y" * 1000)] * 2
    pages = table([(*row, 1) for row in rows], f"{PAGES_DDL}, digest int").repartition(
        2
    )
    output_dir = tmp_path / "with space%20"
    assert write_archives(pages, str(output_dir)) == len(rows)

    expected = Counter()
    records = read_archives(spark, str(output_dir))
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(n or 0 for n, _, other_html in rows if other_html == html)
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        expected[
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        ] += 1
    assert Counter(build_page_index(records).drop("url").collect()) == expected
    assert {bytes(row.payload).decode() for row in records.collect()} == {
        r[2] or "" for r in rows
    }
    assert {file.read_bytes()[:4] for file in output_dir.iterdir()} == {
        b"\x5d\x2a\x4d\x18"
    }


def test_empty_table_writes_no_records_and_non_empty_directory_raises(
    spark, table, tmp_path
):
    assert write_archives(table([], PAGES_DDL), str(tmp_path / "new")) == 0
    assert read_archives(spark, str(tmp_path / "new")).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(table([], PAGES_DDL), str(tmp_path))


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary_and_ignores_other_skippable_frames(pack):
    dictionary = pack(WARC_RECORD)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(WARC_RECORD)
    )
    frame = compressor.compress(WARC_RECORD)
    dict_frame = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary
    archive = dict_frame + frame + struct.pack("<II", 0x184D2A50, 2) + b"ab" + frame
    frames = list(read_frames(io.BytesIO(archive), 1000))
    assert frames == [
        (len(dict_frame), WARC_RECORD, None),
        (len(archive) - len(frame), WARC_RECORD, None),
    ]
    assert all(result.error for result in read_frames(io.BytesIO(frame), 1000))


def test_headers_are_unfolded_and_case_insensitive():
    record = parse_record(WARC_RECORD)
    assert record.payload == b"hello" and record.headers["note"] == "folded line"


@pytest.mark.parametrize(
    "sound, corrupted, complaint",
    [
        (b"WARC/1.0", b"WARC/9.9", "version"),
        (b"WARC-Date", b"Date", "warc-date"),
        (b"Note: ", b"Note ", "no name"),
        (b"Length: 5", b"Length: 4", "content-length of 4"),
        (b"Length: 5", b"Length: 6", "content-length of 6"),
        (b"Length: 5", b"Length: -5", "not a number"),
        (b"hello", b"jello", "digest"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + WARC_RECORD, "content-length"),
    ],
)
def test_invalid_records_raise_descriptive_errors(sound, corrupted, complaint):
    with pytest.raises(InvalidRecord, match=complaint):
        parse_record(WARC_RECORD.replace(sound, corrupted))


@pytest.mark.parametrize(
    "schemes", [warc.ARROW_SCHEMES, {}], ids=["streamed", "fetched by Spark"]
)
def test_corrupt_frames_are_reported_and_valid_records_are_read(
    spark, tmp_path, monkeypatch, schemes
):
    monkeypatch.setattr(warc, "ARROW_SCHEMES", schemes)
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    # Deliberately corrupt frames: bad checksum, non-WARC content, oversized and truncated.
    corrupt_frames = [
        compress(WARC_RECORD)[:-4] + bytes(4),
        compress(b"junk"),
        compress(bytes(10**6)),
        compress(WARC_RECORD)[:50],
    ]
    (tmp_path / "a.warc.zst").write_bytes(
        b"".join(compress(WARC_RECORD) + frame for frame in corrupt_frames)
    )
    (tmp_path / "empty.warc.zst").touch()
    records = read_archives(
        spark, str(tmp_path), strict=False, max_record_bytes=10_000
    ).collect()
    outcomes = [(row.payload, bool(row.error)) for row in records]
    assert outcomes == [(b"hello", False), (None, True)] * 4
    with pytest.raises(PythonException, match="a.warc.zst, byte"):
        read_archives(spark, str(tmp_path)).collect()
