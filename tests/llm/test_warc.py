"""WARC archive tests. All pages are synthetic, and some deliberately mimic record headers."""

import hashlib
import io
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from tallyhouse.llm.seekable import Bundle, BundleWriter
from tallyhouse.llm.warc import BundleConfig, WarcArchive
from tallyhouse.llm.warc_records import Page, format_record, parse_records
from tests.llm.corpus import with_passthrough_columns

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
JUST_LARGE, JUST_SMALL = "é" * 500, "x" * 999

# (page, ID of the page its revisit record refers to). The ID is None for response records.
PAGES = [
    ((1, "http://a.example/1", JUST_LARGE), 7),
    ((7, "http://a.example/7", JUST_LARGE), None),
    ((7, "http://a.example/7", JUST_LARGE), None),
    ((7, "http://a.example/0", JUST_LARGE), 7),
    ((None, None, JUST_LARGE), 7),
    ((2, "http://a.example/2", JUST_SMALL), None),
    ((3, "http://a.example/2", JUST_SMALL), None),
    ((4, None, None), None),
    ((5, "http://a.example/5", ""), None),
    (
        (
            0,
            "http://a.example/?q=<1>",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0" * 50,
        ),
        None,
    ),
    (
        (
            -6,
            "http://a.example/6",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0" * 50,
        ),
        0,
    ),
    ((8, "http://a.example/long", "<p>long</p>" * 300_000), None),
    *(
        (
            (100 + n, f"http://b.example/{n}", f"<p>{n % 40}</p>" * 200),
            140 + n if n < 40 else None,
        )
        for n in range(80)
    ),
]


def make_pages_df(spark, rows):
    return with_passthrough_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string"),
        "payload",
        "original",
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archive")


@pytest.fixture(scope="module")
def archive(spark, folder):
    pages_df = make_pages_df(spark, [page for page, _ in PAGES])
    return WarcArchive.write(
        pages_df,
        str(folder),
        NOON,
        bundling=BundleConfig(frame_bytes=4000, bundle_bytes=12_000),
    )


def test_edge_case_records_have_expected_type_and_digest(archive):
    records_df = archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    payloads = [
        (page_id, (html or "").encode(), target) for (page_id, _, html), target in PAGES
    ]
    assert Counter(map(tuple, records_df.collect())) == Counter(
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "response" if target is None else "revisit",
            target,
        )
        for page_id, payload, target in payloads
    )


def test_pages_round_trip(archive):
    expected = Counter((page_id, url, html or "") for (page_id, url, html), _ in PAGES)
    assert Counter(map(tuple, archive.pages().collect())) == expected


def test_fetches_records_by_id(archive):
    requested_df = archive.records().where("page_id % 3 = 0")
    assert sorted(archive.fetch(requested_df).collect()) == sorted(
        requested_df.collect()
    )


def test_standard_zstd_decoder_reads_bundle_as_plain_warc(archive, folder):
    records = []
    for path in folder.glob("*.warc.zst"):
        reader = zstandard.ZstdDecompressor().stream_reader(
            io.BytesIO(path.read_bytes()), read_across_frames=True
        )
        content = reader.read()
        assert (
            content.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-01T12:00:00Z\r\n" in content
        )
        records += parse_records(content)
    assert len(records) == len(PAGES) == archive.index.count()


def test_record_lookup_does_not_read_other_frames():
    writer = BundleWriter(frame_bytes=100)
    for i in range(30):
        writer.add(f"id{i}", b"%030d" % i)
    content = writer.finish()
    bundle = Bundle(pa.BufferReader(b"ruined" + content[6:]))
    assert (
        bundle.places["id9"] == (2, 30, 30)
        and bundle.read(bundle.places["id9"]) == b"%030d" % 9
    )
    with pytest.raises(zstandard.ZstdError):
        bundle.read(bundle.places["id0"])
    with pytest.raises(ValueError, match="not a seekable bundle"):
        Bundle(pa.BufferReader(content[:-1]))


def test_prevents_url_header_injection_and_detects_corruption():
    _, record = format_record(
        Page(1, "http://a.example/ü\r\nWARC-Type: revisit"), b"body", None, "2024"
    )
    (parsed,) = parse_records(record)
    assert (parsed["record_type"], parsed["url"]) == (
        "response",
        "http://a.example/%C3%BC%0D%0AWARC-Type:%20revisit",
    )
    for corrupted, error_pattern in [
        (record.replace(b"body", b"bodi"), "its digest"),
        (record[:-3], "malformed"),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            list(parse_records(corrupted))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        not WarcArchive.write(make_pages_df(spark, []), str(tmp_path), NOON)
        .records()
        .collect()
    )
