import io
import re
import struct
import uuid
from datetime import UTC, datetime
from hashlib import sha256

import pytest
import zstandard
from pyspark.errors import PythonException

from chequered.errors import InputError
from chequered.llm import queries, sql
from chequered.llm.seekable import BundleReader, BundleWriter
from chequered.llm.warc import Archive, BundleConfig, write_archive
from chequered.sources.tables import create_small_df, table_path
from tests.compare import assert_same_rows
from tests.llm.corpus import random_text, run_corpus_sql, with_passthrough_columns

SMALL_BUNDLING = BundleConfig(frame_bytes=3000, bundle_records=25)
CRAWL_TIME = datetime(2025, 5, 1, 12, tzinfo=UTC)

# Synthetic test data, including the header and record injection attempts.
DUPLICATE_PAYLOAD = "<p>" + "é" * 60 + "</p>"
FORGED_RECORD_PAYLOAD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\r\n\r\n\x00"
)
EDGE_CASE_PAGES = [
    (7, "https://a.example/7", DUPLICATE_PAYLOAD),
    (3, "https://a.example/3", DUPLICATE_PAYLOAD),
    (None, "https://a.example/none", DUPLICATE_PAYLOAD),
    (10, None, None),
    (11, "", ""),
    (12, "https://a.example/ü b\r\nWARC-Type: revisit", FORGED_RECORD_PAYLOAD),
    (13, "https://a.example/13", "x" * 99),
    (14, "https://a.example/14", "x" * 99),
    (15, "https://a.example/15", "é" * 50),
    (-16, "https://a.example/16?q=%20", "é" * 50),
    (17, "https://a.example/17", random_text(1, 500_000)),
]
REGULAR_PAGES = [
    (page_id, f"https://b.example/{page_id}", random_text(page_id, 100))
    for page_id in range(80)
]


def pages(spark, rows):
    return create_small_df(
        spark, rows, {"page_id": "long", "url": "string", "html": "string"}
    )


@pytest.fixture
def archive(spark, tmp_path):
    return write_archive(
        pages(spark, REGULAR_PAGES).coalesce(1),
        str(tmp_path),
        100,
        SMALL_BUNDLING,
        CRAWL_TIME,
    )


@pytest.mark.parametrize(
    "bundling", [BundleConfig(), BundleConfig(frame_bytes=1, bundle_bytes=600)]
)
def test_edge_case_pages_round_trip(spark, tmp_path, bundling):
    df = with_passthrough_columns(
        pages(spark, EDGE_CASE_PAGES), "payload", "digest", "original", "record_id"
    )
    archive = write_archive(df, f"{tmp_path}/a b", bundling=bundling)
    stored = {row.page_id: row for row in archive.read().collect()}
    page_ids = {row.record_id: page_id for page_id, row in stored.items()}
    revisits = {
        n: page_ids[r.refers_to_record]
        for n, r in stored.items()
        if r.record_type == "revisit"
    }
    assert revisits == {7: 3, None: 3, 15: -16}
    assert all(stored[page_id].payload is None for page_id in revisits)
    assert all(uuid.UUID(record_id).version == 3 for record_id in page_ids)
    assert [stored[n].url for n in (10, 11, -16)] == [
        None,
        None,
        "https://a.example/16?q=%20",
    ]
    assert stored[12].url == "https://a.example/%C3%BC%20b%0D%0AWARC-Type:%20revisit"

    fetched = archive.fetch(archive.index()).collect()
    assert len(fetched) == len(EDGE_CASE_PAGES)
    assert {r.page_id: r.payload for r in fetched} == {
        n: (html or "").encode() for n, _, html in EDGE_CASE_PAGES
    }
    assert all(row.payload_digest == sha256(row.payload).hexdigest() for row in fetched)


def test_duplicate_rows_and_ids_resolve_to_one_original(spark, tmp_path):
    rows = [(1, "https://a.example/a", DUPLICATE_PAYLOAD)] * 2 + [
        (1, "https://a.example/b", DUPLICATE_PAYLOAD)
    ] * 2
    archive = write_archive(pages(spark, rows), str(tmp_path))
    fetched = archive.fetch(archive.index()).collect()
    assert (
        sorted(row.record_type for row in fetched) == ["response"] * 2 + ["revisit"] * 2
    )
    assert len({row.refers_to_record or row.record_id for row in fetched}) == 1


def test_standard_zstd_decoder_reads_bundle_as_plain_warc(archive, tmp_path):
    bundles = list(tmp_path.glob("bundles/*"))
    payloads = []
    assert [path.suffixes for path in bundles] == [[".warc", ".zst"]] * 4
    for path in bundles:
        reader = zstandard.ZstdDecompressor().stream_reader(
            path.read_bytes(), read_across_frames=1
        )
        stream = io.BufferedReader(reader)
        while version := stream.readline():
            headers = b"".join(iter(stream.readline, b"\r\n"))
            assert (
                version == b"WARC/1.1\r\n"
                and b"WARC-Date: 2025-05-01T12:00:00Z\r\n" in headers
            )
            block = stream.read(int(re.search(rb"Content-Length: (\d+)", headers)[1]))
            assert stream.read(4) == b"\r\n\r\n"
            payloads.append(block.partition(b"\r\n\r\n")[2].decode())
    assert sorted(payloads) == sorted(html for *_, html in REGULAR_PAGES)


def test_seek_table_and_index_locate_each_record(archive, tmp_path):
    entries = archive.index().collect()
    assert (
        max(row.frame for row in entries) > 2 and max(row.offset for row in entries) > 0
    )
    for row in entries:
        data = (tmp_path / "bundles" / row.bundle).read_bytes()
        num_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        assert (flags, magic) == (0, 0x8F92EAB1)
        header, *sizes = struct.iter_unpack("<II", data[-17 - 8 * num_frames : -9])
        assert header == (0x184D2A5E, 8 * num_frames + 9)
        start, (size, raw_size) = (
            sum(size for size, _ in sizes[: row.frame]),
            sizes[row.frame],
        )
        frame = zstandard.decompress(data[start : start + size])
        assert len(frame) == raw_size
        assert (
            f"<{row.record_id}>".encode() in frame[row.offset : row.offset + row.length]
        )


def test_fetch_reads_only_target_frame_and_corruption_is_detected(
    spark, archive, tmp_path
):
    entry = archive.index().filter("frame = 2").first()
    path = tmp_path / "bundles" / entry.bundle
    data = bytearray(path.read_bytes())
    data[200] ^= 0xFF
    path.write_bytes(data)
    ids_df = create_small_df(
        spark, [(entry.record_id,), ("other",), (None,)], {"record_id": "string"}
    )
    (row,) = archive.fetch(ids_df).collect()
    assert row.payload.decode() == REGULAR_PAGES[entry.page_id][2]
    with pytest.raises(PythonException, match="ZstdError"):
        archive.read().collect()
    for truncated in (data[:-1], data[1:], data[-4:]):
        path.write_bytes(truncated)
        with pytest.raises(ValueError, match="seek table"):
            BundleReader(str(path))


def test_retried_task_commits_one_bundle_and_unfinished_task_commits_none(tmp_path):
    BundleWriter(str(tmp_path), 10, 3).add(b"never finished")
    for _ in range(2):
        writer = BundleWriter(str(tmp_path), 10, 3)
        writer.add(b"a record")
        name = writer.finish(".zst")
    assert [path.name for path in tmp_path.glob("*.zst")] == [name]


def test_heavily_duplicated_payload_is_stored_once_without_broadcast(
    spark, tmp_path, with_conf
):
    rows = REGULAR_PAGES + [
        (page_id, None, DUPLICATE_PAYLOAD) for page_id in range(100, 3000)
    ]
    with with_conf({"spark.sql.autoBroadcastJoinThreshold": -1}):
        archive = write_archive(pages(spark, rows), str(tmp_path))
    counts = dict(archive.read().groupBy("record_type").count().collect())
    assert counts == {"response": 81, "revisit": 2899}


def test_empty_missing_and_existing_archives(spark, tmp_path):
    assert write_archive(pages(spark, []), str(tmp_path)).read().count() == 0
    with pytest.raises(InputError, match="already"):
        write_archive(pages(spark, REGULAR_PAGES), str(tmp_path))
    with pytest.raises(InputError, match="missing"):
        Archive(spark, f"{tmp_path}/none").read()


def test_report_matches_sql(spark, sample_dir, tmp_path):
    sample_df = spark.read.parquet(table_path(sample_dir, "pages"))
    edge_case_df = pages(
        spark, [(page_id - 100, *rest) for page_id, *rest in EDGE_CASE_PAGES if page_id]
    )
    sample_df.union(edge_case_df).write.parquet(table_path(str(tmp_path), "pages"))
    result = queries.warc_round_trip(spark, str(tmp_path))
    assert_same_rows(result, run_corpus_sql(sql.ARCHIVED_PAGES, str(tmp_path)))
