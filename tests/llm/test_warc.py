from __future__ import annotations

import gzip
import hashlib
import re
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablecast.llm.capture_index import build_capture_histories, merge_runs, url_key
from tablecast.llm.warc import parse_record, read_archives, write_archives
from tablecast.sources.literals import literal_table
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string, seen timestamp_ntz"
START_TIME = datetime(2024, 5, 1)
HOT_URL = "https://example.org/hot"
DUPLICATE_HTML = "<p>" + "é" * 60 + "</p>"
# Synthetic, skewed pages: most captures share one URL, and most records share one payload.
PAGE_ROWS = [
    *[
        (n, HOT_URL, DUPLICATE_HTML, START_TIME - timedelta(hours=n % 50))
        for n in range(100, 300)
    ],
    *[
        (n, f"http://example.net/{n % 4}", generate_text(n), START_TIME - timedelta(n))
        for n in range(20, 40)
    ],
    (1, None, None, None),
    (2, "", "", START_TIME),
    (3, "http://example.net/a b\r\nWARC-Type: revisit", "x" * 99, START_TIME),
    (4, "http://example.net/世界", "x" * 99, START_TIME),
    (6, "http://example.net/6", "y" * 100, START_TIME),
    (5, "http://example.net/5", "y" * 100, START_TIME),
    (5, "http://example.net/5", "y" * 100, START_TIME),
    (
        7,
        "http://example.net/7",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        START_TIME,
    ),
    (8, "http://example.net/8", generate_text(8, 100_000), START_TIME),
    (None, "http://example.net/none", DUPLICATE_HTML, START_TIME),
]


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("collection"))
    pages_df = with_conflicting_columns(
        literal_table(spark, PAGE_ROWS, PAGE_SCHEMA), "digest", "payload", "capture"
    )
    write_archives(
        pages_df.repartition(3), path, captured_at="seen", archive_bytes=20_000
    )
    return path


def test_pages_round_trip_with_deduplicated_payloads(spark, collection):
    expected = []
    for page_id, _, html, _ in PAGE_ROWS:
        payload = (html or "").encode()
        canonical_id = min(
            n
            for n, _, other_html, _ in PAGE_ROWS
            if other_html == html and n is not None
        )
        is_stored = len(payload) < 100 or page_id == canonical_id
        record = (
            ("response", None, payload)
            if is_stored
            else ("revisit", canonical_id, None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_rows_equal(read_archives(spark, collection).select(*columns), expected)


def test_archives_are_valid_warc_with_one_gzip_member_per_record(spark, collection):
    record_locations = sorted_rows(
        read_archives(spark, collection).select(
            "archive", "offset", "length", "page_id"
        )
    )
    for archive, offset, length, page_id in record_locations:
        record = gzip.decompress(
            Path(collection, archive).read_bytes()[offset : offset + length]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert parse_record(record)["page_id"] == page_id
    archives = {archive for archive, *_ in record_locations}
    decompressed = b"".join(
        gzip.decompress(Path(collection, name).read_bytes()) for name in archives
    )
    referenced_ids = set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed))
    assert len(archives) > 3 and len(referenced_ids) == 2
    assert referenced_ids <= set(re.findall(rb"WARC-Record-ID: (\S+)", decompressed))


def test_histories_are_globally_sorted_across_range_partitions(spark, collection):
    Path(collection, "archives", "pages-of-a-lost-task.warc.gz").write_bytes(
        b"\x1f\x8b half"
    )
    index_df = build_capture_histories(
        read_archives(spark, collection), captures_per_range=15
    )
    actual = sorted_rows(
        index_df.select("capture_no", "history_no", "url_key", "captured_at", "page_id")
    )
    sort_keys = [
        (key, captured_at, page_id or 0) for _, _, key, captured_at, page_id in actual
    ]
    assert [row[0] for row in actual] == list(range(len(PAGE_ROWS)))
    assert sort_keys == sorted(sort_keys)
    capture_counts = Counter()
    for _, history_no, key, *_ in actual:
        assert history_no == capture_counts[key]
        capture_counts[key] += 1
    assert capture_counts["org,example)/hot"] == 200
    assert sort_keys[-1] == ("org,example)/hot", "2024-05-01T00:00:00Z", 250)


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
def test_loser_tree_merge_is_stable(sorted_runs):
    boxed_runs = [[[value] for value in run] for run in sorted_runs]
    expected = sorted(item for run in boxed_runs for item in run)
    assert list(map(id, merge_runs(boxed_runs))) == list(map(id, expected))


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "https://www.Example.org:443/a/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://user@example.org/a?x=1&y=2": "org,example)/a?x=1&y=2",
        "http://blog.example.org": "org,example,blog)/",
        None: ")/",
    }
    urls_df = literal_table(spark, zip(expected_keys), "url string")
    assert_rows_equal(
        urls_df.withColumn("key", url_key(col("url"))), expected_keys.items()
    )


def test_reading_truncated_archive_raises(spark, tmp_path):
    write_archives(literal_table(spark, PAGE_ROWS[:1], PAGE_SCHEMA), str(tmp_path))
    (archive,) = tmp_path.glob("archives/*")
    archive.write_bytes(archive.read_bytes()[:-20])
    with pytest.raises(Exception, match="ends inside the record"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_collection_has_no_captures_and_is_not_overwritten(spark, tmp_path):
    write_archives(literal_table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert build_capture_histories(read_archives(spark, str(tmp_path))).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(literal_table(spark, PAGE_ROWS, PAGE_SCHEMA), str(tmp_path))
