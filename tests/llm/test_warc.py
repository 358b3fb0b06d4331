"""Tests for WARC round trips and for the sort order of the merged capture index. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import batched, chain
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow.fs import FileSystem

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    collect_by_key,
    make_edge_case_texts,
    table,
    with_clashing_columns,
)
from wearline.llm.captures import (
    build_sorted_runs,
    loser_tree_merge,
    merge_blocks,
    merge_runs,
    url_key,
)
from wearline.llm.warc import (
    archive_records,
    list_archives,
    read_archives,
    write_archives,
)

SCHEMA = "page_id long, url string, html string"
START = datetime(2030, 1, 1, tzinfo=timezone.utc)


def compute_payload_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages():
    """Skewed pages: one URL has over a third of the captures, and a third of the pages share one payload."""
    rng = random.Random(1)
    urls = [
        *["https://www.example.com/"] * 20,
        "http://EXAMPLE.com",
        *(f"https://example.org/{n}" for n in range(30)),
    ]
    fake_warc_header = (
        "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\n"
    )
    articles = (f"<p>{rng.randrange(120)}</p>" for _ in range(200))
    bodies = [
        *make_edge_case_texts(),
        fake_warc_header,
        *["<p>Not found</p>"] * 100,
        *articles,
    ]
    keyed_bodies = zip(rng.sample(range(-50, 1000), len(bodies)), bodies)
    return [
        (page_id, rng.choice(urls), html, START + timedelta(hours=rng.randrange(60)))
        for page_id, html in keyed_bodies
    ]


@pytest.fixture(scope="module")
def crawl(strained, pages, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crawl") / "with space")
    pages_df = with_clashing_columns(
        table(strained, pages, f"{SCHEMA}, fetched timestamp")
    )
    write_archives(pages_df, folder, archive_bytes=20_000, fetched_at="fetched")
    return folder


def test_pages_round_trip_with_deduplicated_payloads(spark, pages, crawl):
    records = collect_by_key(read_archives(list_archives(spark, crawl)), "record_id")
    assert (
        len(records) == len(pages)
        and len({row.archive for row in records.values()}) > 4
    )
    for page_id, url, html, fetched_at in pages:
        row, payload = records[f"urn:page:{page_id}"], (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html, _ in pages
            if (other_html or "") == (html or "")
        )
        assert (row.url, row.date) == (url, f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}")
        assert (row.payload_digest, row.payload_bytes) == (
            compute_payload_digest(html),
            len(payload),
        )
        expected = (
            ("response", None, payload)
            if page_id == original_id
            else ("revisit", f"urn:page:{original_id}", None)
        )
        assert (row.record_type, row.refers_to, row.payload) == expected


def test_record_can_be_read_by_offset(spark, crawl):
    for row in read_archives(list_archives(spark, crawl)).collect():
        content = Path(FileSystem.from_uri(row.archive)[1]).read_bytes()
        record = gzip.decompress(content[row.offset : row.offset + row.length])
        header_prefix = f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\nWARC-Record-ID: <{row.record_id}>"
        assert record.startswith(header_prefix.encode())
        assert record.endswith(b"\r\n\r\n" + (row.payload or b"") + b"\r\n\r\n")


@pytest.mark.parametrize(
    ("range_rows", "held_rows"),
    [(15, 50_000), (10_000, 50_000), (10_000, 40), (150, 1)],
)
def test_merged_index_is_sorted_and_tracks_capture_history(
    strained, pages, crawl, range_rows, held_rows
):
    sorted_captures = sorted(
        (url_key(url), fetched_at, f"urn:page:{page_id}", compute_payload_digest(html))
        for page_id, url, html, fetched_at in pages
    )
    capture_counts = Counter()
    last_digests = {}
    expected = []
    for position, (surt_key, _, record_id, digest) in enumerate(sorted_captures, 1):
        capture_counts[surt_key] += 1
        expected.append(
            (
                position,
                surt_key,
                record_id,
                capture_counts[surt_key],
                last_digests.get(surt_key) != digest,
            )
        )
        last_digests[surt_key] = digest
    index_df = merge_runs(
        build_sorted_runs(list_archives(strained, crawl), run_rows=25),
        range_rows,
        held_rows,
    )
    assert (
        collect_sorted_rows(
            index_df, "position", "url_key", "record_id", "capture_number", "changed"
        )
        == expected
    )


def test_handles_small_payloads_malformed_urls_and_duplicate_rows(spark, tmp_path):
    small_pages = [(1, None, "ab"), (2, "http://a/b c\r\nX: é", "ab")]
    rows = [
        *small_pages,
        (3, "", "abc"),
        (3, "", "abc"),
        (4, "u", "abc"),
        (None, "u", "z"),
    ]
    archives_df = write_archives(
        table(spark, rows, SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    assert collect_sorted_rows(
        merge_runs(build_sorted_runs(archives_df)), "record_id", "record_type", "url"
    ) == [
        ("urn:page:1", "response", "urn:page:1"),
        ("urn:page:2", "response", "http://a/b%20c%0D%0AX:%20%C3%A9"),
        *[("urn:page:3", "response", "urn:page:3")] * 2,
        ("urn:page:4", "revisit", "u"),
    ]


def test_orphaned_files_are_ignored_and_corruption_is_detected(spark, tmp_path):
    archives_df = write_archives(
        table(spark, [(1, "u", "some payload")], SCHEMA), str(tmp_path)
    )
    content = Path(FileSystem.from_uri(archives_df.first().archive)[1]).read_bytes()
    # Both files are intentionally corrupt.
    truncated_path = tmp_path / "archives" / "cut-off.warc.gz"
    tampered_path = tmp_path / "archives" / "altered.warc.gz"
    truncated_path.write_bytes(content[:-10])
    tampered_path.write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"some", b"same"))
    )
    assert read_archives(list_archives(spark, str(tmp_path))).count() == 1
    for path, message in (
        (truncated_path, "ends inside"),
        (tampered_path, "does not match"),
    ):
        with pytest.raises(ValueError, match=message):
            list(archive_records(str(path)))


def test_empty_input_produces_no_archives_and_empty_index(spark, tmp_path):
    archives_df = write_archives(table(spark, [], SCHEMA), str(tmp_path))
    assert (
        archives_df.collect()
        == merge_runs(build_sorted_runs(archives_df)).collect()
        == []
    )


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(chain.from_iterable(runs))


def test_merge_buffer_stays_bounded_for_long_runs():
    rng = random.Random(2)
    runs = [sorted(f"{rng.randrange(3000):04d}" for _ in range(1000)) for _ in range(8)]
    blocks, merged, buffer_sizes = (
        sorted(chain.from_iterable(batched(run, 10) for run in runs)),
        [],
        [],
    )

    def iter_blocks():
        for blocks_read, block in enumerate(blocks, 1):
            buffer_sizes.append(10 * blocks_read - len(merged))
            yield pa.array([[{"sort_key": key} for key in block]])

    for captures in merge_blocks(iter_blocks(), held_rows=80):
        merged += captures.field("sort_key").to_pylist()
    assert (
        merged == sorted(chain.from_iterable(runs)) and max(buffer_sizes) <= 2 * 80 + 10
    )


def test_loser_tree_merge_is_stable():
    assert list(map(type, loser_tree_merge([[1.0], [0, True], [1]]))) == [
        int,
        float,
        bool,
        int,
    ]


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (
            "https://user@WWW2.Example.com:443/A/b?y=2&x=1#top",
            "com,example)/a/b?x=1&y=2",
        ),
        ("http://shop.example.com:8080", "com,example,shop:8080)/"),
        ("No Host", "no%20host"),
    ],
)
def test_to_surt_key_canonicalises_urls(url, key):
    assert url_key(url) == key


def test_writes_archives_to_relative_path_with_space(spark, tmp_path):
    archives_df = write_archives(
        table(spark, [(1, None, "<p>")], SCHEMA), os.path.relpath(tmp_path / "a crawl")
    )
    assert collect_sorted_rows(read_archives(archives_df), "payload_bytes") == [(3,)]
    assert len(list(tmp_path.glob("a crawl/archives/*.warc.gz"))) == 1
