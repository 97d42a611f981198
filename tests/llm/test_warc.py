"""Tests that WARC archives round-trip, are byte-identical regardless of partitioning, and tolerate failed writes."""

import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from coppice.llm.warc import ArchiveSettings, read_archive, restore_pages, write_archive
from tests.llm.support import prose, with_conflicting_columns
from tests.support import force_many_partitions, collect_sorted_tuples

SCHEMA = "page_id long, url string, html string"
SMALL_ARCHIVE_SETTINGS = ArchiveSettings(shard_bytes=40_000, max_file_bytes=6_000)


def read_archive_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in Path(archive_dir).glob("*.warc.gz")
    }


def test_round_trips_edge_case_pages_and_deduplicates_payloads(spark, tmp_path):
    # The payloads are synthetic, as is the URL that attempts header injection.
    payloads = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "é" * 50,
        "a\r\n\r\nWARC/1.1\r\n\x00",
        prose(300_000, 0),
    ]
    rows = [(n, f"https://a.example/{n}é", html) for n, html in enumerate(payloads)]
    pages = [
        *rows,
        rows[4],
        rows[5],
        (None, None, "é" * 50),
        (20, "https://a.example/\r\nWARC-Type: x", "y"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, SCHEMA), "payload", "shard"
    )
    write_archive(pages_df, str(tmp_path / "a b"))
    records = read_archive(spark, str(tmp_path / "a b"))
    escaped_row = (20, "https://a.example/%0D%0AWARC-Type:%20x", "y")
    rows_with_duplicates = sorted([*rows[1:], rows[4], rows[5]])
    assert collect_sorted_tuples(restore_pages(records)) == [
        pages[-2],
        (0, rows[0][1], ""),
        *rows_with_duplicates,
        escaped_row,
    ]
    digest = hashlib.sha256(("é" * 50).encode()).hexdigest()
    columns = ("page_id", "refers_to", "payload", "payload_bytes", "payload_digest")
    revisits = collect_sorted_tuples(records.where("record_type = 'revisit'"), *columns)
    assert revisits == [
        (page_id, 4, None, 100, digest) for page_id in (None, 4, 5, 5, 6)
    ]


def test_duplicate_rows_get_distinct_records(spark, tmp_path):
    write_archive(
        spark.createDataFrame([(1, "u", "short"), (2, "v", "x" * 100)] * 3, SCHEMA),
        str(tmp_path),
    )
    records = read_archive(spark, str(tmp_path))
    expected = (
        [(1, "response", None)] * 3 + [(2, "response", None)] + [(2, "revisit", 2)] * 2
    )
    assert (
        collect_sorted_tuples(records, "page_id", "record_type", "refers_to")
        == expected
    )
    assert len(set(collect_sorted_tuples(records, "record_id"))) == 6


def test_hot_key_duplicates_are_spread_across_shards(spark, tmp_path):
    rows = [(None, None, None), (2, "v", "x" * 100), (3, "w", "x" * 100)] * 500 + [
        (4, "u", "y" * 100)
    ]
    manifest = write_archive(
        spark.createDataFrame(rows, SCHEMA),
        str(tmp_path),
        ArchiveSettings(shard_bytes=40_000),
    )
    assert max(row.n_records for row in manifest.collect()) < 160
    records = collect_sorted_tuples(
        read_archive(spark, str(tmp_path)),
        "page_id",
        "record_type",
        "refers_to",
        "record_id",
    )
    assert len({record_id for *_, record_id in records}) == len(rows)
    assert Counter(record[:3] for record in records) == {
        (None, "response", None): 500,
        (2, "response", None): 1,
        (2, "revisit", 2): 499,
        (3, "revisit", 2): 500,
        (4, "response", None): 1,
    }


def test_files_are_sorted_rolled_by_size_and_identical_regardless_of_partitioning(
    spark, tmp_path
):
    rows = [
        (n * n - 99, f"https://a.example/{n}", prose(80, n % 3 and n))
        for n in range(300)
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA)
    manifest = collect_sorted_tuples(
        write_archive(pages_df, str(tmp_path / "one"), SMALL_ARCHIVE_SETTINGS)
    )
    with force_many_partitions(spark):
        write_archive(
            pages_df.repartition(7), str(tmp_path / "two"), SMALL_ARCHIVE_SETTINGS
        )
    files = read_archive_files(tmp_path / "one")
    assert files == read_archive_files(tmp_path / "two")
    assert len(files) > 3 * len({name.split("-")[1] for name in files}) > 15
    assert sum(count for _, count, *_ in manifest) == 300
    for name, _, size, digest, _, _ in manifest:
        assert size == len(files[name]) <= SMALL_ARCHIVE_SETTINGS.max_file_bytes
        assert digest == hashlib.sha256(files[name]).hexdigest()
        assert gzip.decompress(files[name]).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
    bounds = [page_id for row in manifest for page_id in row[-2:]]
    assert bounds == sorted(bounds)


def test_read_ignores_uncommitted_manifest_and_detects_corruption(spark, tmp_path):
    write_archive(spark.createDataFrame([(1, "u", "first")], SCHEMA), str(tmp_path))
    [(name, content)] = read_archive_files(tmp_path).items()
    write_archive(spark.createDataFrame([(1, "u", "second")], SCHEMA), str(tmp_path))
    assert collect_sorted_tuples(read_archive(spark, str(tmp_path)), "payload") == [
        (b"second",)
    ]
    (tmp_path / "manifest-000002" / "_COMMITTED").unlink()
    assert collect_sorted_tuples(read_archive(spark, str(tmp_path)), "payload") == [
        (b"first",)
    ]

    # Deliberately corrupt the archive file: first the payload, then a header.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"first", b"fxrst"))
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_archive(spark, str(tmp_path)).collect()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"Page-ID: 1", b"Page-ID: 2"))
    )
    with pytest.raises(PythonException, match="not the file that the manifest lists"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path)).collect() == []
    )
    assert read_archive(spark, str(tmp_path)).collect() == []
