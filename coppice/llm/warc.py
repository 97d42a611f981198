"""Read and write web pages as a sharded WARC archive.

Output is deterministic: the same pages and settings produce the same bytes regardless of input partitioning. Records
are sorted by id and split into shards by exact cumulative size, since Spark's own range boundaries come from a random
sample. One task writes each shard, and rolls over to a new file whenever the compressed size would exceed a limit.

A file gets its final name, which includes a content hash, only once it is fully written. Task retries are therefore
idempotent: at worst they replace a file with an identical one. Readers see only the files in the latest committed
manifest, so a write that fails midway leaves the previous archive intact.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.llm.batches import map_rows
from coppice.llm.documents import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    text_or_empty,
)
from coppice.llm.warc_records import (
    PAGE_SCHEMA,
    Capture,
    CorruptArchiveError,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from coppice.operators.joins import null_safe_join
from coppice.operators.ordering import RunningSum, Total, scan_in_order
from coppice.runtime import collect_bounded
from coppice.sources import files
from coppice.sources.scratch import ScratchFolder

MANIFEST_SCHEMA = "file string, n_records long, n_bytes long, sha256 string, first_page_id long, last_page_id long"

# Shard boundaries are serialized with every task, so their number is capped. Past the cap, shards grow instead.
MAX_SHARDS = 2**16

_MANIFEST_PREFIX = "manifest-"
_COMMIT_MARKER = "_COMMITTED"
_HEADER_BYTES = 512

# Records are sorted by page identity, then by copy index among duplicate rows.
_SORT_KEY = (*IDENTITY_COLUMNS, "copy")


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive layout settings.

    Attributes:
        shard_bytes: Target uncompressed size of the shard that one task writes.
        max_file_bytes: Maximum compressed file size. Only a file with a single page may exceed it.
        min_revisit_bytes: Smaller payloads are always stored, since a reference would be no shorter.
        date: The ``WARC-Date`` of all records. It is a setting so that the output does not depend on the clock.
    """

    shard_bytes: int = 16 * 2**20
    max_file_bytes: int = 256 * 2**20
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"


def _deduplicate_with_counts(
    records: DataFrame, page_index: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return one row per identity, with its row count in ``copies``. Only duplicates are shuffled for deduplication."""
    duplicate_counts = scratch.table(
        page_index.where(F.col("copies") > 1).select(*IDENTITY_COLUMNS, "copies")
    )
    unique_records = (
        null_safe_join(records, duplicate_counts, IDENTITY_COLUMNS, "left")
        .where(F.col("copies").isNull())
        .fillna(1, "copies")
    )
    return unique_records.unionByName(
        null_safe_join(records, duplicate_counts, IDENTITY_COLUMNS).dropDuplicates(
            list(IDENTITY_COLUMNS)
        )
    )


def _split_into_runs(pages: DataFrame, size: Column, shard_bytes: int) -> DataFrame:
    """Split each page's ``copies`` into runs that fit in one shard. ``copy`` is the index of a run's first copy."""
    run_length = F.greatest(
        F.floor(shard_bytes / (size + _HEADER_BYTES)),
        F.ceil(F.col("copies") / MAX_SHARDS),
    )
    runs = pages.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, run_length))
    )
    return runs.withColumn(
        "copies", F.least(run_length, F.col("copies") - F.col("copy"))
    )


def _find_revisits(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the sort key of each run that duplicates an earlier payload, with the ``original`` it refers to."""
    eligible_runs = runs.where(F.col("size") >= min_bytes)
    first_capture = F.min_by(
        F.struct(*IDENTITY_COLUMNS, "url"),
        F.struct(F.col("id").isNull(), *IDENTITY_COLUMNS),
    )
    originals = eligible_runs.groupBy("digest").agg(
        first_capture.alias("original"), F.count("*").alias("count")
    )
    with_originals = null_safe_join(
        eligible_runs, originals.where(F.col("count") > 1), ["digest"]
    )
    is_revisit = (F.struct(*IDENTITY_COLUMNS, "url") != F.col("original")) | (
        F.col("copy") > 0
    )
    return with_originals.where(is_revisit).select(*_SORT_KEY, "original")


def _compute_range_boundaries(runs: DataFrame, shard_bytes: int) -> list[dict]:
    """Return the starting sort key of every shard except the first."""
    size = F.col("size")
    run_sizes = runs.select(
        *_SORT_KEY, ((size + _HEADER_BYTES) * F.col("copies")).alias("size")
    )
    cumulative_sizes = scan_in_order(
        run_sizes, [], _SORT_KEY, end=RunningSum(size), total=Total(size)
    )
    range_bytes = F.greatest(F.lit(shard_bytes), F.ceil(F.col("total") / MAX_SHARDS))
    ranges = cumulative_sizes.groupBy(
        F.floor((F.col("end") - size) / range_bytes).alias("number")
    )
    starts = collect_bounded(
        ranges.agg(F.min(F.struct(*_SORT_KEY))), MAX_SHARDS, "shards"
    )
    return [start.asDict() for _, start in sorted(starts)[1:]]


def _get_shard_index(boundaries: list[dict]) -> Column:
    """Find a row's shard index by binary search: the number of sorted boundaries at or before its sort key."""
    boundary_array = F.from_json(
        F.lit(json.dumps(boundaries)),
        "array<struct<id: bigint, key: bigint, copy: bigint>>",
    )
    steps = F.lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= F.struct(*_SORT_KEY),
            index + step,
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _iter_page_records(
    rows: Iterable[tuple], settings: ArchiveSettings
) -> Iterator[tuple[int | None, bytes]]:
    """Yield ``(page id, record)`` for a shard's runs. A run's revisit reference row, if any, must come right before it."""
    original = None
    for _, page_id, key, first_copy, copies, url, payload, revisit_ref in rows:
        if revisit_ref:
            original = Capture(**revisit_ref)
            continue
        for copy in range(first_copy, first_copy + copies):
            page = Capture(page_id, key, url, copy)
            yield page_id, build_page_record(page, payload, original, settings.date)
            if not original and len(payload) >= settings.min_revisit_bytes:
                original = page
        original = None


def _assign_file_numbers(
    shard: int, rows: Iterable[tuple], settings: ArchiveSettings
) -> Iterator[tuple[int, int | None, bytes]]:
    """Yield ``(file number, page id, record)`` for a shard's rows."""
    file_number = -1
    file_size = settings.max_file_bytes
    for page_id, record in _iter_page_records(rows, settings):
        if file_size + len(record) > settings.max_file_bytes:
            file_number += 1
            file_size = len(build_warcinfo_record(shard, file_number, settings.date))
        file_size += len(record)
        yield file_number, page_id, record


def _write_file(
    folder_uri: str, shard: int, file_number: int, records: Iterable[tuple], date: str
) -> tuple:
    """Write one file to a temporary path unique to this attempt, rename it and return its manifest row."""
    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    warcinfo = build_warcinfo_record(shard, file_number, date)
    digest = hashlib.sha256(warcinfo)
    count = 0
    first_id = None
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        file_size = stream.write(warcinfo)
        for count, (_, page_id, record) in enumerate(records, start=1):
            first_id = page_id if count == 1 else first_id
            file_size += stream.write(record)
            digest.update(record)
    file_name = f"pages-{shard:05d}-{file_number:05d}-{digest.hexdigest()[:16]}.warc.gz"
    fs.move(temp_path, f"{folder}/{file_name}")
    return file_name, count, file_size, digest.hexdigest(), first_id, page_id


def write_archive(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row to ``folder``, which must be accessible to all executors, and return the manifest.

    The payload is the full HTML in UTF-8, or empty for null. Among pages with identical payloads, the one with the
    smallest integer id is the ``response`` and the others are ``revisit`` records; null ids sort last, and a hash
    breaks ties. Each duplicate row gets a record by the same rule, so a revisit may refer to its own id. Spaces and
    control characters in a URL are percent-encoded, and a null or empty URL reads back as null. Other columns are
    ignored, and empty input produces an archive with no files.

    Writing again adds a manifest that supersedes the earlier ones. Nothing is deleted.
    """
    spark = pages.sparkSession
    folder_uri = files.full_uri(spark, folder)
    records = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.make_valid_utf8(F.col(url_col).cast("string")).alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    ).select(*build_identity_columns("page_id", "url", "payload"), "url", "payload")

    def write_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            for file_number, file_records in groupby(
                _assign_file_numbers(shard, shard_rows, settings), itemgetter(0)
            ):
                yield _write_file(
                    folder_uri, shard, file_number, file_records, settings.date
                )

    with ScratchFolder(spark) as scratch:
        metadata_cols = {
            "size": F.length("payload").cast("long"),
            "digest": F.unhex(F.sha2("payload", 256)),
        }
        grouped = records.withColumns(metadata_cols).groupBy(
            *IDENTITY_COLUMNS, "url", *metadata_cols
        )
        page_index = scratch.table(grouped.agg(F.count("*").alias("copies")))
        runs = _split_into_runs(page_index, F.col("size"), settings.shard_bytes)
        boundaries = _compute_range_boundaries(runs, settings.shard_bytes)
        payload_runs = _split_into_runs(
            _deduplicate_with_counts(records, page_index, scratch),
            metadata_cols["size"],
            settings.shard_bytes,
        )
        # Union and sort revisit references with the pages instead of joining, so payloads are shuffled only once.
        with_revisits = payload_runs.unionByName(
            _find_revisits(runs, settings.min_revisit_bytes), allowMissingColumns=True
        )
        sharded = with_revisits.select(
            _get_shard_index(boundaries).alias("shard"),
            *_SORT_KEY,
            "copies",
            "url",
            "payload",
            "original",
        )
        partitioned = sharded.repartitionById(len(boundaries) + 1, F.col("shard"))
        sorted_rows = partitioned.sortWithinPartitions(
            *_SORT_KEY, F.col("original").isNull()
        )
        manifest_path = files.next_numbered_path(spark, folder, _MANIFEST_PREFIX)
        map_rows(sorted_rows, write_shards, MANIFEST_SCHEMA).write.json(manifest_path)
    files.write_text(spark, f"{manifest_path}/{_COMMIT_MARKER}", "")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed manifest, with one row per file. Raise ``FileNotFoundError`` if there is none."""
    for manifest_path in reversed(
        files.list_numbered_paths(spark, folder, _MANIFEST_PREFIX)
    ):
        if files.exists(spark, f"{manifest_path}/{_COMMIT_MARKER}"):
            return spark.read.json(manifest_path, MANIFEST_SCHEMA, mode="FAILFAST")
    raise FileNotFoundError(f"there is no complete archive in {folder}")


class _DigestingStream:
    """A stream wrapper that computes the SHA-256 digest of the bytes read."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        self.digest.update(data := self._stream.read(size))
        return data


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive as one row per page. Files are streamed, and a missing, truncated or modified one is an error.

    A revisit has a null ``payload`` but includes its size and digest; ``refers_to`` identifies the page that stores it.
    """
    folder_uri = files.full_uri(spark, folder)
    manifest = read_manifest(spark, folder)

    def read_files(entries: Iterator[tuple]) -> Iterator[tuple]:
        fs, base_path = FileSystem.from_uri(folder_uri)
        for file_name, expected_sha256 in entries:
            with fs.open_input_stream(
                f"{base_path}/{file_name}", compression=None, buffer_size=2**20
            ) as raw_stream:
                yield from read_pages(
                    gzip.open(digesting_stream := _DigestingStream(raw_stream))
                )
            if digesting_stream.digest.hexdigest() != expected_sha256:
                raise CorruptArchiveError(
                    f"{file_name} is not the file that the manifest lists"
                )

    entries = manifest.select("file", "sha256").repartitionByRange(
        max(1, manifest.count()), "file"
    )
    return map_rows(entries, read_files, PAGE_SCHEMA)


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``(page_id, url, html)`` from :func:`read_archive` rows, resolving each revisit to its original payload."""
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    resolved_revisits = null_safe_join(
        revisits, responses.select("payload_digest", "payload"), ["payload_digest"]
    )
    return responses.unionByName(resolved_revisits).select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )
