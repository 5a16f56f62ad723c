"""Read and write web pages as sharded WARC archives.

Output is byte-for-byte deterministic, regardless of input partitioning or order: range bounds use
hash-based rather than random sampling, record IDs are derived from the content, and the system
clock is never read. Page content is shuffled only once.
"""

from __future__ import annotations

import gzip
import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from highstreet.llm.columns import text_or_empty, row_key
from highstreet.llm.shard_folders import (
    ShardFolder,
    commit_manifest,
    repartition_manifest,
    read_manifest,
)
from highstreet.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from highstreet.llm.workers import SUB_BATCH_BYTES, Batches, make_arrow_udf, map_batches
from highstreet.operators.skew import skew_join
from highstreet.workspace import ScratchTable

_MANIFEST_SCHEMA = "name string, n_records long, n_bytes long, sha256 string"
_RECORDS_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, refers_to_record string, payload binary, file string"
)
_HEADER_BYTES = 512
_SAMPLES_PER_RANGE = 32


def write_warc(
    pages: DataFrame,
    location: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    file_bytes: int = 256 << 20,
    range_bytes: int = 1 << 30,
    min_ranges: int = 24,
) -> DataFrame:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`), ordered by page ID.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest ID
    becomes the response record and the rest become revisit records. Null IDs sort first and are
    omitted from the headers. Ties are broken by a row digest, and the first of any duplicate rows
    is the response. A null `html` becomes an empty payload, a null `url` becomes "about:blank", and
    other columns are ignored.

    Each task writes a key range of about `range_bytes`, or less if needed to reach `min_ranges`
    ranges. Files roll over after the record that brings their compressed size to `file_bytes`, so
    records are never split. Returns a manifest with each file's `name`, `n_records`, `n_bytes` and
    `sha256`, which is empty for empty input. `location` must be new or empty.
    """
    folder = ShardFolder.create(pages.sparkSession, location)
    records = pages.select(
        _sort_key().alias("key"),
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    metadata_columns = {
        "content": F.unhex(F.sha2("payload", 256)),
        "bytes": F.length("payload"),
    }
    page_metadata = ScratchTable(
        records.withColumns(metadata_columns).drop("payload"),
        "warc-catalogue",
        bytes=F.sum("bytes"),
    )
    range_bounds = _compute_range_bounds(page_metadata, range_bytes, min_ranges)

    def get_range_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_left(range_bounds, key) for key in keys.to_pylist()], pa.int32()
        )

    # Revisit markers have no payload, so they sort just before their pages. This avoids a payload join.
    sorted_records = (
        records.unionByName(
            _find_revisit_originals(page_metadata.rows, min_revisit_bytes), True
        )
        .withColumn("range", make_arrow_udf(get_range_ids, "int")("key"))
        .repartitionById(len(range_bounds) + 1, "range")
        .sortWithinPartitions("key", F.isnotnull("payload"))
    )
    write_partition = partial(
        _write_range, folder=folder, date=captured_at, file_bytes=file_bytes
    )
    return commit_manifest(
        map_batches(sorted_records, write_partition, _MANIFEST_SCHEMA), location
    )


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read the committed archives as one row per page record, verifying their digests.

    `payload_bytes` and `payload_digest` describe the full payload. A revisit has a null `payload`
    and references its response by page ID in `refers_to` and by record ID in `refers_to_record`.
    """
    folder = ShardFolder.at(spark, location)
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for rows in _read_file(folder, entry["name"], entry["n_records"]):
                yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(
        repartition_manifest(read_manifest(spark, location)),
        read_partition,
        _RECORDS_SCHEMA,
    )


def _sort_key() -> Column:
    """Build a string key that sorts by page ID, then by a digest of the URL and HTML."""
    unsigned_id = F.col("page_id").cast("long").bitwiseXOR(F.lit(-(1 << 63)))
    id_prefix = F.coalesce(F.lpad(F.hex(unsigned_id), 16, "0"), F.lit("-"))
    return F.concat(id_prefix, F.hex(row_key("url", "html")))


def _compute_range_bounds(
    page_metadata: ScratchTable, range_bytes: int, min_ranges: int
) -> list[str]:
    """Return inclusive upper bounds for all but the last range, using a size-weighted key sample."""
    total_bytes = (
        page_metadata.metrics["bytes"] or 0
    ) + _HEADER_BYTES * page_metadata.size
    num_ranges = max(math.ceil(total_bytes / range_bytes), min_ranges, 1)
    sample_hash = F.pmod(
        F.xxhash64("key"), F.lit(total_bytes // (num_ranges * _SAMPLES_PER_RANGE) + 1)
    )
    sample = (
        page_metadata.rows.where(sample_hash < F.col("bytes") + _HEADER_BYTES)
        .select("key")
        .distinct()
    )
    keys = sorted(sample.toArrow()["key"].to_pylist())
    return sorted(
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys}
    )


def _find_revisit_originals(
    page_metadata: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Return revisit markers mapping each `key` with a duplicate payload to its `original` record."""
    eligible = page_metadata.where(F.col("bytes") >= min_revisit_bytes)
    originals = (
        eligible.groupBy("content")
        .agg(
            F.max(F.struct("key", "page_id", "url")).alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    return (
        skew_join(eligible, originals, "content").select("key", "original").distinct()
    )


def _iter_gzip_members(batches: Batches, date: str) -> Iterator[bytes]:
    """Yield one compressed record per page from a sorted stream of revisit markers and pages."""
    key, original, duplicate_index = None, None, 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["key"] != key:
            key = row["key"]
            original = None
            duplicate_index = 0
        if marker := row["original"]:
            original = Capture(f"{marker['key']}/0", marker["page_id"], marker["url"])
        else:
            capture = Capture(f"{key}/{duplicate_index}", row["page_id"], row["url"])
            refers_to = None if original == capture else original
            yield build_page_record(capture, row["payload"], date, refers_to)
            duplicate_index += 1


def _write_range(
    batches: Batches, folder: ShardFolder, date: str, file_bytes: int
) -> Batches:
    members = _iter_gzip_members(batches, date)
    for file_index, first_member in zip(count(), members):
        name = f"{TaskContext.get().partitionId():07d}-{file_index:05d}.warc.gz"
        digest, num_bytes = hashlib.sha256(), 0
        with folder.writing(name) as target:
            for num_records, member in enumerate(
                chain([build_warcinfo_record(name, date), first_member], members)
            ):
                num_bytes += target.write(member)
                digest.update(member)
                if num_records and num_bytes >= file_bytes:
                    break
        entry = {
            "name": name,
            "n_records": num_records,
            "n_bytes": num_bytes,
            "sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _read_file(
    folder: ShardFolder, name: str, expected_records: int
) -> Iterator[list[dict]]:
    rows, batch_bytes, num_records = [], 0, 0
    with folder.open(name) as source, gzip.open(source) as stream:
        for num_records, page in enumerate(read_pages(stream), 1):
            rows.append(page | {"file": name})
            batch_bytes += page["payload_bytes"] + _HEADER_BYTES
            if batch_bytes >= SUB_BATCH_BYTES:
                yield rows
                rows, batch_bytes = [], 0
    if num_records != expected_records:
        raise ValueError(
            f"{name} holds {num_records} records, but the manifest lists {expected_records}"
        )
    yield rows
