import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from highstreet.llm import queries
from highstreet.llm.shard_folders import ShardFolder
from highstreet.llm.warc import read_warc, write_warc
from tests.llm import brute_force
from tests.llm.corpus import sort_nulls_first, generate_text
from tests.support.comparing import rows

PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", generate_text(page_id % 40, 90))
        for page_id in range(60)
    ),
    (-5, None, None),
    (61, "http://example.org/a b\r\nWARC-Type: é", ""),
    (
        62,
        "http://example.org/nested",
        "😀\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (63, "http://example.org/long", generate_text(63, 200_000)),
    *[(64, "http://example.org/again", "repeated row")] * 3,
    (None, "http://example.org/no-id", generate_text(1, 90)),
    (None, None, "only here"),
]


def make_pages_df(spark, pages):
    return spark.createDataFrame(pages, "page_id long, url string, html string")


def read_archives(folder):
    return {
        path.name: path.read_bytes() for path in sorted(Path(folder).glob("*.warc.gz"))
    }


def members(content):
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def test_round_trip_preserves_records_and_payloads(
    spark, corpus, tmp_path, without_broadcasts
):
    output_dir = str(tmp_path / "with space")
    result_df = queries.archived_pages(spark, corpus(pages=PAGES), output_dir)
    assert rows(result_df) == sort_nulls_first(brute_force.build_archive_records(PAGES))

    records = {row.record_id: row for row in read_warc(spark, output_dir).collect()}
    restored = [
        (row.page_id, records[row.refers_to_record or row.record_id].payload.decode())
        for row in records.values()
    ]
    assert sort_nulls_first(restored) == sort_nulls_first(
        (page_id, html or "") for page_id, _, html in PAGES
    )


def test_writes_sorted_rolling_files_and_manifest_regardless_of_input_order(
    spark, tmp_path
):
    pages = PAGES[:60]
    options = {"file_bytes": 3000, "min_ranges": 3}
    manifest_df = write_warc(
        make_pages_df(spark, pages).coalesce(1), str(tmp_path / "a"), **options
    )
    write_warc(
        make_pages_df(spark, pages[::-1]).repartition(5), str(tmp_path / "b"), **options
    )
    archives = read_archives(tmp_path / "a")

    assert archives == read_archives(tmp_path / "b")
    assert len(archives) > 9 and max(map(len, archives.values())) < 4000
    assert rows(manifest_df, "name", "n_bytes", "sha256") == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in archives.items()
    ]
    records = [
        record for content in archives.values() for record in list(members(content))[1:]
    ]
    assert len(records) == len(pages)
    for page_id, record in enumerate(records):
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"WARC-Page-ID: %d\r\n" % page_id in record
        )
    assert not list(tmp_path.glob("*/*.tmp"))


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_warc(
        make_pages_df(spark, pages), str(tmp_path), min_revisit_bytes=3, min_ranges=1
    )
    assert rows(read_warc(spark, str(tmp_path)), "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]


def test_rejects_incomplete_existing_and_corrupt_archives(spark, tmp_path):
    pages_df = make_pages_df(spark, [(1, "u", "sound text")])
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(pages_df, str(tmp_path), min_ranges=1)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))

    # Deliberately corrupt the payload so that the digest check fails.
    [(name, content)] = read_archives(tmp_path).items()
    corrupted = gzip.decompress(content).replace(b"sound", b"wrong")
    (tmp_path / name).write_bytes(gzip.compress(corrupted))
    with pytest.raises(Exception, match="Wrong WARC-Block-Digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_failed_write_leaves_no_files_and_retry_commits(spark, tmp_path):
    folder = ShardFolder.create(spark, str(tmp_path))
    with pytest.raises(RuntimeError), folder.writing("part") as output_file:
        output_file.write(b"half")
        raise RuntimeError
    assert list(tmp_path.iterdir()) == []
    for _ in range(2):
        with folder.writing("part") as output_file:
            output_file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]
