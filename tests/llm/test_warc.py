"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import random
import re
import zlib

import pytest
from pyspark.errors import PythonException

from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tradebars.llm.warc import ArchiveLayout, _write_shard, read_warc, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILES_LAYOUT = ArchiveLayout(shards=4, file_bytes=5000)


def pages() -> list[tuple]:
    rng = random.Random(10)
    bodies = [
        None,
        "",
        "é\r\n\r\nWARC/1.1\r\n",
        "x" * 3_000_000,
        *["<p>common</p>"] * 40,
    ]
    bodies += [generate_text(rng, 80) for _ in range(70)]
    ids = rng.sample(range(-50, 500), len(bodies))
    return [
        (i, f"https://h{rng.randint(0, 9)}.example/", html)
        for i, html in zip(ids, bodies)
    ]


def read_archive_files(archive_dir) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(archive_dir.iterdir())
        if path.is_file()
    }


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, tmp_path, least):
    rows = pages()
    archive_dir = str(tmp_path / "an archive")
    df = corpus.with_conflicting_columns(documents(spark, rows, PAGES_SCHEMA))
    write_warc(df, archive_dir, ArchiveLayout(min_revisit_bytes=least))
    records = read_warc(spark, archive_dir).collect()
    by_id = {row.page_id: row for row in records}
    first_id_by_payload = {}
    assert len(records) == len(rows)
    for page_id, url, html in sorted(rows):
        payload, row = (html or "").encode(), by_id[page_id]
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= least
            else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.url, row.payload_bytes, row.payload_digest) == (
            url,
            len(payload),
            digest,
        )
        actual = (row.record_type, row.refers_to, row.refers_to_record, row.payload)
        expected_revisit = ("revisit", original_id, by_id[original_id].record_id, None)
        assert actual == (
            ("response", None, None, payload)
            if original_id == page_id
            else expected_revisit
        )


def test_files_are_sorted_rolled_by_size_and_deterministic(spark, tmp_path):
    rows = pages()
    manifest = write_warc(
        documents(spark, rows, PAGES_SCHEMA), f"{tmp_path}/a", SMALL_FILES_LAYOUT
    ).collect()
    write_warc(
        documents(spark, rows[::-1], PAGES_SCHEMA).repartition(7),
        f"{tmp_path}/b",
        SMALL_FILES_LAYOUT,
    )
    files = read_archive_files(tmp_path / "a")
    assert files == read_archive_files(tmp_path / "b")
    digests = {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert {entry.file: entry.sha256 for entry in manifest} == digests
    assert {entry.shard for entry in manifest} == {0, 1, 2, 3} and len(manifest) > 8

    sort_keys = []
    shard_parts = {(entry.shard, entry.part) for entry in manifest}
    for entry in sorted(manifest):
        remaining = files[entry.file]
        assert entry.bytes >= 5000 or (entry.shard, entry.part + 1) not in shard_parts
        while remaining:
            assert entry.bytes - len(remaining) < 5000
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(remaining)
            url, page_id = re.search(
                rb"URI: (\S+).*?Page-ID: (\S+)", record, re.S
            ).groups()
            sort_keys.append((url.decode(), int(page_id)))
            remaining = decompressor.unused_data
    assert sort_keys == sorted((url, page_id) for page_id, url, _ in rows)


def test_duplicate_rows_null_ids_and_unsafe_urls(spark, tmp_path):
    rows = [(1, None, "a"), (1, None, "a"), (None, "u\r\nX: é", "a"), (None, "", "b")]
    write_warc(documents(spark, rows, PAGES_SCHEMA), str(tmp_path))
    records = read_warc(spark, str(tmp_path)).collect()
    assert len({row.record_id for row in records}) == 4
    assert corpus.has_same_rows(
        [(row.page_id, row.url, row.record_type, row.refers_to) for row in records],
        [
            (1, "about:blank", "response", None),
            (1, "about:blank", "revisit", 1),
            (None, "u%0D%0AX:%20%C3%A9", "revisit", 1),
            (None, "about:blank", "response", None),
        ],
    )


def test_reads_only_committed_files_and_rejects_corrupt_files(spark, tmp_path):
    df = documents(spark, [(1, "u", "hello")], PAGES_SCHEMA)
    archive_dir = str(tmp_path)
    (tmp_path / "00000-00000-left-by-a-lost-task.warc.gz").write_bytes(b"half")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, archive_dir)
    path = tmp_path / write_warc(df, archive_dir).first().file
    assert read_warc(spark, archive_dir).count() == 1
    with pytest.raises(FileExistsError):
        write_warc(df, archive_dir)
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"hello", b"jello"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, archive_dir).collect()


def test_failed_task_leaves_no_partial_file(tmp_path):
    def yield_members_then_fail():
        yield from [b"whole file", b"half"]
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(
            _write_shard(
                tmp_path.as_uri(),
                0,
                yield_members_then_fail(),
                ArchiveLayout(file_bytes=10),
            )
        )
    assert list(read_archive_files(tmp_path).values()) == [b"whole file"]


def test_empty_table(spark, tmp_path):
    assert write_warc(documents(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
