"""Tests for the WARC file format and index lookups of web archives."""

import gzip
import json
import random
import re
import shutil
from collections import Counter
from itertools import pairwise
from pathlib import Path

import duckdb
import pytest

from mainsight.llm import plain_sql, queries
from mainsight.llm.corpus import SCHEMAS
from mainsight.llm.members import GzipMemberStore
from mainsight.llm.urls import to_surt_key
from mainsight.llm.warc import WarcArchive
from tests.builders import collect_column, make_df, collect_sorted_rows
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns

# Synthetic pages. One URL attempts header injection, and one body looks like a WARC record.
PAGES = [
    *(
        (n, f"http://site{n % 7}.example.org/{n}", f"<p>{n}</p>")
        for n in range(100, 200)
    ),
    *((n, "https://hot.example.org/", f"<p>{n % 3}</p>" * 20) for n in range(200, 300)),
    *(
        (n, f"http://example.com/{text}", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (20, None, "é" * 50),
    (21, "", "é" * 50),
    (22, "http://example.net/\r\nWARC-Type: forged", "x" * 99),
    (23, "not a url", "x" * 99),
    (24, "http://example.community/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (25, "http://example.com:8080/big", "long " * 600_000),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Archive the pages in many small files, with a multi-part index of small blocks."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "6")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    archive = WarcArchive(session, str(tmp_path_factory.mktemp("web archive")))
    pages_df = with_conflicting_columns(
        make_df(session, SCHEMAS["pages"], PAGES), "digest", "payload", "first"
    )
    archive.write(pages_df, file_bytes=5000, lines_per_block=4)
    return archive


def make_urls_df(archive, *urls):
    return make_df(archive.spark, "url string", zip(urls))


def test_surt_key_reverses_host_and_normalizes_url(spark):
    expected_keys = {
        "HTTPS://user@WWW.Blog.Example.org:443/Post/?b=2&a=1#top": "org,example,blog)/post?a=1&b=2",
        "example.org": "org,example)/",
        "http://example.org:8080/a b": "org,example:8080)/a%20b",
        "http://[::1]/": "[::1])/",
        None: ")/",
    }
    df = make_df(spark, "n int, url string", enumerate(expected_keys)).withColumn(
        "key", to_surt_key("url")
    )
    assert collect_column(df, "key", ["n"]) == list(expected_keys.values())


def test_pages_round_trip_and_revisits_refer_to_lowest_id(archive):
    def find_original_id(page_id, html):
        min_id = min(n for n, _, other_html in PAGES if other_html == html)
        return (
            min_id if len((html or "").encode()) >= 100 and min_id < page_id else None
        )

    assert collect_sorted_rows(
        archive.read(make_urls_df(archive, *(url for _, url, _ in PAGES)))
    ) == [
        (
            n,
            url,
            "revisit" if find_original_id(n, html) else "response",
            find_original_id(n, html),
            (html or "").encode(),
        )
        for n, url, html in sorted(PAGES)
    ]


def test_lookup_returns_exactly_the_matching_captures(archive):
    urls_df = make_urls_df(
        archive,
        "hot.example.org",
        "http://www.site2.example.org/100#a",
        "a.aa",
        "z.zz",
        "b.org",
    )
    assert collect_column(archive.read(urls_df), "page_id", []) == [
        100,
        *range(200, 300),
    ]
    assert collect_column(archive.read_domain("example.com"), "page_id", []) == [
        *range(len(EDGE_CASE_TEXTS)),
        25,
    ]


def test_output_files_are_valid_warc(archive):
    records = []
    files = list(Path(archive.folder).glob("warc/*"))
    for content in map(gzip.decompress, map(Path.read_bytes, files)):
        while content:
            header, _, rest = content.partition(b"\r\n\r\n")
            records.append(
                dict(re.findall(r"\r\n([\w-]+): (.*?)(?=\r\n|$)", header.decode()))
            )
            length = int(records[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and rest[length : length + 4] == b"\r\n\r\n"
            )
            content = rest[length + 4 :]
    response_ids = {
        record["WARC-Record-ID"]
        for record in records
        if record["WARC-Type"] == "response"
    }

    assert len(files) > 10
    assert Counter(record["WARC-Type"] for record in records) == {
        "response": len(PAGES) - 98,
        "revisit": 98,
    }
    assert {record.get("WARC-Refers-To") for record in records} - {None} <= response_ids


def test_third_party_files_are_indexed_by_scanning(archive, tmp_path):
    # A synthetic WARC/1.0 file: a non-capture record, then a response with a bracketed URI.
    legacy_records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type:response\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        b"WARC-Target-URI: <http://old.example.org/>\r\nContent-Length: 21\r\n\r\n"
        b"HTTP/1.0 200 OK\r\n\r\nhi\r\n\r\n",
    ]
    shutil.copytree(f"{archive.folder}/warc", tmp_path / "warc")
    (tmp_path / "warc" / "old crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, legacy_records))
    )
    scanned_archive = WarcArchive(archive.spark, str(tmp_path))
    scanned_archive.index_files()

    assert collect_sorted_rows(scanned_archive.read_domain("example.org")) == [
        (None, "http://old.example.org/", "response", None, b"hi"),
        *collect_sorted_rows(archive.read_domain("example.org")),
    ]


def test_scan_finds_members_of_any_size_and_rejects_truncated_file(spark, tmp_path):
    member_store = GzipMemberStore(spark, str(tmp_path))
    members = [b"", random.randbytes(100_000), b"end"]
    filename, offsets = member_store.write(members, ".gz")
    byte_ranges = ((start, end - start) for start, end in pairwise(offsets))
    assert list(member_store.scan(filename)) == [
        (*byte_range, member) for byte_range, member in zip(byte_ranges, members)
    ]

    (tmp_path / "cut.gz").write_bytes((tmp_path / filename).read_bytes()[:-3])
    with pytest.raises(EOFError):
        list(member_store.scan("cut.gz"))


def test_index_directory_stores_first_key_of_each_sorted_block(archive):
    member_store = GzipMemberStore(archive.spark, f"{archive.folder}/index")
    parts = sorted(
        archive.spark.read.parquet(f"{archive.folder}/index/parts").collect()
    )
    keys = []
    for part in parts:
        for first_key, *byte_range in json.loads(
            member_store.read(part.directory, 0, part.directory_bytes)
        ):
            block_keys = re.findall(
                r"(?m)^[^ ]+(?= )", member_store.read(part.blocks, *byte_range).decode()
            )
            assert block_keys[0] == first_key and len(block_keys) <= 4
            keys += block_keys

    assert keys == sorted(keys) and len(keys) == len(PAGES)
    assert (
        sum(part.first_key <= "org,example,hot)/" <= part.last_key for part in parts)
        > 2
    )


def test_member_write_is_idempotent_on_task_retry(spark, tmp_path):
    member_store = GzipMemberStore(spark, str(tmp_path))
    assert member_store.write([b"a", b"bc"], ".gz") == member_store.write(
        [b"a", b"bc"], ".gz"
    )
    assert len(list(tmp_path.iterdir())) == 1


def test_duplicate_rows_and_null_ids_each_get_a_record(spark, tmp_path):
    rows = [(page_id, "a.org", "x" * 100) for page_id in (None, 1, 1, 2)]
    rows += [(None, None, "y" * 100)] * 2
    pages_df = make_df(spark, SCHEMAS["pages"], rows)
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(pages_df)
    assert collect_sorted_rows(archive.read(pages_df), "page_id", "refers_to") == [
        *[(None, None)] * 2,
        (None, 1),
        *[(1, None)] * 2,
        (2, 1),
    ]


@pytest.mark.parametrize("rows", [None, PAGES, []], ids=["samples", "awkward", "empty"])
def test_archived_pages_matches_reference_sql(shuffling, samples, tmp_path, rows):
    pages_df = (
        samples.pages if rows is None else make_df(shuffling, SCHEMAS["pages"], rows)
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
        expected = conn.sql(plain_sql.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archived_pages(shuffling, str(tmp_path)), expected)
