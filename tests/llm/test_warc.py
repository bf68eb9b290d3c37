"""Tests for reading and writing WARC files. All pages and archives, including the corrupted ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import re
from collections import Counter

import pytest
from pyspark.sql.datasource import EqualTo, IsNull, Not

from tests.comparing import assert_same_rows
from tests.llm.made_up import documents
from wagewright.llm import queries
from wagewright.llm.warc import PAGE_ID_HEADER, read_warc, write_warc
from wagewright.llm.warc_records import (
    MalformedArchive,
    compress_record,
    decode_http,
    encode_record,
    read_records,
)
from wagewright.llm.warc_source import WarcReader
from wagewright.sources.tables import read_table

PAGE_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 9\r\n\r\n",
    random.Random(1).randbytes(100_000),
    b"\r\n\r\n",
    b"a" * 9000,
]
RECORDS = [
    encode_record({"WARC-Type": "resource", "Number": i}, block)
    for i, block in enumerate(BLOCKS * 2)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "members with lengths": b"".join(compress_record(record, 1) for record in RECORDS),
    "members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def compute_payload_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_blocks(archive, header_filter=lambda headers: True):
    return [
        block
        for _, block in read_records(
            io.BufferedReader(io.BytesIO(archive)), header_filter
        )
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_and_filters_records_in_every_layout(layout):
    assert read_blocks(LAYOUTS[layout]) == BLOCKS * 2
    assert (
        read_blocks(LAYOUTS[layout], lambda headers: int(headers["number"]) % 2)
        == (BLOCKS * 2)[1::2]
    )
    for matches_filter in (True, False):
        with pytest.raises(MalformedArchive):
            read_blocks(LAYOUTS[layout][:50_000], lambda headers: matches_filter)


def test_skipped_block_is_not_decompressed():
    assert gzip.decompress(LAYOUTS["members with lengths"]) == LAYOUTS["plain"]
    corrupted = bytearray(LAYOUTS["members with lengths"])
    corrupted[30_000:90_000] = bytes(60_000)
    assert read_blocks(corrupted, lambda headers: headers["number"] != "2") == [
        *BLOCKS[:2],
        *BLOCKS[3:],
        *BLOCKS,
    ]


def test_decodes_chunked_and_gzipped_http_bodies():
    compressed = gzip.compress(b"<p>")
    http_head = b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    chunks = b"5;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    assert decode_http(http_head + chunks) == (404, b"<p>")
    assert decode_http(http_head + b"not chunked") == (404, b"not chunked")


def test_reader_packs_files_into_partitions_and_pushes_down_only_header_filters(
    tmp_path,
):
    for i, size in enumerate([90, 60, 30, 30, 30]):
        (tmp_path / f"{i}.warc").write_bytes(bytes(size))
    (tmp_path / "unfinished.warc.gz.open").write_bytes(bytes(10))
    reader = WarcReader({"path": tmp_path.as_uri(), "max_partition_bytes": "100"})
    assert [len(partition.paths) for partition in reader.partitions()] == [1, 2, 2]
    payload_filter = Not(IsNull(("payload",)))
    assert reader.pushFilters(
        [EqualTo(("record_type",), "response"), payload_filter]
    ) == [payload_filter]


def test_pushed_filters_match_spark_and_do_not_leak_across_queries(
    spark, tmp_path, capsys
):
    record_types = ("request", "response")
    uris = (None, "a", "b")
    headers = [
        {"WARC-Type": record_type, "WARC-Target-URI": uri}
        for record_type in record_types
        for uri in uris
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(encode_record(fields, b"x" * i) for i, fields in enumerate(headers))
    )
    records_df = read_warc(spark, str(tmp_path)).select(
        "record_type", "target_uri", "content_length"
    )
    in_memory_df = spark.createDataFrame(records_df.toArrow())
    for condition in [
        "record_type = 'response' AND target_uri NOT IN ('a', 'c')",
        "content_length BETWEEN 1 AND 3",
    ]:
        pushdown_df = read_warc(spark, str(tmp_path), condition).select(
            records_df.columns
        )
        assert_same_rows(pushdown_df, in_memory_df.filter(condition))
        pushdown_df.explain("formatted")
        assert re.search(r"PushedFilters: \[\w", capsys.readouterr().out)
    assert records_df.filter("target_uri = 'a'").count() == 2
    assert records_df.count() == 6
    union_df = records_df.filter("record_type = 'request'").union(
        records_df.filter("target_uri LIKE 'a%'")
    )
    assert sorted(row.content_length for row in union_df.collect()) == [0, 1, 1, 2, 4]


@pytest.mark.parametrize(
    ("min_revisit_bytes", "compression_level"), [(0, 1), (5, None)]
)
def test_edge_case_pages_are_archived_with_revisit_records(
    spark, tmp_path, min_revisit_bytes, compression_level
):
    html = "<p>é</p>\r\n\r\nWARC/1.1\r\n"
    long_html = "🌳" * 500_000
    rows = [
        (3, "http://a/", html),
        (2, None, html),
        (2, None, html),
        (None, "http://b/\r\nWARC-Type: x", html),
    ]
    rows += [(4, "http://c/", None), (5, "http://d/", ""), (6, "http://é/", long_html)]
    write_warc(
        documents(spark, rows, PAGE_SCHEMA),
        str(tmp_path),
        min_revisit_bytes,
        compression_level,
        max_file_bytes=900,
    )
    records = read_warc(spark, str(tmp_path), extra_headers=[PAGE_ID_HEADER]).collect()

    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == len(rows)
    empty_page_original_id = None if min_revisit_bytes else "4"
    expected = [
        ("3", "2", html),
        ("2", None, html),
        ("2", "2", html),
        (None, "2", html),
    ]
    expected += [
        ("4", None, ""),
        ("5", empty_page_original_id, ""),
        ("6", None, long_html),
    ]
    actual = []
    for record in records:
        original = (
            records_by_id[record.refers_to]
            if record.record_type == "revisit"
            else record
        )
        assert (
            record.payload_digest
            == f"sha1:{compute_payload_digest(original.payload.decode())}"
        )
        actual.append(
            (
                record.page_id,
                record.refers_to and original.page_id,
                original.payload.decode(),
            )
        )
    assert_same_rows(actual, expected)


def test_write_spreads_identical_rows_across_tasks(spark, tmp_path):
    pages_df = spark.range(0, 600, 1, 6).selectExpr(
        "7L AS page_id", "'http://a/' AS url", "'<p>again</p>' AS html"
    )
    write_warc(pages_df, str(tmp_path))
    records = read_warc(spark, str(tmp_path), payloads=False).collect()
    (response,) = [record for record in records if record.record_type == "response"]
    assert Counter(record.refers_to for record in records) == {
        None: 1,
        response.record_id: 599,
    }
    assert max(Counter(record.file for record in records).values()) <= 400


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(documents(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_query_returns_metadata_for_every_page(spark, tmp_path, small_data):
    rows = read_table(spark, small_data, "pages").collect()
    rows += [(1000 + page_id, url, html) for page_id, url, html in rows[:5]]
    documents(spark, rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    min_id_by_html = {html: page_id for page_id, _, html in sorted(rows, reverse=True)}
    revisit_info = {
        page_id: (
            ("response", None)
            if min_id_by_html[html] == page_id
            else ("revisit", min_id_by_html[html])
        )
        for page_id, _, html in rows
    }
    expected = [
        (
            page_id,
            len(html.encode()),
            compute_payload_digest(html),
            *revisit_info[page_id],
        )
        for page_id, _, html in rows
    ]
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)
