"""Read WARC archives as DataFrames and write web pages to them, storing duplicate payloads as revisit records."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewright.llm.documents import get_clean_text
from wagewright.llm.tasks import (
    Batches,
    map_batches,
    prepare_session,
    slice_text_batches,
)
from wagewright.llm.warc_records import compress_record, encode_record
from wagewright.llm.warc_source import WarcDataSource
from wagewright.operators.joins import broadcast_if_small
from wagewright.schema import quote
from wagewright.sources.folders import create_folder, get_folder_uri, stage
from wagewright.sources.task_files import resolve_filesystem

PAGE_ID_HEADER = "Page-ID"
MAX_FILE_BYTES = 1024**3
COMPRESSION_LEVEL = 1

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_IN_PROGRESS_SUFFIX = ".open"
# Spark's base-32 alphabet, followed by the RFC 4648 alphabet.
_BASE32_ALPHABETS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    extra_headers: Sequence[str] = (),
) -> DataFrame:
    """Read the records matching ``where`` from a WARC file, or from all WARC files under a folder.

    Predicates on header columns are evaluated before the payload is read; see ``warc_source`` for the columns and
    options. Missing headers are null, and a folder with no archives gives an empty DataFrame. A corrupt file
    raises an error that includes its path. Enables filter pushdown for Python data sources in the session.
    """
    prepare_session(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    options = {
        "extra_headers": ",".join(extra_headers),
        "min_partitions": spark.sparkContext.defaultParallelism,
    }
    records = spark.read.load(
        get_folder_uri(spark, path), WarcDataSource.name(), payloads=payloads, **options
    )
    # Spark 4.1 applies the most recently pushed filters to every scan of a loaded Python data source. This
    # non-deterministic filter blocks any further pushdown, so the DataFrame is safe to reuse.
    return records.filter(where).filter(F.spark_partition_id() >= 0)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compression_level: int | None = COMPRESSION_LEVEL,
    max_file_bytes: int = MAX_FILE_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Append archives to ``folder``, with one record per row of ``pages`` and the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by id, then URL (nulls last) is
    written as a ``response``. The rest, including duplicate rows, become ``revisit`` records that refer to it. Null
    HTML is written as empty, and a null URL or id omits that header. A ``compression_level`` of None disables gzip.

    Only digests are shuffled to find the revisits. Files are renamed to their final names after all tasks
    succeed, so output from failed attempts is never read.
    """
    html = get_clean_text(pages, html_column)
    captures = pages.select(
        pages[quote(id_column)].cast("bigint").alias("page_id"),
        F.make_valid_utf8(pages[quote(url_column)]).alias("url"),
        html.alias("text"),
        F.octet_length(html).alias("size"),
        F.sha1(html).alias("digest"),
    )
    # Records that revisits may refer to get an id that is deterministic within this write.
    derived_id = F.md5(
        F.to_json(F.struct(F.lit(uuid.uuid4().hex), "page_id", "url", "digest"))
    )
    captures = captures.withColumn(
        "record_id", F.when(F.col("size") >= min_revisit_bytes, derived_id)
    )

    revisits = stage(
        _find_revisits(captures.filter("record_id IS NOT NULL").drop("text")),
        "revisits",
    )
    records = _select_responses(captures, revisits).unionByName(
        revisits.drop("record_id"), allowMissingColumns=True
    )
    records = records.withColumns(
        {
            "digest": hex_to_base32(F.col("digest")),
            "text": F.coalesce("text", F.lit("")),
        }
    )
    _write_archives(
        records,
        create_folder(pages.sparkSession, folder),
        compression_level,
        max_file_bytes,
    )


def hex_to_base32(digest: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to the uppercase base-32 form used in WARC headers."""

    def convert(hex_digest: Column) -> Column:
        groups = [
            F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return F.translate(F.concat(*groups), *_BASE32_ALPHABETS)

    # Bind the digest to a lambda argument so it is evaluated once instead of once per group of digits.
    return F.transform(F.array(digest), convert)[0]


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return all captures except the first per digest, each with the record id and URL of that first capture.

    Captures are staged with a unique row id so that identical rows can be distinguished without co-locating them.
    """
    numbered_captures = stage(
        captures.withColumn("serial", F.monotonically_increasing_id()), "captures"
    )
    first_capture = F.expr(
        "min(struct(isnull(page_id), page_id, isnull(url), url, record_id, serial)) AS first"
    )
    duplicate_digests = (
        numbered_captures.groupBy("digest")
        .agg(first_capture, F.count("*").alias("captures"))
        .filter("captures > 1")
    )
    first_capture_exprs = [
        "first.record_id AS refers_to",
        "first.url AS first_url",
        "first.serial AS first_serial",
    ]
    originals = stage(
        duplicate_digests.selectExpr("digest", *first_capture_exprs),
        "repeated-payloads",
    )
    return (
        numbered_captures.join(originals, "digest")
        .filter("serial != first_serial")
        .drop("serial", "first_serial")
    )


def _select_responses(captures: DataFrame, revisits: DataFrame) -> DataFrame:
    """Return the non-revisit captures, plus one row per set of duplicates whose revisits refer to their own id."""
    responses = captures.join(
        broadcast_if_small(revisits.select("record_id").distinct()),
        "record_id",
        "left_anti",
    )
    self_referencing_ids = revisits.filter("record_id = refers_to").select("record_id")
    if self_referencing_ids.isEmpty():
        return responses
    return responses.unionByName(
        captures.join(
            self_referencing_ids.distinct(), "record_id", "left_semi"
        ).distinct()
    )


def _write_archives(
    records: DataFrame, uri: str, compression_level: int | None, max_file_bytes: int
) -> None:
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    suffix = ".warc" if compression_level is None else ".warc.gz"

    def write_files(batches: Batches) -> Batches:
        encoded = (
            _encode(row, date)
            for batch in slice_text_batches(batches)
            for row in batch.to_pylist()
        )
        if compression_level is not None:
            encoded = (compress_record(record, compression_level) for record in encoded)
        for first_record in encoded:
            name = f"pages-{uuid.uuid4().hex}{suffix}"
            _write_file(
                uri,
                name + _IN_PROGRESS_SUFFIX,
                chain([first_record], encoded),
                max_file_bytes,
            )
            yield pa.record_batch({"name": [name]})

    def commit_files(batches: Batches) -> Batches:
        file_system, root = resolve_filesystem(uri)
        for batch in batches:
            for name in batch["name"].to_pylist():
                if not file_system.get_file_info(f"{root}/{name}").is_file:
                    file_system.move(
                        f"{root}/{name}{_IN_PROGRESS_SUFFIX}", f"{root}/{name}"
                    )
            yield batch

    written_files = stage(
        map_batches(records, write_files, "name string"), "archive-names"
    )
    map_batches(written_files, commit_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def _write_file(uri: str, name: str, records: Iterable[bytes], max_bytes: int) -> None:
    """Write records until the iterable is exhausted or the file reaches ``max_bytes``."""
    file_system, root = resolve_filesystem(uri)
    with file_system.open_output_stream(
        f"{root}/{name}", compression=None, buffer_size=1024 * 1024
    ) as stream:
        for record in records:
            stream.write(record)
            if stream.tell() >= max_bytes:
                return


def _encode(row: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": _record_urn(row["record_id"] or uuid.uuid4().hex),
        "WARC-Date": date,
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        PAGE_ID_HEADER: row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if row["refers_to"]:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_urn(row["refers_to"]),
            "WARC-Refers-To-Target-URI": row["first_url"],
            "WARC-Refers-To-Date": date,
        }
    return encode_record(
        headers, (_HTTP_HEADER_TEMPLATE.format(row["size"]) + row["text"]).encode()
    )


def _record_urn(hex_id: str) -> str:
    return f"<{uuid.UUID(hex_id).urn}>"
