"""The ``warc`` data source: one row per record, with header predicates applied before any block is read.

Options, in addition to the file or folder path:

* ``payloads``: ``false`` skips all blocks and leaves ``http_status`` and ``payload`` null.
* ``extra_headers``: comma-separated names of headers to expose as columns. ``WARC-IP-Address`` becomes
  ``warc_ip_address``. Predicates on these columns are also pushed down.
* ``max_partition_bytes`` and ``min_partitions``: control how files are packed into partitions. Files are never split.

Spark imports this module in its query planning processes, so its own imports are kept minimal.
"""

from __future__ import annotations

import io
import operator
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api

from wagewright.llm.warc_records import (
    Headers,
    MalformedArchive,
    decode_http,
    read_records,
)
from wagewright.sources.task_files import resolve_filesystem

# Maps each header column that is always in the schema to its source header.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
    "content_length": "content-length",
}
MAX_PARTITION_BYTES = 128 * 1024 * 1024

_NON_HEADER_COLUMNS = ("headers", "file", "http_status", "payload")
_COLUMN_TYPES = {
    "content_length": ("bigint", pa.int64()),
    "headers": ("map<string, string>", pa.map_(pa.string(), pa.string())),
    "http_status": ("int", pa.int32()),
    "payload": ("binary", pa.binary()),
}
_STRING_TYPE = ("string", pa.string())
_COMPARISON_OPERATORS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_BATCH_BYTES = 8 * 1024 * 1024
_BATCH_ROWS = 2_000


class WarcDataSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        names = [*_header_columns(self.options), *_NON_HEADER_COLUMNS]
        return ", ".join(
            f"`{name}` {_COLUMN_TYPES.get(name, _STRING_TYPE)[0]}" for name in names
        )

    def reader(self, schema: object) -> WarcReader:
        return WarcReader(self.options)


@dataclass
class FileGroup(api.InputPartition):
    paths: list[str]


class WarcReader(api.DataSourceReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        self._uri = options["path"]
        self._with_payloads = options.get("payloads", "true").lower() == "true"
        self._max_partition_bytes = int(
            options.get("max_partition_bytes", MAX_PARTITION_BYTES)
        )
        self._min_partitions = int(options.get("min_partitions", 1))
        self._header_columns = _header_columns(options)
        self._filters = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        """Push down supported filters on header columns and return the rest for Spark to evaluate."""
        self._filters = [
            condition for condition in filters if self._can_decide(condition)
        ]
        return [condition for condition in filters if not self._can_decide(condition)]

    def partitions(self) -> list[FileGroup]:
        """Bin-pack the ``.warc`` and ``.warc.gz`` files, largest first, into partitions of roughly equal size."""
        files = sorted(self._list_archives(), key=lambda file: (-file.size, file.path))
        target_bytes = min(
            self._max_partition_bytes,
            sum(file.size for file in files) / self._min_partitions,
        )
        groups, group_bytes = [FileGroup([])], 0
        for file in files:
            if group_bytes and group_bytes + file.size > target_bytes:
                groups.append(FileGroup([]))
                group_bytes = 0
            groups[-1].paths.append(file.path)
            group_bytes += file.size
        return groups

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        file_system, _ = resolve_filesystem(self._uri)
        rows, payload_bytes = [], 0
        for path in partition.paths:
            for row in self._read_file(file_system, path):
                rows.append(row)
                payload_bytes += len(row[-1] or b"")
                if payload_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                    yield self._to_batch(rows)
                    rows, payload_bytes = [], 0
        if rows:
            yield self._to_batch(rows)

    def _list_archives(self) -> list[fs.FileInfo]:
        file_system, root = resolve_filesystem(self._uri)
        if (root_info := file_system.get_file_info(root)).is_file:
            return [root_info]
        entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
        return [
            file
            for file in entries
            if file.is_file and file.base_name.lower().endswith((".warc", ".warc.gz"))
        ]

    def _read_file(self, file_system: fs.FileSystem, path: str) -> Iterator[tuple]:
        with io.BufferedReader(file_system.open_input_file(path), 256 * 1024) as file:
            try:
                for headers, block in read_records(
                    file, self._accepts, self._with_payloads
                ):
                    is_http = block is not None and headers.get(
                        "content-type", ""
                    ).startswith("application/http")
                    status, payload = decode_http(block) if is_http else (None, block)
                    values = [
                        self._value(headers, column) for column in self._header_columns
                    ]
                    yield *values, headers, path, status, payload
            except (MalformedArchive, zlib.error) as error:
                raise MalformedArchive(
                    f"{path}, near byte {file.tell()}: {error}"
                ) from error

    def _to_batch(self, rows: list[tuple]) -> pa.RecordBatch:
        columns = zip([*self._header_columns, *_NON_HEADER_COLUMNS], zip(*rows))
        return pa.record_batch(
            {
                name: pa.array(values, _COLUMN_TYPES.get(name, _STRING_TYPE)[1])
                for name, values in columns
            }
        )

    def _value(self, headers: Headers, column: str) -> str | int | None:
        value = headers.get(self._header_columns[column])
        return int(value) if column == "content_length" else value

    def _can_decide(self, condition: api.Filter) -> bool:
        if isinstance(condition, api.Not):
            return self._can_decide(condition.child)
        is_supported = isinstance(
            condition,
            (
                *_COMPARISON_OPERATORS,
                api.In,
                api.EqualNullSafe,
                api.IsNull,
                api.IsNotNull,
            ),
        )
        return (
            is_supported
            and len(condition.attribute) == 1
            and condition.attribute[0] in self._header_columns
        )

    def _accepts(self, headers: Headers) -> bool:
        return all(self._decide(condition, headers) for condition in self._filters)

    def _decide(self, condition: api.Filter, headers: Headers) -> bool | None:
        """Evaluate a filter using SQL three-valued logic, where a comparison with a missing header returns None."""
        if isinstance(condition, api.Not):
            child_result = self._decide(condition.child, headers)
            return None if child_result is None else not child_result
        value = self._value(headers, condition.attribute[0])
        if isinstance(condition, (api.IsNull, api.IsNotNull)):
            return (value is None) == isinstance(condition, api.IsNull)
        if isinstance(condition, api.EqualNullSafe):
            return value == condition.value
        if value is None or condition.value is None:
            return None
        if isinstance(condition, api.In):
            return value in condition.value or (
                None if None in condition.value else False
            )
        return _COMPARISON_OPERATORS[type(condition)](value, condition.value)


def _header_columns(options: Mapping[str, str]) -> dict[str, str]:
    extra_headers = [
        name.strip().lower()
        for name in options.get("extra_headers", "").split(",")
        if name.strip()
    ]
    return HEADER_COLUMNS | {name.replace("-", "_"): name for name in extra_headers}
