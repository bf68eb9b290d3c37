"""A keyed, merge-on-read Parquet table whose versions are stored as immutable folders."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagewright.sources.bucketed import (
    get_default_num_buckets,
    read_bucketed,
    write_bucketed,
)
from wagewright.sources.exports import write_parquet
from wagewright.sources.folders import (
    list_committed_subfolders,
    join_path,
    read_small_file,
    write_small_file,
)

# Layer kinds, in increasing order of precedence within a version.
_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"
# Metadata columns stored with every row. The key is a struct, which makes a plain equi-join null-safe.
_KEY, _VERSION = "_key", "_version"


class _TableVersion(NamedTuple):
    version: int
    kind: str
    buckets: int

    @property
    def name(self) -> str:
        return f"{self.version:010d}-{self.kind}-{self.buckets}"


class VersionedTable:
    """A table with one row per ``key``, stored in layers: a base snapshot plus deltas from later versions.

    An upsert writes only the changed rows, to a new folder such as ``0000000007-changes-200``. A folder is
    committed once its ``_SUCCESS`` marker exists, so readers see the last committed version even if a writer
    fails. Every ``max_changes`` upserts, the deltas are compacted into one folder. The snapshot is rewritten
    only once they reach half its row count, so write cost scales with the volume of changes.
    Superseded folders are left for a retention policy to remove.

    All folders are bucketed identically by the key, so reads and lookups do not shuffle the stored rows.
    Small tables, such as reports, are faster with ``bucketed=False``. Concurrent writers are not supported.
    """

    # Reserved name of the column added by ``keyed``.
    KEY = _KEY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        max_changes: int = 16,
        bucketed: bool = True,
    ):
        self._spark = spark
        self._folder = folder
        self._key = list(key)
        self._max_changes = max_changes
        self._bucketed = bucketed

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((layer.version for layer in self._all_layers()), default=-1)

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Upsert ``df``, which must have at most one row per key, as ``version`` (by default the next one).

        Replaying the latest version does not write ``df`` and returns False. Raises ValueError if the column
        names or types differ from the stored schema, because the write would make the table unreadable.
        """
        existing_layers = self._layers()
        if not existing_layers:
            return self.replace(df, version)
        _require_same_columns(self._stored_schema(existing_layers[0]), df.schema)
        written = self._add_version(df, version, _CHANGES, existing_layers[0].buckets)
        if len(layers := self._layers()) > self._max_changes:
            self._compact(layers)
        return written

    def replace(self, df: DataFrame, version: int | None = None) -> bool:
        """Overwrite the whole table with ``df``. Versioning works as in ``upsert``."""
        return self._add_version(df, version, _SNAPSHOT, self._wanted_buckets())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (by default the latest). Raises FileNotFoundError if none is committed."""
        layers = self._layers(version)
        if not layers:
            raise FileNotFoundError(
                f"No complete version of the table in {self._folder}"
            )
        return self._merge(layers).drop(_KEY, _VERSION)

    def written_as(self, version: int) -> DataFrame:
        """Return the rows originally written in ``version``."""
        original_layer = next(
            layer for layer in self._all_layers() if layer.version == version
        )
        return self._scan([original_layer]).drop(_KEY, _VERSION)

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add ``KEY``, the table's bucket column.

        ``look_up`` and ``upsert`` preserve it, so data already partitioned by it is not shuffled again.
        """
        # Cast to the type it will be read back as: a cast in the join would hide that both sides are co-partitioned.
        return df.withColumn(
            _KEY, F.struct(*self._key).cast(df.select(*self._key).schema.toNullable())
        )

    def look_up(
        self, df: DataFrame, value_column: Column, version: int | None = None
    ) -> DataFrame:
        """Left join the named ``value_column`` from the stored rows. ``df`` must have at most one row per key."""
        layers = self._layers(version)
        stored_df = self._scan(layers).select(_KEY, _VERSION, value_column)
        joined_df = (
            self._keyed(df)
            .join(
                _get_latest_records(stored_df) if len(layers) > 1 else stored_df,
                _KEY,
                "left",
            )
            .drop(_VERSION)
        )
        return joined_df if _KEY in df.columns else joined_df.drop(_KEY)

    def absent(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table as of ``version``."""
        layers = self._layers(version)
        return (
            self._keyed(df).join(self._scan(layers), _KEY, "left_anti").drop(_KEY)
            if layers
            else df
        )

    def _merge(self, layers: list[_TableVersion]) -> DataFrame:
        snapshot_df = self._scan(layers[:1])
        if len(layers) == 1:
            return snapshot_df
        changes_df = self._scan(layers[1:])
        unchanged_df = snapshot_df.join(changes_df.select(_KEY), _KEY, "left_anti")
        return unchanged_df.unionByName(
            _get_latest_records(changes_df) if len(layers) > 2 else changes_df
        )

    def _compact(self, layers: list[_TableVersion]) -> None:
        snapshot = layers[0]
        changes_df = _get_latest_records(self._scan(layers[1:]))
        if 2 * changes_df.count() < self._scan([snapshot]).count():
            self._write(
                changes_df, _TableVersion(layers[-1].version, _MERGED, snapshot.buckets)
            )
        else:
            num_buckets = max(snapshot.buckets, self._wanted_buckets())
            self._write(
                self._merge(layers),
                _TableVersion(layers[-1].version, _SNAPSHOT, num_buckets),
            )

    def _add_version(
        self, df: DataFrame, version: int | None, kind: str, num_buckets: int
    ) -> bool:
        latest = self.latest_version()
        version = latest + 1 if version is None else version
        if version < latest:
            raise ValueError(
                f"The table in {self._folder} is already past version {version}"
            )
        if version > latest:
            versioned_df = self._keyed(df).withColumn(
                _VERSION, F.lit(version).cast("bigint")
            )
            self._write(versioned_df, _TableVersion(version, kind, num_buckets))
        return version > latest

    def _write(self, df: DataFrame, layer: _TableVersion) -> None:
        # Store the schema separately, because an empty bucketed folder has no data file to infer it from.
        write_small_file(
            self._spark, f"{self._path(layer)}.schema", df.schema.json().encode()
        )
        if layer.buckets:
            write_bucketed(df, self._path(layer), _KEY, layer.buckets)
        else:
            write_parquet(df, self._path(layer))

    def _scan(self, layers: list[_TableVersion]) -> DataFrame:
        schema = self._stored_schema(layers[0])
        num_buckets = layers[0].buckets
        if num_buckets:
            return read_bucketed(
                self._spark,
                self._folder,
                [layer.name for layer in layers],
                schema,
                _KEY,
                num_buckets,
            )
        return self._spark.read.schema(schema).parquet(*map(self._path, layers))

    def _all_layers(self) -> list[_TableVersion]:
        pattern = re.compile(rf"(\d+)-({_CHANGES}|{_MERGED}|{_SNAPSHOT})-(\d+)")
        matches = filter(
            None,
            map(
                pattern.fullmatch, list_committed_subfolders(self._spark, self._folder)
            ),
        )
        return [
            _TableVersion(int(match[1]), match[2], int(match[3])) for match in matches
        ]

    def _layers(self, version: int | None = None) -> list[_TableVersion]:
        """Return the layers that make up ``version``: its latest snapshot and any deltas not yet superseded."""
        layers = []
        for layer in self._all_layers():
            if version is None or layer.version <= version:
                retained_layers = {
                    _CHANGES: layers,
                    _MERGED: layers[:1],
                    _SNAPSHOT: [],
                }[layer.kind]
                layers = [*retained_layers, layer]
        return layers

    def _stored_schema(self, layer: _TableVersion) -> StructType:
        return StructType.fromJson(
            json.loads(read_small_file(self._spark, f"{self._path(layer)}.schema"))
        )

    def _wanted_buckets(self) -> int:
        return get_default_num_buckets(self._spark) if self._bucketed else 0

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df if _KEY in df.columns else self.keyed(df)

    def _path(self, layer: _TableVersion) -> str:
        return join_path(self._folder, layer.name)


def _get_latest_records(df: DataFrame) -> DataFrame:
    latest_first_window = Window.partitionBy(_KEY).orderBy(F.desc(_VERSION))
    return (
        df.withColumn("_age", F.row_number().over(latest_first_window))
        .filter("_age = 1")
        .drop("_age")
    )


def _require_same_columns(
    stored_schema: StructType, incoming_schema: StructType
) -> None:
    def get_field_signatures(schema: StructType) -> set[str]:
        return {
            field.simpleString().lower()
            for field in schema
            if field.name not in (_KEY, _VERSION)
        }

    if mismatched_fields := get_field_signatures(stored_schema) ^ get_field_signatures(
        incoming_schema
    ):
        raise ValueError(
            f"The rows and the stored table differ in: {', '.join(sorted(mismatched_fields))}"
        )
