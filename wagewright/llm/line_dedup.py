"""Cross-document line deduplication, backed by an index that supports incremental upserts and deletes.

Texts are split on ``\\n``. A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z
lowercased, stored as a 128-bit XXH3 hash. A key that meets the minimum length and document count is a
*duplicate*: its lines are kept in the document with the smallest id (its owner) and dropped from all others.

The index never stores or modifies a text, so deleting a document reverses its effect: ownership of its lines
passes to the next document that contains them, and lines that are no longer duplicates are restored.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wagewright.llm.cuckoo import CuckooFilter, FilterFullError
from wagewright.llm.documents import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    get_clean_text,
)
from wagewright.llm.tasks import (
    Batches,
    map_batches,
    prepare_session,
    slice_text_batches,
)
from wagewright.operators.joins import broadcast_if_small, null_safe_join
from wagewright.schema import quote, require_columns
from wagewright.sources.folders import join_path, stage
from wagewright.sources.tables import create_dataframe

MIN_CHARS = 10
MIN_DOCS = 2
SHARD_KEYS = 500_000

_KEY_COLUMNS = ["high", "low"]
_TABLES = ("references", "counts", "filters")
_SETTINGS = ("min_chars", "min_docs", "shard_keys", "shards")
_FILTER_SCHEMA = "shard bigint, slots binary"
_PROBE_ROWS = (1_000, 500_000)


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index. ``insert`` and ``delete`` return a new snapshot; this one stays valid.

    * ``references``: the ``line_numbers`` where each key occurs in each document.
    * ``counts``: the exact document count and the ``owner`` of each key.
    * ``filters``: one cuckoo filter of duplicate keys per shard. Only lines that pass the filter are looked
      up in ``counts``.

    An update writes the new references, the changed counts and the filters. Call ``save`` every few updates
    to compact them back into plain tables.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int
    min_docs: int
    shard_keys: int
    shards: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_chars: int = MIN_CHARS,
        min_docs: int = MIN_DOCS,
        shard_keys: int = SHARD_KEYS,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> LineIndex:
        """Index ``docs``. Duplicates are keys of at least ``min_chars`` code points in at least ``min_docs`` documents.

        Rows with the same id count as one document. So do rows with a null id, which sort last.
        Each filter is built for at most roughly ``shard_keys`` keys.
        """
        references = _build_line_references(
            select_keyed_texts(docs, id_column, text_column), min_chars
        )
        counts = stage(_count_docs_per_key(references), "line-counts")
        duplicate_keys = counts.filter(F.col("n_docs") >= min_docs)
        num_shards = _compute_num_shards(duplicate_keys, shard_keys)
        filters = stage(
            _build_filters(_assign_shards(duplicate_keys, num_shards)), "line-filters"
        )
        return cls(
            references, counts, filters, min_chars, min_docs, shard_keys, num_shards
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load a snapshot written by ``save``."""
        settings = spark.read.parquet(join_path(folder, "settings")).first()
        return cls(
            *[spark.read.parquet(join_path(folder, name)) for name in _TABLES],
            **settings.asDict(),
        )

    def save(self, folder: str) -> LineIndex:
        """Write this snapshot to a new folder and return it reloaded. An interrupted save cannot be loaded."""
        spark = self.counts.sparkSession
        for name in _TABLES:
            getattr(self, name).write.parquet(join_path(folder, name))
        values = [getattr(self, name) for name in _SETTINGS]
        schema = ", ".join(f"{name} int" for name in _SETTINGS)
        create_dataframe(spark, [values], schema).write.parquet(
            join_path(folder, "settings")
        )
        return self.load(spark, folder)

    def insert(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> LineIndex:
        """Upsert documents by id. Existing versions are replaced, so the operation is idempotent."""
        texts = select_keyed_texts(docs, id_column, text_column)
        return self._exchange(
            texts.select("doc_id"), _build_line_references(texts, self.min_chars)
        )

    def delete(self, docs: DataFrame, id_column: str = "doc_id") -> LineIndex:
        """Remove documents by id; their texts are not needed. Unknown ids are ignored."""
        ids = docs.select(docs[quote(id_column)].cast("bigint").alias("doc_id"))
        return self._exchange(ids, self.references.filter("false"))

    def dropped_lines(self) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and zero-based ``line_numbers`` for each indexed text with lines to drop."""
        owners = self._repeated().select(*_KEY_COLUMNS, "owner")
        duplicate_refs = (
            self._admitted().join(owners, _KEY_COLUMNS).filter("NOT doc_id <=> owner")
        )
        line_numbers = F.array_sort(F.flatten(F.collect_set("line_numbers")))
        return duplicate_refs.groupBy(*ROW_KEY).agg(line_numbers.alias("line_numbers"))

    def report(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, the original ``n_lines``, ``n_dropped`` and the deduplicated ``text`` per input row.

        A null or empty text counts as one empty line. No lines are dropped from texts that are not in the index.
        """
        dropped = stage(self.dropped_lines(), "dropped-lines")
        text = get_clean_text(docs, text_column)
        return join_results(docs, dropped, "left", id_column, text_column).select(
            docs[quote(id_column)].cast("bigint").alias("doc_id"),
            (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1)
            .cast("bigint")
            .alias("n_lines"),
            F.coalesce(F.array_size(dropped["line_numbers"]), F.lit(0))
            .cast("bigint")
            .alias("n_dropped"),
            F.coalesce(_remove_lines(text, dropped["line_numbers"]), text).alias(
                "text"
            ),
        )

    def apply(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Remove duplicate lines from the texts in ``docs``, keeping all rows and columns. Null texts stay null."""
        (text_column,) = require_columns(docs, text_column)
        dropped = stage(self.dropped_lines(), "dropped-lines")
        columns = {name: docs[quote(name)] for name in docs.columns}
        deduplicated_text = _remove_lines(
            get_clean_text(docs, text_column), dropped["line_numbers"]
        )
        columns[text_column] = F.coalesce(
            deduplicated_text, columns[text_column]
        ).alias(text_column)
        return join_results(docs, dropped, "left", id_column, text_column).select(
            *columns.values()
        )

    def _repeated(self) -> DataFrame:
        return self.counts.filter(F.col("n_docs") >= self.min_docs)

    def _admitted(self) -> DataFrame:
        """Return references that pass their shard's filter. Skewed shards are salted, replicating their filters."""
        references = _assign_shards(self.references, self.shards)
        rows_per_group = int(np.clip(references.count() / self.shards, *_PROBE_ROWS))
        salt_counts = references.groupBy("shard").agg(
            F.ceil(F.count("*") / rows_per_group).alias("salts")
        )
        salts = broadcast_if_small(stage(salt_counts, "shard-loads"))
        columns = self.references.columns
        hash_salt = "pmod(xxhash64(doc_id, low), salts) AS salt"
        explode_salts = "explode(sequence(0L, salts - 1)) AS salt"
        probes = references.join(salts, "shard").selectExpr(
            "shard", hash_salt, *columns
        )
        filters = self.filters.join(salts, "shard").selectExpr(
            "shard", explode_salts, "slots"
        )

        def probe_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
            if not stored.num_rows:
                return lines.select(columns).slice(0, 0)
            is_candidate = CuckooFilter(stored["slots"][0].as_py()).contains(
                lines["low"].to_numpy()
            )
            return lines.select(columns).filter(is_candidate)

        prepare_session(references.sparkSession)
        cogrouped = probes.groupBy("shard", "salt").cogroup(
            filters.groupBy("shard", "salt")
        )
        return cogrouped.applyInArrow(probe_filter, self.references.schema)

    def _exchange(self, deleted_ids: DataFrame, added_refs: DataFrame) -> LineIndex:
        """Return a new snapshot with the references of ``deleted_ids`` removed and ``added_refs`` inserted."""
        deleted_ids = broadcast_if_small(
            stage(deleted_ids.distinct(), "leaving-documents")
        )
        removed_refs = null_safe_join(
            self.references, deleted_ids, ["doc_id"], "left_semi"
        )
        remaining_refs = null_safe_join(
            self.references, deleted_ids, ["doc_id"], "left_anti"
        )
        decrements = _count_docs_per_key(removed_refs).selectExpr(
            *_KEY_COLUMNS, "-n_docs AS n_docs"
        )
        deltas = stage(
            _count_docs_per_key(added_refs).unionByName(
                decrements, allowMissingColumns=True
            ),
            "line-deltas",
        )
        affected_keys = broadcast_if_small(deltas.select(*_KEY_COLUMNS))
        old_counts = stage(
            self.counts.join(affected_keys, _KEY_COLUMNS, "left_semi"), "touched-counts"
        )

        # Only keys whose owner is deleted need to search the remaining references for a new owner.
        owners = old_counts.selectExpr(*_KEY_COLUMNS, "owner AS doc_id")
        orphaned_keys = broadcast_if_small(
            null_safe_join(owners, deleted_ids, ["doc_id"], "left_semi").select(
                *_KEY_COLUMNS
            )
        )
        replacements = remaining_refs.join(
            orphaned_keys, _KEY_COLUMNS, "left_semi"
        ).select(*_KEY_COLUMNS, "doc_id")
        candidates = (
            null_safe_join(owners, deleted_ids, ["doc_id"], "left_anti")
            .union(replacements)
            .toDF(*_KEY_COLUMNS, "owner")
        )

        partials = old_counts.selectExpr(*_KEY_COLUMNS, "n_docs", "n_docs AS n_before")
        partials = partials.unionByName(deltas, allowMissingColumns=True).unionByName(
            candidates, allowMissingColumns=True
        )
        agg_exprs = [
            "sum(n_docs) AS n_docs",
            "min(owner) AS owner",
            "coalesce(sum(n_before), 0) AS n_before",
        ]
        new_counts = stage(
            partials.groupBy(*_KEY_COLUMNS).agg(*map(F.expr, agg_exprs)),
            "changed-counts",
        )
        counts = self.counts.join(affected_keys, _KEY_COLUMNS, "left_anti").unionByName(
            new_counts.filter("n_docs > 0").drop("n_before")
        )
        return replace(
            self, references=remaining_refs.unionByName(added_refs), counts=counts
        )._update_filters(new_counts)

    def _update_filters(self, changed_counts: DataFrame) -> LineIndex:
        """Insert keys that became duplicates into the filters and delete keys that no longer are.

        A filter that overflows is rebuilt from the exact counts. All filters are rebuilt when the required
        number of shards exceeds twice the current number.
        """
        num_shards = _compute_num_shards(self._repeated(), self.shard_keys)
        if num_shards > 2 * self.shards:
            filters = stage(
                _build_filters(_assign_shards(self._repeated(), num_shards)),
                "line-filters",
            )
            return replace(self, filters=filters, shards=num_shards)

        is_duplicate = F.col("n_docs") >= self.min_docs
        was_duplicate = F.col("n_before") >= self.min_docs
        changed_keys = _assign_shards(
            changed_counts.filter(is_duplicate != was_duplicate), self.shards
        )
        changes = changed_keys.select("shard", "low", is_duplicate.alias("entering"))
        prepare_session(changed_counts.sparkSession)
        cogrouped = changes.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        updated = stage(
            cogrouped.applyInArrow(_update_filter, _FILTER_SCHEMA), "line-filters"
        )
        full_shards = updated.filter("slots IS NULL").select("shard")
        if full_shards.isEmpty():
            return replace(self, filters=updated)
        keys = _assign_shards(self._repeated(), self.shards).join(
            broadcast_if_small(full_shards), "shard", "left_semi"
        )
        rebuilt = stage(_build_filters(keys), "line-filters")
        return replace(
            self, filters=updated.filter("slots IS NOT NULL").unionByName(rebuilt)
        )


def _build_line_references(texts: DataFrame, min_chars: int) -> DataFrame:
    def extract_keys(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            key_maps = [
                _line_numbers_by_key(text.as_buffer().to_pybytes(), min_chars)
                for text in batch["text"]
            ]
            rows = batch.select(ROW_KEY).take(
                np.repeat(np.arange(len(batch)), [len(keys) for keys in key_maps])
            )
            digests = np.frombuffer(
                b"".join(xxh3_128_digest(key) for keys in key_maps for key in keys),
                "<i8",
            )
            line_numbers = pa.array(
                [numbers for keys in key_maps for numbers in keys.values()],
                pa.list_(pa.int32()),
            )
            columns = [
                pa.array(digests[::2]),
                pa.array(digests[1::2]),
                *rows.columns,
                line_numbers,
            ]
            yield pa.record_batch(columns, [*_KEY_COLUMNS, *ROW_KEY, "line_numbers"])

    schema = "high bigint, low bigint, doc_id bigint, text_hash bigint, line_numbers array<int>"
    return stage(map_batches(texts, extract_keys, schema), "line-references")


def _line_numbers_by_key(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    line_numbers = defaultdict(list)
    for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
        # A UTF-8 code point is at most four bytes, so only short keys need decoding.
        if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
            line_numbers[key].append(line_number)
    return line_numbers


def _count_docs_per_key(references: DataFrame) -> DataFrame:
    key_doc_pairs = references.select(*_KEY_COLUMNS, "doc_id").distinct()
    return key_doc_pairs.groupBy(*_KEY_COLUMNS).agg(
        F.count("*").alias("n_docs"), F.min("doc_id").alias("owner")
    )


def _compute_num_shards(keys: DataFrame, shard_keys: int) -> int:
    return max(
        math.ceil(keys.count() / shard_keys),
        int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _assign_shards(keys: DataFrame, num_shards: int) -> DataFrame:
    return keys.withColumn("shard", F.pmod("high", F.lit(num_shards)))


def _build_filters(keys: DataFrame) -> DataFrame:
    prepare_session(keys.sparkSession)
    return (
        keys.select("shard", "low")
        .groupBy("shard")
        .applyInArrow(_build_filter, _FILTER_SCHEMA)
    )


def _build_filter(keys: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "slots": [CuckooFilter.of(keys["low"].to_numpy()).to_bytes()],
        }
    )


def _update_filter(changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply ``changes`` to one shard's filter. The returned ``slots`` value is null if the filter overflows."""
    if not stored.num_rows:
        return _build_filter(changes)
    hashes = changes["low"].to_numpy()
    is_insert = changes["entering"].to_numpy()
    cuckoo_filter = CuckooFilter(stored["slots"][0].as_py())
    cuckoo_filter.delete(hashes[~is_insert])
    try:
        cuckoo_filter.insert(hashes[is_insert])
    except FilterFullError:
        return pa.table({"shard": stored["shard"], "slots": pa.nulls(1, pa.binary())})
    return pa.table({"shard": stored["shard"], "slots": [cuckoo_filter.to_bytes()]})


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from ``text``. Return null if ``line_numbers`` is null."""

    def concat_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws("\n", F.transform(kept_indices, lambda i: lines[i]))

    # Bind the split text to a lambda argument so it is evaluated once rather than once per line.
    return F.when(
        line_numbers.isNotNull(),
        F.transform(F.array(F.split(text, "\n")), concat_kept_lines)[0],
    )
