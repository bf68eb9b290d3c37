"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints within Hamming distance ``d`` differ by at most ``d // m`` bits in at least one of ``m`` segments.
Each segment indexes one hash table. A fingerprint probes the small Hamming ball around its segment value, and
candidates are verified on all 64 bits, so there are no false negatives. Two 32-bit segments keep buckets sparse
up to billions of documents, whereas four exact-match 16-bit bands would put 1/65,536 of the corpus in each bucket.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wagewright.llm.components import (
    MAX_EDGES_PER_TASK,
    assign_component_ids,
    find_local_components,
)
from wagewright.llm.documents import ROW_KEY, join_results, select_keyed_texts
from wagewright.llm.tasks import Batches, map_batches
from wagewright.llm.tiles import TILE_ROWS, compare_in_tiles
from wagewright.schema import quote
from wagewright.sources.folders import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
NUM_SEGMENTS = 2
SEED = 42

_SHINGLE_BATCH_SIZE = 16_384


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = NUM_SEGMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest ID in the connected component. Null, empty and blank texts have fingerprint 0 and are clustered like
    any other. Duplicate rows produce duplicate results. ``component_id`` is null only if all IDs in the group are.
    """
    return cluster_fingerprints(
        _fingerprints(docs, shingle_words, id_column, text_column),
        max_distance,
        segments,
    )


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int = NUM_SEGMENTS,
    tile_rows: int = TILE_ROWS,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Add ``component_id`` to a materialized table with a ``doc_id`` of any orderable type and a 64-bit ``fingerprint``.

    Fingerprints are deduplicated before the search, and each tile emits a spanning forest instead of all its pairs.
    """
    if segments not in (2, 4, 8) or max_distance < 0:
        raise ValueError(
            "segments must be 2, 4 or 8, and max_distance must not be negative"
        )
    distinct_df = fingerprints_df.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min("doc_id").alias("first_id")
    )
    nodes = stage(distinct_df, "distinct-simhashes")
    probes = _generate_probes(nodes, 64 // segments, radius=max_distance // segments)
    edges = compare_in_tiles(
        probes,
        partial(_verify_candidates, max_distance),
        "a bigint, b bigint",
        tile_rows,
    )
    components = assign_component_ids(nodes, edges, max_edges_per_task).selectExpr(
        "node AS fingerprint", "component_id"
    )
    return fingerprints_df.join(components, "fingerprint").select(
        *fingerprints_df.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = NUM_SEGMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ID in each ``find_simhash_groups`` group.

    Exactly one row per group is kept, with all its columns. Ties on ID are broken by the lowest text hash, then
    by the sort order of the remaining columns. Null IDs sort last.
    """
    fingerprints_df = _fingerprints(docs, shingle_words, id_column, text_column)
    keyed_df = fingerprints_df.selectExpr(
        "struct(isnull(doc_id) AS unnamed, doc_id, text_hash) AS doc_id", "fingerprint"
    )
    groups_df = cluster_fingerprints(keyed_df, max_distance, segments)
    key_counts_df = (
        groups_df.selectExpr("doc_id.*", "doc_id <=> component_id AS kept")
        .groupBy(*ROW_KEY, "kept")
        .count()
    )
    duplicate_keys_df = stage(
        key_counts_df.filter("NOT kept OR count > 1").drop("count"), "near-duplicates"
    )
    unique_df = join_results(
        docs, duplicate_keys_df, "left_anti", id_column, text_column
    )

    tied_keys_df = duplicate_keys_df.filter("kept")
    if tied_keys_df.isEmpty():
        return unique_df
    row_struct = F.struct(*[docs[quote(name)] for name in docs.columns])
    tied_groups = join_results(
        docs, tied_keys_df, "inner", id_column, text_column
    ).groupBy(*[tied_keys_df[k] for k in ROW_KEY])
    return unique_df.union(
        tied_groups.agg(
            F.min_by(row_struct, F.to_json(row_struct)).alias("row")
        ).select("row.*")
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Duplicate shingles are counted each time they
    occur. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    chunks = (
        hashes[start : start + _SHINGLE_BATCH_SIZE]
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
    )
    bit_counts = sum(
        np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        for chunk in chunks
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little"
    )


def _fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    def fingerprint_texts(batches: Batches) -> Batches:
        for batch in batches:
            hashes = [
                simhash(text.as_buffer().to_pybytes(), shingle_words)
                for text in batch["text"]
            ]
            signed_hashes = pa.array(np.array(hashes, np.uint64).view(np.int64))
            yield batch.select(ROW_KEY).append_column("fingerprint", signed_hashes)

    texts_df = select_keyed_texts(docs, id_column, text_column)
    return stage(
        map_batches(
            texts_df, fingerprint_texts, "doc_id long, text_hash long, fingerprint long"
        ),
        "simhashes",
    )


def _generate_probes(nodes: DataFrame, segment_bits: int, radius: int) -> DataFrame:
    """Generate the buckets to probe within Hamming distance ``radius`` of each fingerprint segment.

    When two segment values differ, only the larger needs to probe the smaller, which halves the number of probes.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius + 1)
        for bits in combinations(range(segment_bits), distance)
    ]
    return (
        nodes.selectExpr("node", f"explode(sequence(0, 63, {segment_bits})) AS shift")
        .selectExpr(
            "node",
            f"shiftleft(bigint(shift), 32) | (shiftright(node, shift) & {2**segment_bits - 1}) AS own",
        )
        .withColumn(
            "flips",
            F.explode(F.expr(f"array({', '.join(f'{mask}L' for mask in flip_masks)})")),
        )
        .filter("(own ^ flips) <= own")
        .selectExpr("own ^ flips AS bucket", "node", "flips = 0 AS home")
    )


def _verify_candidates(
    max_distance: int, tile: pa.RecordBatch, probes: np.ndarray, entries: np.ndarray
) -> pa.RecordBatch | None:
    nodes = tile["node"].to_numpy()
    distances = np.bitwise_count((nodes[probes, None] ^ nodes[entries]).view(np.uint64))
    probe_indices, entry_indices = np.nonzero(
        (distances <= max_distance) & (distances > 0)
    )
    if not len(probe_indices):
        return None
    roots = nodes[
        find_local_components(len(nodes), probes[probe_indices], entries[entry_indices])
    ]
    return pa.record_batch({"a": nodes[roots != nodes], "b": roots[roots != nodes]})
