import random
import re
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents
from wagewright.llm import queries
from wagewright.llm.cuckoo import CuckooFilter, FilterFullError
from wagewright.llm.line_dedup import LineIndex


def key_of(line):
    return re.sub(
        "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
    )


def group_doc_ids_by_key(rows):
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for key in map(key_of, (text or "").split("\n")):
            if len(key) >= 10:
                doc_ids_by_key[key].add(doc_id)
    return doc_ids_by_key


def reference_line_dedup(rows):
    min_id_by_key = {
        key: min(ids, key=lambda value: (value is None, value))
        for key, ids in group_doc_ids_by_key(rows).items()
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        deduped_lines = [
            line for line in lines if min_id_by_key.get(key_of(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(deduped_lines), "\n".join(
            deduped_lines
        )


def generate_random_rows(doc_ids, num_distinct_lines, seed):
    rng = random.Random(seed)
    return [
        (
            doc_id,
            "\n".join(
                f"line number {rng.randrange(num_distinct_lines)}" for _ in range(6)
            ),
        )
        for doc_id in doc_ids
    ]


def test_cuckoo_filter_inserts_and_deletes_with_low_false_positive_rate():
    keys, absent_keys = np.random.default_rng(1).integers(-(2**63), 2**63, (2, 45_000))
    cuckoo = CuckooFilter.of(keys[:40_000])
    cuckoo.insert(keys[40_000:])
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    assert cuckoo.contains(keys).all() and cuckoo.contains(absent_keys).mean() < 5e-4
    cuckoo.delete(keys[::2])
    assert (
        cuckoo.contains(keys[1::2]).all() and cuckoo.contains(keys[::2]).mean() < 5e-4
    )
    cuckoo.delete(keys[1::2])
    assert not any(cuckoo.to_bytes())


def test_keys_with_colliding_fingerprints_are_deleted_independently():
    colliding_keys = np.array([1 << 30, 1 << 31])
    cuckoo = CuckooFilter.of(colliding_keys)
    cuckoo.delete(colliding_keys[:1])
    assert cuckoo.contains(colliding_keys[1:]).all()
    with pytest.raises(FilterFullError):
        cuckoo.insert(np.arange(100) << 40)


def test_edge_case_rows_match_brute_force(spark):
    shared_lines = [
        "Shared by several",
        " \tSHARED by several\r",
        "shared by several\xa0",
        "é" * 9,
        "É" * 10,
        "é" * 10,
    ]
    long_text = "\n".join(f"a long text's line {i % 15_000}" for i in range(30_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *[
            (50 + i, f"{line}\nshort\n{line}\n")
            for i, line in enumerate(shared_lines * 2)
        ],
    ]
    rows += [
        (70, long_text),
        (71, long_text + "\nits own last line"),
        (None, shared_lines[0]),
        (51, "another, same id"),
        rows[-1],
    ]
    docs = documents(spark, rows)
    index = LineIndex.build(docs)
    expected = list(reference_line_dedup(rows))
    assert_same_rows(index.report(docs), expected)
    deduped_df = index.apply(docs)
    assert deduped_df.columns == docs.columns
    expected_with_nulls = [
        (doc_id, text and report[3]) for (doc_id, text), report in zip(rows, expected)
    ]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected_with_nulls)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    def assert_index_matches(index, rows):
        assert_same_rows(
            index.report(documents(spark, rows)), reference_line_dedup(rows)
        )
        occupied_slots = sum(
            np.count_nonzero(np.frombuffer(row.slots, "<u2"))
            for row in index.filters.collect()
        )
        assert occupied_slots == sum(
            len(ids) > 1 for ids in group_doc_ids_by_key(rows).values()
        )

    initial_rows = generate_random_rows(range(20, 40), 60, seed=1)
    new_rows = generate_random_rows([*range(22), *range(40, 140)], 300, seed=2)
    upserted_index = (
        LineIndex.build(documents(spark, initial_rows))
        .insert(documents(spark, new_rows))
        .save(str(tmp_path / "index"))
    )
    merged_rows = initial_rows[2:] + new_rows
    assert_index_matches(upserted_index, merged_rows)

    deleted_ids = {*range(30), *range(45, 200)}
    pruned_index = LineIndex.load(spark, str(tmp_path / "index")).delete(
        documents(spark, [(doc_id, None) for doc_id in deleted_ids])
    )
    assert_index_matches(
        pruned_index, [row for row in merged_rows if row[0] not in deleted_ids]
    )


def test_empty_index_returns_empty_report_and_reshards_on_insert(spark):
    empty_df = documents(spark, [])
    rows = generate_random_rows(range(30), 50, seed=3)
    empty_index = LineIndex.build(empty_df, shard_keys=4)
    assert empty_index.report(empty_df).collect() == []
    updated_index = empty_index.insert(documents(spark, rows))
    assert updated_index.shards > 2 * empty_index.shards
    assert_same_rows(
        updated_index.report(documents(spark, rows)), reference_line_dedup(rows)
    )


def test_query_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(medium_data, "documents.parquet"))
        ).create_view("documents")
        expected = connection.sql(queries.DEDUPLICATED_LINES_SQL).fetchall()
    assert_same_rows(queries.deduplicated_lines(spark, medium_data), expected)
