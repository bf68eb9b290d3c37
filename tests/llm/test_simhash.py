import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_component_ids,
)
from wagewright.llm import queries
from wagewright.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    simhash,
    find_simhash_groups,
)
from wagewright.sources.tables import create_dataframe, read_table


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_groups(fingerprints, max_distance=3):
    distances = {
        (a, b): ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        for a, b in combinations(fingerprints, 2)
    }
    return reference_component_ids(
        fingerprints,
        [pair for pair, distance in distances.items() if distance <= max_distance],
    )


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "a tie of four", "la " * 50, generate_text(3000, 1)],
    ids=len,
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) == reference_simhash(text)


def test_query_matches_brute_force(spark, small_data):
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in read_table(spark, small_data, "documents").collect()
    }
    groups = reference_simhash_groups(fingerprints)
    assert len(set(groups.values())) < len(groups)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_near_duplicates(spark, small_data), expected)


@pytest.mark.parametrize(("max_distance", "segments"), [(3, 2), (5, 4)])
def test_clustering_matches_brute_force_with_skewed_buckets(
    spark, max_distance, segments
):
    rng = random.Random(1)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [flip_random_bits(2**64 - 1, rng.randrange(5)) for _ in range(300)] + [
        0,
        1 << 63,
    ]
    for num_bits in [*range(8)] * 25:
        values += [base := rng.getrandbits(64), flip_random_bits(base, num_bits)]
    fingerprints = {
        doc_id: value - (value >> 63 << 64) for doc_id, value in enumerate(values)
    }
    fingerprints_df = create_dataframe(
        spark, fingerprints.items(), "doc_id bigint, fingerprint bigint"
    )
    clustered_df = cluster_fingerprints(
        fingerprints_df, max_distance, segments, tile_rows=16
    )
    assert_same_rows(
        clustered_df.select("doc_id", "component_id"),
        reference_simhash_groups(fingerprints, max_distance).items(),
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    long_text = generate_text(60_000, 1)
    short_text = generate_text(200, 2)
    null_id_text = generate_text(200, 3)
    rows = [
        (5, long_text),
        (4, long_text + " end"),
        (None, long_text),
        (7, short_text),
        (7, short_text),
        (8, short_text.upper()),
    ]
    rows += [
        (None, null_id_text),
        (None, null_id_text),
        (11, None),
        (10, ""),
        (12, " \n"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(4, long_text + " end"), (7, short_text), (None, null_id_text), (10, "")],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_simhash_groups(documents(spark, [])).collect() == []


def test_keeps_one_row_per_group_when_different_texts_share_min_id(spark):
    texts = [generate_text(40, seed) for seed in range(4)]
    rows = [
        (doc_id, variant)
        for doc_id, text in zip([1, 1, None, None], texts)
        for variant in (text, text.upper())
    ]
    deduplicated_rows = drop_near_duplicates(
        documents(spark, [*rows, (7, texts[3].title())])
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text.lower()) for row in deduplicated_rows],
        zip([1, 1, None, 7], texts),
    )
