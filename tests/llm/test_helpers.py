import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.comparing import assert_same_rows
from tests.llm.made_up import generate_text, reference_component_ids
from wagewright.llm.components import assign_component_ids
from wagewright.llm.tasks import map_batches, tree_sum_partitions, slice_text_batches
from wagewright.llm.tiles import compare_in_tiles
from wagewright.llm.word_cache import WordCache, encode_words, unpack_ids
from wagewright.llm.words import hash_words
from wagewright.sources.tables import create_dataframe


def test_word_hashes_match_only_for_equal_words():
    texts = [generate_text(300, 1), "", "...", "Été, été-ÉTÉ"]
    texts += ["a" * 40 + "b " + "a" * 41, "abcdefgh12345678x abcdefghx12345678"]
    words = hash_words(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    all_words = [word for text in expected for word in text]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_splits_words_on_unicode_punctuation_and_cjk_ideographs():
    hashes = hash_words(pa.array(["“It’s\xa0here—翻訳。”", "it s here 翻 訳"])).hashes
    assert hashes[:5].tolist() == hashes[5:].tolist()


def test_batch_slicing_preserves_rows():
    batch = pa.record_batch({"text": ["a" * size for size in (0, 3, 50, 0, 4, 4, 4)]})
    slices = list(slice_text_batches([batch], max_bytes=8))
    assert len(slices) > 2 and pa.concat_batches(slices) == batch


def test_map_batches_limits_batch_size_for_long_texts(spark):
    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    sizes_df = map_batches(
        texts_df,
        lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
        "size bigint",
    )
    assert max(row.size for row in sizes_df.collect()) < 9_000_000


def test_tree_sum_aggregates_all_partitions(spark):
    def count_by_remainder(batches):
        return sum(
            (np.bincount(batch["id"].to_numpy() % 3, minlength=3) for batch in batches),
            np.zeros(3, np.int64),
        )

    assert tree_sum_partitions(
        spark.range(1000, numPartitions=280), count_by_remainder
    ).tolist() == [334, 333, 333]


def test_word_cache_stays_correct_after_eviction():
    cache_misses = []

    def to_code_points(texts):
        return [[ord(char) for char in text if char != " "] for text in texts]

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return encode_words(to_code_points, words)

    cache = WordCache(encode, max_bytes=4000)
    for seed in range(4):
        texts = [generate_text(400, seed), "", " ", "  a  b ", "c \x01 d"]
        ids, offsets = unpack_ids(cache(pa.array(texts)))
        assert ["".join(map(chr, part)) for part in np.split(ids, offsets[1:-1])] == [
            t.replace(" ", "") for t in texts
        ]
    assert len(set(cache_misses)) < len(cache_misses) < 1200


def test_connected_components_of_chain_star_and_pairs_over_multiple_iterations(spark):
    ids = random.Random(1).sample(range(-500, 500), 130)
    edges = [
        *zip(ids[:59], ids[1:60]),
        *[(ids[60], leaf) for leaf in ids[61:110]],
        *zip(ids[110:120:2], ids[111::2]),
    ]
    edges += [(ids[0], ids[0]), (ids[1], ids[0])]
    nodes_df = create_dataframe(
        spark, [(node, node) for node in ids], "node bigint, first_id bigint"
    )
    components_df = assign_component_ids(
        nodes_df, create_dataframe(spark, edges, "a bigint, b bigint"), task_edges=20
    )
    assert_same_rows(
        components_df.select("node", "component_id"),
        reference_component_ids(ids, edges).items(),
    )


def test_each_probe_entry_pair_is_compared_once_in_bounded_tiles(spark):
    def list_pairs(tile, probes, entries):
        nodes = tile["node"].to_pylist()
        bucket = tile["bucket"][0].as_py()
        pairs = [
            (bucket, nodes[probe], nodes[entry], len(tile))
            for probe in probes
            for entry in entries
        ]
        return (
            pa.record_batch(list(zip(*pairs)), ["bucket", "probe", "entry", "size"])
            if pairs
            else None
        )

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = [(1, node, node % 2 == 0) for node in range(120)] + [
        (2, node, False) for node in range(50)
    ]
    rows += [(3, 1, True), (3, 2, False), (4, 1, True)]
    df = create_dataframe(session, rows, "bucket bigint, node bigint, home boolean")
    actual = compare_in_tiles(
        df, list_pairs, "bucket long, probe long, entry long, size long", 10
    ).collect()
    expected = [
        (k, a, b)
        for k, a, _ in rows
        for bucket, b, is_home in rows
        if is_home and k == bucket and a != b
    ]
    assert Counter(row[:3] for row in actual if row.probe != row.entry) == Counter(
        expected
    )
    assert max(row.size for row in actual) < 40
