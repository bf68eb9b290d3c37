"""Tests for token record files. The random texts and corrupted frames are synthetic."""

import io
import json
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text
from wagewright.llm import queries, token_records
from wagewright.llm.token_records import CorruptRecordError, encode_frame, read_frame
from wagewright.llm.tokenizer_files import load_encoder
from wagewright.sources.tables import read_table


def reference_token_records(rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


def test_frame_matches_documented_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 14)
    payload = struct.pack("<q?B2H", -7, True, 2, 65535, 2)
    assert encode_frame(-7, np.array([65535, 2])) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)
    doc_id, ids = read_frame(io.BytesIO(encode_frame(None, np.array([65536, 2]))))
    assert (doc_id, ids.tolist()) == (None, [65536, 2])


def test_read_frame_detects_truncation_and_corruption_at_every_byte():
    frame = encode_frame(1, np.arange(5))
    for i in range(len(frame)):
        for corrupted in (
            frame[:i],
            frame[:i] + bytes([frame[i] ^ 1]) + frame[i + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_frame(io.BytesIO(corrupted))


@pytest.mark.parametrize(
    "changes",
    [{}, {"normalizer": None}, {"pre_tokenizer": {"type": "Whitespace"}}],
    ids=str,
)
def test_per_word_encoding_matches_full_text_encoding(changes):
    rng = random.Random(1)
    fragments = [
        *"aJ.,'s1 \n\t\x01▁Σİ翻\xa0\u030c\u0301",
        " ",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    base_config = json.loads(
        Path(queries.vocabulary_path(queries.WORD_TOKENIZER_FILE)).read_bytes()
    )
    tokenizer_json = json.dumps(base_config | changes)
    actual = [
        np.frombuffer(ids, np.int32).tolist()
        for ids in load_encoder(tokenizer_json)(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        encoding.ids
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(texts)
    ]


@pytest.mark.parametrize(
    "vocabulary", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"]
)
def test_edge_case_documents_round_trip_with_sequential_and_shuffled_reads(
    spark, tmp_path, vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(50_000, 1),
        *[generate_text(30, seed) for seed in range(60)],
    ]
    rows = [(40 - i, text) for i, text in enumerate(texts)] + [
        (None, "no id"),
        (99, "twice"),
        (99, "twice"),
    ]
    tokenizer_path = queries.vocabulary_path(vocabulary)
    output_dir = str(tmp_path / "tökens 100%")
    token_records.write_token_records(
        documents(spark, rows),
        output_dir,
        tokenizer_path,
        end_id=2,
        max_file_bytes=4000,
    )
    (tmp_path / "tökens 100%" / "records" / "left-by-a-lost-task.rec").write_bytes(
        b"half a frame"
    )

    expected = list(reference_token_records(rows, tokenizer_path))
    assert_same_rows(token_records.read_token_records(spark, output_dir), expected)
    shuffled = token_records.read_shuffled(spark, output_dir, seed=1).collect()
    assert_same_rows(shuffled, expected)
    assert sorted(shuffled, key=lambda row: row.start) != shuffled
    assert len(list(tmp_path.glob("*/records/0*.rec"))) > 2


def test_write_spreads_identical_rows_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = session.range(0, 600, 1, 6).selectExpr(
        "bigint(NULL) AS doc_id", "'again' AS text"
    )
    token_records.write_token_records(
        docs_df,
        str(tmp_path),
        queries.vocabulary_path(queries.WORD_TOKENIZER_FILE),
        end_id=2,
    )
    counts_by_file = (
        token_records.read_index(session, str(tmp_path))
        .groupBy("file")
        .count()
        .collect()
    )
    assert max(row["count"] for row in counts_by_file) <= 300
    records = token_records.read_token_records(session, str(tmp_path)).collect()
    assert sorted(record.start for record in records) == list(range(0, 1200, 2))


def test_empty_input_writes_no_records(spark, tmp_path):
    tokenizer_path = queries.vocabulary_path(queries.WORD_TOKENIZER_FILE)
    token_records.write_token_records(
        documents(spark, []), str(tmp_path), tokenizer_path, end_id=2
    )
    assert token_records.read_token_records(spark, str(tmp_path)).collect() == []


def test_query_checksums_match_reference(spark, small_data):
    rows = read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    records = reference_token_records(
        rows, queries.vocabulary_path(queries.WORD_TOKENIZER_FILE)
    )
    expected = [
        (*record[:3], zlib.crc32(np.array(record[3], "<u4"))) for record in records
    ]
    assert_same_rows(queries.token_record_checksums(spark, small_data), expected)
