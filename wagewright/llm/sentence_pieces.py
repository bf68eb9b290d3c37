"""Encode and decode documents with a SentencePiece model, using the tokenizers library."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wagewright.llm.documents import select_id_and_text
from wagewright.llm.piece_model import METASPACE, PieceType, PieceModel
from wagewright.llm.tasks import (
    Batches,
    buffer_to_binary_array,
    map_batches,
    slice_by_size,
    texts_to_buffer,
    slice_text_batches,
)
from wagewright.llm.word_cache import (
    WordCache,
    encode_texts,
    encode_words,
    limit_threads,
    unpack_ids,
)
from wagewright.schema import quote

NUM_THREADS = 2

_SLICE_TOKENS = 1_000_000
_MISMATCH_SENTINEL = -1


def encode_documents(
    docs: DataFrame,
    model_path: str,
    threads: int = NUM_THREADS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row of ``docs``, returning ``doc_id``, ``token_ids``, ``n_tokens``, ``parity`` and ``round_trip``.

    ``parity`` is true if the converted tokenizer matches SentencePiece on the whole text; on a mismatch, the
    SentencePiece IDs are returned. ``round_trip`` is true if the IDs decode to the original text. It is false
    when encoding is lossy: for normalized or unknown characters, or a literal metaspace marker.

    Null and empty texts produce no tokens, and no BOS or EOS token is added. Document IDs are passed through,
    including nulls and duplicates. Each task encodes with ``threads`` threads. Requires no shuffle.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_path, threads)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            token_ids, parity = get_codec().encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": token_ids,
                    "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                    "parity": parity,
                    "round_trip": pc.equal(
                        get_codec().decode(token_ids), batch["text"]
                    ),
                }
            )

    schema = "doc_id bigint, token_ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"
    return map_batches(
        select_id_and_text(docs, id_column, text_column), encode_batches, schema
    )


def decode_documents(
    encoded_df: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode the token IDs in each row of ``encoded_df``, returning ``doc_id`` and ``text``.

    Null and empty arrays decode to an empty string. Null and control IDs are skipped, out-of-vocabulary IDs
    decode to the model's unknown-token placeholder, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_codec = _broadcast_codec(encoded_df.sparkSession, model_path, NUM_THREADS)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_by_size(
                batch, batch["token_ids"].value_lengths().to_numpy(), _SLICE_TOKENS
            ):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": get_codec().decode(chunk["token_ids"]),
                    }
                )

    token_ids = F.array_compact(F.coalesce(encoded_df[quote(ids_column)], F.array()))
    tokens_df = encoded_df.select(
        encoded_df[quote(id_column)].cast("bigint").alias("doc_id"),
        token_ids.alias("token_ids"),
    )
    return map_batches(tokens_df, decode_batches, "doc_id bigint, text string")


class PieceCodec:
    """SentencePiece encoder and decoder for Arrow arrays."""

    def __init__(self, serialized_model: bytes) -> None:
        model = PieceModel.parse(serialized_model)
        self._tokenizer = model.to_tokenizer()
        self._original = SentencePieceProcessor(model_proto=serialized_model)
        self._apply = encode_words if model.is_wordwise else encode_texts
        self._packed_ids = (
            WordCache(self._verified_ids) if model.is_wordwise else self._verified_ids
        )
        self._kinds = np.array([piece.kind for piece in model.pieces])

        # Store a second surface form per ID for the start of a text, without the dummy prefix space added by encoding.
        surfaces = model.surfaces()
        has_prefix = [
            model.dummy_prefix and piece.text.startswith(METASPACE)
            for piece in model.pieces
        ]
        self._surfaces = pa.array(
            surfaces + [surface[skip:] for surface, skip in zip(surfaces, has_prefix)]
        )

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token IDs of each text and whether both implementations agree on them."""
        ids, offsets = unpack_ids(self._packed_ids(texts))
        sentinel_indices = np.flatnonzero(ids == _MISMATCH_SENTINEL)
        sentinels_before = np.searchsorted(sentinel_indices, offsets)
        return (
            pa.ListArray.from_arrays(
                offsets - sentinels_before, np.delete(ids, sentinel_indices)
            ),
            np.diff(sentinels_before) == 0,
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode sequences with a vectorized lookup, falling back to per-row decoding to replace invalid UTF-8."""
        ids = sequences.flatten().to_numpy()
        offsets = sequences.offsets.to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)),
            ids,
            np.int32(np.argmax(self._kinds == PieceType.UNKNOWN)),
        )
        control_indices = np.flatnonzero((self._kinds == PieceType.CONTROL)[ids])
        offsets = offsets - offsets[0]
        ids = np.delete(ids, control_indices)
        offsets = offsets - np.searchsorted(control_indices, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += len(self._kinds)

        data, piece_offsets = texts_to_buffer(self._surfaces.take(ids))
        texts = buffer_to_binary_array(data, piece_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _verified_ids(self, texts: pa.Array) -> pa.Array:
        """Return the converted tokenizer's packed IDs, or on a mismatch a sentinel followed by SentencePiece's IDs."""
        converted_ids = self._apply(self._rebuilt_ids, texts)
        reference_ids = self._apply(
            partial(self._original.encode, num_threads=1), texts
        )
        flagged_ids = pc.binary_replace_slice(
            reference_ids, 0, 0, np.int32(_MISMATCH_SENTINEL).tobytes()
        )
        return pc.if_else(
            pc.equal(converted_ids, reference_ids), converted_ids, flagged_ids
        )

    def _rebuilt_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _broadcast_codec(
    spark: SparkSession, model_path: str, threads: int
) -> Callable[[], PieceCodec]:
    """Validate and broadcast the model file so that executors do not need a local copy."""
    serialized_model = Path(model_path).read_bytes()
    PieceModel.parse(serialized_model)
    broadcast_model = spark.sparkContext.broadcast(serialized_model)
    run = uuid.uuid4()
    return lambda: _load_codec(broadcast_model.value, threads, run)


@lru_cache(maxsize=1)
def _load_codec(serialized_model: bytes, threads: int, run: uuid.UUID) -> PieceCodec:
    """Load the codec. Each worker reuses it, along with its word cache, across all tasks of the same ``run``."""
    limit_threads(threads)
    return PieceCodec(serialized_model)
