"""Parse a SentencePiece model file and convert it to a Hugging Face ``tokenizers`` pipeline."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

METASPACE = "▁"

# Field numbers of the model's protobuf messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a SentencePiece model. A piece's index in ``pieces`` is its token id."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    collapse_spaces: bool
    unknown_surface: str

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized model. Raise ValueError unless it is a unigram or BPE model with word-start markers."""
        fields = list(_read_fields(serialized))
        trainer, normalizer = (
            dict(_read_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            _parse_piece(value)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        marks_word_starts = normalizer.get(_ESCAPE_SPACES, True) and not trainer.get(
            _SPACE_AS_SUFFIX
        )
        if not pieces or algorithm not in (_UNIGRAM, _BPE) or not marks_word_starts:
            raise ValueError(
                "Not a unigram or BPE SentencePiece model that marks the starts of words"
            )
        return cls(
            pieces=pieces,
            is_unigram=algorithm == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            collapse_spaces=bool(normalizer.get(_COLLAPSE_SPACES, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    @property
    def is_wordwise(self) -> bool:
        """Whether words can be encoded independently: normalization preserves spaces and no piece spans one."""
        has_multiword_piece = any(
            METASPACE in piece.text.lstrip(METASPACE) for piece in self.pieces
        )
        return self.dummy_prefix and not (
            has_multiword_piece or self.character_map or self.collapse_spaces
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        overrides = {
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: self.unknown_surface.encode(),
        }
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == PieceType.BYTE
                else overrides.get(kind, text.replace(METASPACE, " ").encode())
            )
            for text, _, kind in self.pieces
        ]

    def to_tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the same normalizer, metaspace marker, scores and byte fallback.

        Control pieces never match input text.
        """
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizer_steps()))
        splitters = [
            pre_tokenizers.Metaspace(METASPACE, prepend_scheme="never", split=False)
        ]
        if self.is_unigram and self.byte_fallback:
            # Prevent literal text such as "<0x41>" from matching the byte piece of the same name.
            splitters.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        if symbols := sorted(
            self._texts(PieceType.USER_DEFINED), key=len, reverse=True
        ):
            splitters.append(
                pre_tokenizers.Split(
                    Regex("|".join(map(re.escape, symbols))), "isolated"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splitters)
        tokenizer.decoder = decoders.Sequence(list(self._decoder_steps()))
        return tokenizer

    def _normalizer_steps(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.collapse_spaces:
            yield normalizers.Replace(Regex(r"(?<![ ▁])[ ▁]++\z|\A +|(?<= ) +"), "")
        if self.dummy_prefix:
            yield normalizers.Prepend(METASPACE)

    def _decoder_steps(self) -> Iterator[decoders.Decoder]:
        for kind, surface in (
            (PieceType.CONTROL, ""),
            (PieceType.UNKNOWN, self.unknown_surface),
        ):
            if texts := self._texts(kind):
                yield decoders.Replace(
                    Regex(rf"\A(?:{'|'.join(map(re.escape, texts))}) ?\z"), surface
                )
        yield from (
            decoders.Replace(METASPACE, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        )
        if self.dummy_prefix:
            yield decoders.Strip(" ", left=1)

    def _unigram(self) -> models.Model:
        # The metaspace step replaces every space, so appending one to a piece stops it from matching any input.
        masked_types = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        scores = [
            (f"{text} " if kind in masked_types else text, score)
            for text, score, kind in self.pieces
        ]
        return models.Unigram(
            scores,
            [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN),
            self.byte_fallback,
        )

    def _bpe(self) -> models.Model:
        """Build a BPE model with a merge for each pair of pieces that forms another, ranked by the result's score.

        SentencePiece breaks ties by merging the leftmost pair, which in a run is the one with the longest left side.
        """
        scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        vocabulary = {
            piece.text: token_id for token_id, piece in enumerate(self.pieces)
        }
        (unk_token,) = self._texts(PieceType.UNKNOWN)
        return models.BPE(
            vocabulary,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _texts(self, kind: PieceType) -> list[str]:
        return [piece.text for piece in self.pieces if piece.kind == kind]


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_read_fields(message))
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(
        fields[_PIECE_TEXT].decode(),
        score,
        PieceType(fields.get(_PIECE_KIND, PieceType.NORMAL)),
    )


def _read_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message: varints as integers, other types as raw bytes."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, start = (
                _read_varint(message, position)
                if wire_type == 2
                else (fixed_size, position)
            )
            if size is None or start + size > len(message):
                raise ValueError("Not a protocol buffer message")
            value = message[start : start + size]
            position = start + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, position + i + 1
    raise ValueError("Not a protocol buffer message")
