"""Detect credentials in text using regex patterns and token efficiency.

Three patterns match password and token assignments, cloud access keys and long hexadecimal strings. A
token-efficiency check catches what they miss: a BPE vocabulary has long tokens for common text, so words
and names average three or more characters per token, while random strings average fewer than two.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from wagewright.llm.documents import select_id_and_text
from wagewright.llm.tasks import Batches, map_batches

MIN_LENGTH = 16
MAX_CHARS_PER_TOKEN = 2.0

# Regex for each kind of secret, in tie-breaking order. The capture group is the secret value.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
MIN_ASSIGNED_LENGTH = 6
RANDOM_KIND = "random"

# Allowlist of formats that have low token efficiency but are not secrets.
_BENIGN_PATTERN = re.compile(
    r"""
      (?i: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128} )  # digests
    | (?i: md5 | sha-?(?:1|224|256|384|512) ) [-=] .+               # digests that name their algorithm
    | (?i: [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12} )          # UUIDs
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                   # ULIDs
    | [A-Z]{2}[0-9]{2} (?:[A-Z]{4})? [0-9]{10,26}                   # IBANs
    """,
    re.VERBOSE,
)
# Matches a word, number or camelCase name between the separators of an identifier, path or date.
_IDENTIFIER_PART = re.compile(
    r"(?:[A-Z]+|[A-Z]?[a-z]+|[a-z]*(?:[A-Z]{1,5}[a-z]{2,})+)?[0-9]*|[0-9]+[A-Za-z]{1,2}[0-9]*"
)
# Few words are this long, so the token-efficiency check must decide whether such a run of letters is a key.
_LONG_RUN = re.compile(r"[a-z]{16}|[A-Z]{16}")
_SEPARATORS = re.compile(r"[+/_=-]")
_CANDIDATE_CHARACTER = r"[A-Za-z0-9+/_-]"

# Pre-tokenization regex for GPT-2-style byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ENCODE_CHUNK_CHARS = 1024


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    chars_per_token: float | None
    match_start: int


_SPAN_FIELDS = "kind: string, start: bigint, end: bigint, chars_per_token: double, match_start: bigint"
_SPAN_TYPE = pa.struct(
    zip(Span._fields, [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64()])
)


def find_secrets(
    docs: DataFrame,
    vocabulary_path: str,
    min_length: int = MIN_LENGTH,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets, sorted by start offset, for each row of ``docs``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points; the secret value is not included.
    Spans of the same kind do not overlap. Kind ``random`` flags a string that overlaps no pattern match, has at
    least ``min_length`` characters, is not a known digest or identifier, and has a characters-per-token ratio below
    ``max_chars_per_token`` using the tiktoken rank file at ``vocabulary_path``. These spans include the ratio.

    ``match_start`` is the offset of the full match: the variable name for an assignment, otherwise ``start``.

    Null and empty texts have no spans. IDs are passed through, including nulls and duplicates. Requires no shuffle.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary_path).read_bytes()
    )
    candidate_pattern = f"{_CANDIDATE_CHARACTER}{{{min_length},}}={{0,2}}"

    def scan_batches(batches: Batches) -> Batches:
        encoding = _load_encoding(broadcast_vocabulary.value)
        for batch in batches:
            spans = [[] for _ in range(len(batch))]
            for kind, pattern in PATTERNS.items():
                for row_index, text in _filter_matching_texts(batch["text"], pattern):
                    spans[row_index] = sorted(
                        [*spans[row_index], *_find_pattern_spans(text, kind)],
                        key=_get_span_start,
                    )
            for row_index, text in _filter_matching_texts(
                batch["text"], candidate_pattern
            ):
                scored_spans = _score_candidate_strings(
                    text, candidate_pattern, spans[row_index], encoding
                )
                random_spans = [
                    span
                    for span in scored_spans
                    if span.chars_per_token < max_chars_per_token
                ]
                spans[row_index] = sorted(
                    [*spans[row_index], *random_spans], key=_get_span_start
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                }
            )

    schema = f"doc_id bigint, spans array<struct<{_SPAN_FIELDS}>>"
    return map_batches(
        select_id_and_text(docs, id_column, text_column), scan_batches, schema
    )


def _filter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield the row index and text of each row that matches ``pattern``.

    Arrow's regex engine prefilters texts much faster than Python's, which is only needed for the match offsets.
    """
    for row_index in np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    ):
        yield row_index, texts[row_index].as_py()


def _find_pattern_spans(text: str, kind: str) -> Iterator[Span]:
    for match in re.finditer(PATTERNS[kind], text, re.ASCII):
        if len(match[1]) >= MIN_ASSIGNED_LENGTH:
            yield Span(kind, *match.span(1), None, match.start())


def _score_candidate_strings(
    text: str, pattern: str, existing_spans: list[Span], encoding: tiktoken.Encoding
) -> Iterator[Span]:
    """Yield matches with their characters-per-token ratio, skipping benign ones and overlaps with ``existing_spans``."""
    running_max_end = [0, *accumulate((span.end for span in existing_spans), max)]
    for match in re.finditer(pattern, text):
        overlaps = (
            running_max_end[
                bisect_left(existing_spans, match.end(), key=_get_span_start)
            ]
            > match.start()
        )
        if not overlaps and not _is_benign_string(match[0]):
            yield Span(
                RANDOM_KIND,
                *match.span(),
                len(match[0]) / _count_tokens(match[0], encoding),
                match.start(),
            )


def _is_benign_string(candidate: str) -> bool:
    """Return whether ``candidate`` is a digest, an identifier, or a path made up of them."""
    return bool(_BENIGN_PATTERN.fullmatch(candidate)) or all(
        _BENIGN_PATTERN.fullmatch(segment) or _is_identifier(segment)
        for segment in candidate.split("/")
    )


def _is_identifier(segment: str) -> bool:
    return not _LONG_RUN.search(segment) and all(
        map(_IDENTIFIER_PART.fullmatch, _SEPARATORS.split(segment))
    )


def _count_tokens(text: str, encoding: tiktoken.Encoding) -> int:
    """Count tokens in chunks, because BPE merging is superlinear in word length."""
    chunk_starts = range(0, len(text), _ENCODE_CHUNK_CHARS)
    return sum(
        len(encoding.encode_ordinary(text[start : start + _ENCODE_CHUNK_CHARS]))
        for start in chunk_starts
    )


def _get_span_start(span: Span) -> int:
    return span.start


@lru_cache(maxsize=1)
def _load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "secret-scan", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
