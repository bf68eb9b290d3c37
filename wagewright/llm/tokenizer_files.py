"""Encode texts with a ``tokenizers`` JSON file, using a word-level cache when the tokenizer's config allows it."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wagewright.llm.word_cache import WordCache, encode_texts, encode_words

_CACHE_BYTES = 64 * 1024 * 1024
_LOWERCASE = {"type": "Lowercase"}
# Pipeline steps known to process words independently: they discard whitespace and split letters from punctuation.
_WORDWISE_NORMALIZERS = [
    _LOWERCASE,
    *[{"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "StripAccents")],
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_PRE_TOKENIZERS = [
    *[{"type": name} for name in ("Whitespace", "BertPreTokenizer")],
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def load_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts to packed token IDs, without special tokens, truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if not _is_wordwise(config):
        return partial(encode_texts, encode)
    cache = WordCache(partial(encode_words, encode), _CACHE_BYTES)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    lowercase = _LOWERCASE in _get_component_steps(config["normalizer"], "normalizers")
    return lambda texts: cache(
        _normalize_word_boundaries(texts, added_tokens, lowercase)
    )


def _is_wordwise(config: dict) -> bool:
    first_step, *remaining_steps = _get_component_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [None]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in _get_component_steps(config["normalizer"], "normalizers")
        )
        and first_step in _WORDWISE_PRE_TOKENIZERS
        and all(step["type"] != "Metaspace" for step in remaining_steps)
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _normalize_word_boundaries(
    texts: pa.Array, added_tokens: list[str], lowercase: bool
) -> pa.Array:
    """Normalize texts so that a word has the same cache key at the start or end of a sentence or line.

    Token IDs are unaffected. Texts containing an added token or a combining mark are left unchanged, since both
    are case-sensitive.
    """
    normalized = pc.replace_substring(
        pc.ascii_lower(texts) if lowercase else texts, "\n", " "
    )
    normalized = pc.ascii_rtrim(
        pc.replace_substring_regex(normalized, r"([a-z])([.,])", r"\1 \2"), " "
    )
    keep_original = pc.match_substring_regex(
        texts, "|".join([r"\pM", *[f"(?i:{re.escape(t)})" for t in added_tokens]])
    )
    return pc.if_else(keep_original, texts, normalized)


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []
