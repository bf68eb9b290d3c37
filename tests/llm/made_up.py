"""Synthetic test documents: random text, and DataFrames with edge-case rows and conflicting column names."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewright.sources.tables import create_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_hash",
    "fingerprint",
    "component_id",
    "score",
    "label",
    "count",
    "node",
    "line_numbers",
    "a.b",
    "row",
)

_SYLLABLES = "ka lo mi ne ru sa ti vo be du".split()
_WORDS = [
    "".join(parts)
    for size in (1, 2, 3, 4)
    for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_WORDS) + 1)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "a",
    "A  b",
    "É é\xa0É",
    "two words",
    "翻訳 する。",
    "é ́x",
    "\U0001f333 tree\0nul",
    "it's  ▁ 12,5% ",
    "<s> </s> <unk> <0x41> <|endoftext|>x",
    "İ ΟΔΟΣ ſK",
    "x" * 5000,
    " " * 70 + "deep",
]


def generate_text(num_words: int, seed: int) -> str:
    """Generate text from synthetic words sampled with a Zipf distribution."""
    return " ".join(
        random.Random(seed).choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with a few partitions and extra columns that collide with the operators' internal names."""
    df = create_dataframe(spark, rows, schema).coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def reference_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using depth-first search."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
