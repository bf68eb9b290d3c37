"""Tests for secret scanning. All credentials are fake."""

import base64
import hashlib
import random
import re
import string
import uuid

import pytest

from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text
from wagewright.llm import queries
from wagewright.llm.secret_scan import find_secrets
from wagewright.sources.tables import read_table

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def shaped_by_hand(text, whole_match=False):
    spans = [
        (match.start(0 if whole_match else group), order, kind, match.end(group))
        for order, (kind, pattern, group, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def scan(spark):
    def find_spans(texts):
        secrets_df = find_secrets(
            documents(spark, enumerate(texts)),
            queries.vocabulary_path(queries.RANK_FILE),
        )
        return [spans for _, spans in sorted(secrets_df.collect())]

    return find_spans


def test_patterns_match_brute_force_on_fuzzed_texts(scan):
    rng = random.Random(1)
    fragments = [
        "Token",
        "PASSWD",
        "api_key",
        "toKen",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "é🌳",
        "AKIA",
        "ABCD2345",
        "x",
    ]
    fragments += ["0123456789ab"] * 3
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(200_000, 1) + " token=" + "c0ffee" * 5,
        "token=abc token=abcdef",
    ]
    actual = [
        [span[:3] for span in spans if span.kind != "random"] for spans in scan(texts)
    ]
    assert actual == list(map(shaped_by_hand, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_strings_by_tokenization(scan):
    rng = random.Random(2)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(24, 60))
        )
        for _ in range(150)
    ]
    keys += [
        base64.b64encode(rng.randbytes(size)).decode()
        for size in [*range(20, 69), 300_000]
    ]
    actual = scan([f"Señor, use ({key}) here" for key in keys])
    detected = [
        [span[:3] for span in spans] == [("random", 12, 12 + len(key))]
        for key, spans in zip(keys, actual)
    ]
    assert sum(detected) >= 0.97 * len(keys) and detected[-1]


@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, string.ascii_uppercase], ids=["lower", "upper"]
)
@pytest.mark.parametrize("form", ["{}", "sk_live_{}", "{}42"])
def test_detects_single_case_keys_by_tokenization(scan, letters, form):
    # These keys are fake test data.
    rng = random.Random(3)
    keys = [form.format("".join(rng.choices(letters, k=40))) for _ in range(200)]
    actual = scan([f"use ({key}) here" for key in keys])
    num_detected = sum(
        [span[:3] for span in spans] == [("random", 5, 5 + len(key))]
        for key, spans in zip(keys, actual)
    )
    assert num_detected >= 0.95 * len(keys)


def test_words_digests_and_identifiers_are_not_flagged_as_random(scan):
    digest = hashlib.sha256(b"made up")
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft getElementsByTagNameNS MAX_RETRY_COUNT_2 XMLHttpRequestUpload",
        "/usr/lib/x86_64-linux-gnu/libc 2024-01-05T10 4111-1111-1111-1111 DE00123456789012345678",
        f"{digest.hexdigest()} {digest.hexdigest().upper()} sha256-{base64.b64encode(digest.digest()).decode()}",
        f"{uuid.UUID(bytes=digest.digest()[:16])} items/{uuid.UUID(bytes=digest.digest()[16:])}/edit",
    ]
    assert [span.kind for spans in scan(benign_texts) for span in spans] == ["hex"]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    vocab_path = queries.vocabulary_path(queries.RANK_FILE)
    secrets_df = find_secrets(
        documents(spark, [(None, "secret=hunter22")] * 2), vocab_path
    )
    assert_same_rows(secrets_df.selectExpr("doc_id", "spans[0].start"), [(None, 7)] * 2)
    assert find_secrets(documents(spark, []), vocab_path).collect() == []


def test_query_returns_span_counts_and_digest(spark, medium_data):
    expected = []
    for row in read_table(spark, medium_data, "documents").collect():
        spans = shaped_by_hand(row.text, whole_match=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert any(row[5] for row in expected)
    assert_same_rows(queries.secret_spans(spark, medium_data), expected)


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        ('é🌳 "Password" : "hunter22"', 1, 0, 0, "assign:4:25"),
        ("token=" + "c0ffee" * 4, 1, 0, 1, "assign:0:30,hex:6:30"),
        ("AKIA" + "X" * 11 + "TOKEN=abcdef", 1, 1, 0, "access:0:20,assign:15:27"),
        ("password=short", 0, 0, 0, ""),
        (None, 0, 0, 0, ""),
    ]
    documents(spark, enumerate(text for text, *_ in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )
        for doc_id, (_, *counts, serialized_spans) in enumerate(cases)
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected)
