"""Tests for secret detection and masking. All credentials, keys and card numbers are synthetic."""

import hashlib
import string
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.queries import secret_report
from panelspark.llm.secret_scan import (
    CHECKSUM_KINDS,
    SHAPE_KINDS,
    Scanner,
    find_secrets,
    mask_secrets,
)
from tests.llm import plain
from tests.llm.corpora import (
    with_conflicting_columns,
    create_docs_df,
    make_edge_case_rows,
    read_texts,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "secret",
        "ſecret",
        "toKen",
        "toKen",
        "api_key",
        "APIKEY",
        "AKIA",
        "akia",
    ],
    *[
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "🙂",
        "x",
        "00000000",
        "deadbeef",
        "DEADBEEF",
        "1234567",
        "a+/_.-",
    ],
]


def encode_base_n(number: int, alphabet: str, digits: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(digits))
    )


def service_token(prefix: str, body: str = "MadeUpForTheTest".ljust(30, "x")) -> str:
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return f"{prefix}_{body}{encode_base_n(zlib.crc32(body.encode()), base62, 6)}"


def wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(42) + np.random.default_rng(0).bytes(32)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    base58 = "".join(sorted(set(string.digits + string.ascii_letters) - set("0OIl")))
    return encode_base_n(int.from_bytes(payload + checksum), base58, 111)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_prefiltered_scan_matches_full_scan(text):
    assert [
        finding[:3] for finding in Scanner(SHAPE_KINDS).scan(text)
    ] == plain.find_secret_spans(text)


def test_match_below_min_length_still_consumes_input():
    assert Scanner().scan("token=secret: not-a-real-value") == []


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("service_token", service_token("ghp")),
        ("service_token", service_token("npm")),
        ("card", "4111 1111 1111 1111"),
        ("card", "378282246310005"),
        ("wallet_key", wallet_key()),
    ],
)
def test_detection_requires_valid_checksum(kind, secret):
    scanner = Scanner(CHECKSUM_KINDS)
    corrupted = secret[:-1] + "23"[secret.endswith("2")]
    assert scanner.scan(f"é🙂 {secret}, not {corrupted}.") == [
        (kind, 3, 3 + len(secret), 3)
    ]


def test_report_matches_full_scan_on_sample_corpus(spark, sample_dir):
    report = secret_report(spark, sample_dir).collect()
    texts = read_texts(sample_dir)
    assert len(report) == len(texts) and any(row.n_assign for row in report)
    for row in report:
        spans = [
            ":".join(map(str, span))
            for span in plain.find_secret_spans(texts[row.doc_id])
        ]
        assert row[1:4] == tuple(
            sum(span.startswith(kind.name) for span in spans) for kind in SHAPE_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_masking_changes_only_secrets_in_edge_case_rows(spark, odd_docs):
    padding = "ü " * 600_000
    docs_df = odd_docs.union(
        with_conflicting_columns(
            create_docs_df(
                spark, [(None, f'{padding}token = "{"ab12" * 10}" and {"f" * 16}')]
            )
        )
    )
    masked_df = mask_secrets(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    expected_text = f'{padding}token = "[SECRET]" and [SECRET]'
    assert_same_rows(
        masked_df.select("doc_id", "text"),
        [*make_edge_case_rows(), (None, expected_text)],
    )
    secret_counts_df = find_secrets(docs_df).selectExpr("size(secrets)")
    assert_same_rows(secret_counts_df, [(0,)] * len(make_edge_case_rows()) + [(3,)])


def test_empty_input(no_docs):
    assert find_secrets(no_docs).collect() == mask_secrets(no_docs).collect() == []
