"""Test checksum validation and that the keyword prefilter misses no match. All secrets are fake."""

import re
import string
import zlib
from random import Random

from starward.llm.secret_scan import find_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, with_clashing_columns
from tests.support import values

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
# Each rule is (kind, pattern, capture group to check, minimum length of that group).
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_scan(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def with_crc32(prefix: str, body: str) -> str:
    digits = string.digits + string.ascii_letters.swapcase()
    checksum = zlib.crc32(body.encode())
    return (
        prefix
        + body
        + "".join(digits[checksum // 62**power % 62] for power in range(5, -1, -1))
    )


def test_spans_match_reference_regex_scan(spark):
    random = Random(1)
    parts = [
        "ToKen",
        "passwd",
        "PASSWORD",
        "api_key",
        "apikey",
        "secret",
        "toKen",
        "ſecret",
    ]
    parts += ["=", "=", ": ", '"', " ", "\n", "😀"]
    parts += ["AKIA", "akia", "Q7" * 6, "a1" * 8, "c0" * 8, "f"]
    texts = ["".join(random.choices(parts, k=30)) for _ in range(1500)]
    rows = [*EDGE_CASE_ROWS, *enumerate([*texts, "token=token: 12345678"], 100)]
    expected = sort_rows(
        (doc_id, reference_scan(text), "mine") for doc_id, text in rows
    )
    assert {span[0] for _, spans, _ in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    secrets_df = find_secrets(with_clashing_columns(documents(spark, rows)))
    assert values(secrets_df, "doc_id", "secrets", "row") == expected
    assert find_secrets(documents(spark, [])).isEmpty()


def test_checksummed_formats_require_valid_checksum(spark):
    # Uses an all-zero key and the standard example card and account numbers.
    secrets = [
        ("github", "", with_crc32("ghp_", "MadeUp" * 5)),
        ("npm", "", with_crc32("npm_", "NoKey" * 6)),
        ("age", "", "AGE-SECRET-KEY-1" + "Q" * 52 + "8H00W3"),
        ("card", "Card number: ", "4111 1111 1111 1111"),
        ("iban", "IBAN ", "GB82 WEST 1234 5698 7654 32"),
    ]
    valid_texts = [f"😀 {label}{secret}." for _, label, secret in secrets]
    invalid_texts = [
        f"{text[:-2]}{9 if text[-2] != '9' else 8}." for text in valid_texts
    ]
    actual = values(
        find_secrets(documents(spark, enumerate(valid_texts + invalid_texts))),
        "doc_id",
        "secrets",
    )
    spans = [
        [(kind, 2 + len(label), 2 + len(label + secret))]
        for kind, label, secret in secrets
    ]
    assert actual == list(enumerate(spans + [[]] * len(invalid_texts)))
