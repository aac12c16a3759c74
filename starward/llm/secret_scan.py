"""Detect credentials in text using a keyword prefilter, regex matching and checksum validation.

An Aho-Corasick automaton finds the keywords of all rules in one pass. A rule's pattern is tried
only where one of its keywords starts, and formats that embed a checksum must also pass it.
"""

import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from starward.llm.tasks import map_texts

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# The alphabet and the checksum generator of Bech32 (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Keywords are matched against folded text. Mapping hex digits to "0" gives bare hex a keyword too.
FOLD_CASE = bytes(range(256)).lower()
FOLD_HEX = bytes.maketrans(b"0123456789abcdef", b"0" * 16)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    A match of `pattern` counts only if it starts with a keyword after `folding` is applied. No
    keyword may contain another. The reported span is the pattern's `secret` group if it has one,
    otherwise the whole match.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool]
    folding: bytes = FOLD_CASE


def _has_valid_crc32(match: re.Match) -> bool:
    expected_crc = 0
    for digit in match["checksum"]:
        expected_crc = expected_crc * 62 + _BASE62.index(digit)
    return expected_crc == zlib.crc32(match["body"].encode())


def _has_valid_bech32_checksum(match: re.Match) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(ord(char), 32) for char in prefix))
    remainder = 1
    for value in (*high_bits, 0, *low_bits, *map(_BECH32.index, data)):
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def _has_valid_luhn_checksum(match: re.Match) -> bool:
    digits = [int(char) for char in reversed(match["secret"]) if char.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _has_valid_iban_checksum(match: re.Match) -> bool:
    iban = match["secret"].replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


# These formats have no checksum, so they are validated by length only.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    SecretRule(
        "access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16
    ),
    SecretRule(
        "hex", ("0" * 32,), r"[0-9a-f]+", lambda match: len(match[0]) >= 32, FOLD_HEX
    ),
)
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})\b",
        _has_valid_crc32,
    ),
    SecretRule(
        "npm",
        ("npm_",),
        r"\bnpm_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})\b",
        _has_valid_crc32,
    ),
    SecretRule(
        "age",
        ("age-secret-key-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}\b",
        _has_valid_bech32_checksum,
    ),
    SecretRule(
        "card",
        ("card", "visa", "amex"),
        r"(?i)(?:card|visa|amex)(?: number| no)?\W{1,4}(?P<secret>[2-6](?:[ -]?\d){12,15})\b",
        _has_valid_luhn_checksum,
    ),
    SecretRule(
        "iban",
        ("iban",),
        r"(?i:iban)\W{1,4}(?P<secret>[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
        _has_valid_iban_checksum,
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + CHECKSUM_RULES
) -> DataFrame:
    """Add a `secrets` column with each secret's `kind`, `start` and exclusive `end` in code points.

    Each rule's matches are leftmost and non-overlapping; a match that fails validation is dropped
    but still consumes its text. Spans are sorted by start, then by rule order. Non-ASCII characters
    are replaced with `?` before matching.

    Each row is scanned in full and independently, so ids may be null or duplicated. Null or empty
    text has no secrets, and empty input produces an empty result.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = _SecretScanner(rules)
        return pa.array(
            [scanner.spans(text) for text in texts.to_pylist()], _SPANS_TYPE
        )

    spans = map_texts(scan_batch, "array<struct<kind: string, start: long, end: long>>")
    return docs.withColumn("secrets", spans)


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern) for rule in rules]
        self._automata = {rule.folding: ahocorasick.Automaton() for rule in rules}
        for rule_index, rule in enumerate(rules):
            automaton = self._automata[rule.folding]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (len(keyword), rule_index)]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        ascii_bytes = text.encode("ascii", "replace")
        ascii_text = ascii_bytes.decode()
        last_end = [0] * len(self._rules)
        findings = []
        for pos, rule_index in self._keyword_hits(ascii_bytes):
            if pos >= last_end[rule_index] and (
                match := self._patterns[rule_index].match(ascii_text, pos)
            ):
                last_end[rule_index] = match.end()
                if self._rules[rule_index].is_valid(match):
                    start, end = match.span(match.re.groupindex.get("secret", 0))
                    findings.append((start, rule_index, end))
        return [
            (self._rules[rule_index].kind, start, end)
            for start, rule_index, end in sorted(findings)
        ]

    def _keyword_hits(self, ascii_bytes: bytes) -> Iterator[tuple[int, int]]:
        for folding, automaton in self._automata.items():
            for end_index, keywords in automaton.iter(
                ascii_bytes.translate(folding).decode()
            ):
                yield from (
                    (end_index + 1 - length, rule_index)
                    for length, rule_index in keywords
                )
