"""Secret detection and masking.

A single Aho-Corasick pass finds the keywords for all secret kinds. Each kind's regex runs only at offsets where one
of its keywords starts, and matches are then validated by minimum length or embedded checksum.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import per_text
from panelspark.llm.corpus import sanitize_text

MASK = "[SECRET]"

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
# Keyword matching is case-insensitive and maps every hex digit to "0", so a keyword of zeros matches any hex
# string of the same length.
_FOLD_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)


class SecretKind(NamedTuple):
    """Detection rule for one kind of secret. Every `pattern` match that passes `is_valid` must start with a keyword.

    No keyword may contain another. If the pattern has a group named `secret`, masking starts at that group.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool]


class Finding(NamedTuple):
    """A match spanning [`start`, `end`), in code points. The secret value begins at `secret_start`."""

    kind: str
    start: int
    end: int
    secret_start: int


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


def _has_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(match["check"], _BASE62)


def _has_luhn_digit(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _has_base58_check(match: re.Match) -> bool:
    decoded = _decode_base_n(match[0], _BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


# Secrets detected by pattern alone: values assigned to credential-like names, access key ids and hex strings.
SHAPE_KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match["secret"]) >= 12,
    ),
    SecretKind(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18
    ),
    SecretKind("hex", ("0" * 16,), r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
)

# Published formats with an embedded checksum: GitHub and npm tokens, payment cards and extended private wallet keys.
CHECKSUM_KINDS = (
    SecretKind(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_(?P<body>[0-9A-Za-z]{30})(?P<check>[0-9A-Za-z]{6})",
        _has_crc32,
    ),
    SecretKind(
        "card",
        ("0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"\b[2-6]\d{3}(?:\d{11,12}|(?: \d{4}){3}|(?:-\d{4}){3})\b",
        _has_luhn_digit,
    ),
    SecretKind("wallet_key", ("xprv",), f"xprv[{_BASE58}]{{107}}", _has_base58_check),
)

KINDS = SHAPE_KINDS + CHECKSUM_KINDS


class Scanner:
    """Scans individual texts for the configured kinds of secret."""

    def __init__(self, kinds: Sequence[SecretKind] = KINDS) -> None:
        self._kinds = kinds
        self._patterns = [re.compile(kind.pattern, re.ASCII) for kind in kinds]
        self._keywords = ahocorasick.Automaton()
        for index, kind in enumerate(kinds):
            for keyword in map(_fold_to_ascii, kind.keywords):
                self._keywords.add_word(
                    keyword, [*self._keywords.get(keyword, []), (index, len(keyword))]
                )
        self._keywords.make_automaton()

    def scan(self, text: str) -> list[Finding]:
        """Return each kind's leftmost non-overlapping matches that pass validation, ordered by start, then kind."""
        hits = self._keywords.iter(_fold_to_ascii(text))
        findings = {}
        last_match_end = [0] * len(self._kinds)
        for start, index in (
            (last + 1 - length, index)
            for last, entries in hits
            for index, length in entries
        ):
            if start >= last_match_end[index] and (
                match := self._patterns[index].match(text, start)
            ):
                last_match_end[index] = match.end()
                if self._kinds[index].is_valid(match):
                    secret_start = match.start(match.re.groupindex.get("secret", 0))
                    findings[start, index] = Finding(
                        self._kinds[index].name, start, match.end(), secret_start
                    )
        return [findings[key] for key in sorted(findings)]

    def masked(self, text: str, mask: str) -> str | None:
        """Replace secrets with `mask`, merging overlapping or adjacent ones. Return None if there are no secrets."""
        parts, cursor = [], 0
        for start, end in sorted(
            (finding.secret_start, finding.end) for finding in self.scan(text)
        ):
            if start > cursor or not parts:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None


def find_secrets(docs: DataFrame, kinds: Sequence[SecretKind] = KINDS) -> DataFrame:
    """Add `secrets`, an array of `Finding` structs that is empty for null or empty text.

    Rows are scanned independently, without truncation or a shuffle, so ids may be null or duplicated. Input columns
    are preserved, except that an existing `secrets` column is overwritten.
    """
    finding_type = pa.struct(
        {
            name: pa.string() if name == "kind" else pa.int64()
            for name in Finding._fields
        }
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(Scanner(kinds).scan, texts.to_pylist())), pa.list_(finding_type)
        )

    return_type = (
        "array<struct<kind string, start bigint, end bigint, secret_start bigint>>"
    )
    return docs.withColumn(
        "secrets", per_text(scan_batch, return_type)(sanitize_text())
    )


def mask_secrets(
    docs: DataFrame, kinds: Sequence[SecretKind] = KINDS, mask: str = MASK
) -> DataFrame:
    """Replace each secret in the `text` column with `mask`. Texts without secrets, including nulls, are unchanged."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        scanner = Scanner(kinds)
        return pa.array(
            [scanner.masked(text, mask) for text in texts.to_pylist()], pa.string()
        )

    return docs.withColumn(
        "text", F.coalesce(per_text(mask_batch, "string")(sanitize_text()), "text")
    )


def _fold_to_ascii(text: str) -> str:
    """Normalize text for keyword matching, emitting one ASCII character per code point to preserve offsets."""
    return text.encode("ascii", "replace").translate(_FOLD_TABLE).decode("ascii")
