"""Find secrets in texts: keywords first, a pattern only where one occurs, then checksums.

An Aho-Corasick automaton finds all keywords in one pass. Each kind's pattern is tried only
at its own keywords, so a text without any costs no more than that pass. Tokens that carry
a checksum are reported only if it holds. Runs of hexadecimal digits have no keyword and
are searched for directly.
"""

from __future__ import annotations

import re
import zlib

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.spans import find_spans, listing, of_kinds
from meterflow.llm.tables import read

#: Order of kinds that start at the same place. ``platform`` and ``private_key`` add to the first three.
KINDS = ("assign", "access", "hex", "platform", "private_key")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Access tokens of code hosts and package registries: prefix, 30 characters, 6 of checksum.
_PLATFORM = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )?PRIVATE KEY-----")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign", "api_key": "assign",
    "akia": "access", "ghp_": "platform", "gho_": "platform", "ghu_": "platform", "ghs_": "platform", "ghr_": "platform",
    "npm_": "platform", "-----begin ": "private_key",
}
_ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def _checksum_holds(match: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of the ones before, in base 62."""
    value, digits = zlib.crc32(match[1].encode()), ""
    while value:
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return match[2] == digits.rjust(6, "0")


_RULES = {
    "assign": (_ASSIGN, lambda m: len(m[1]) >= 8),
    "access": (_ACCESS, lambda m: len(m[0]) >= 16),
    "platform": (_PLATFORM, _checksum_holds),
    "private_key": (_PRIVATE_KEY, lambda m: True),
}

_automaton = ahocorasick.Automaton()
for _word, _kind in _KEYWORDS.items():
    _automaton.add_word(_word, (len(_word), _kind))
_automaton.make_automaton()


def secrets_in(text: str) -> list[tuple[str, int, int, float]]:
    """Spans of secrets by start, then kind. Within a kind they don't overlap; the leftmost counts.

    A match that fails its length or checksum is passed over whole.
    """
    lower = text.lower()
    if len(lower) != len(text):  # a letter whose lower case is longer would shift the rest
        lower = text.translate(_ASCII_LOWER)
    places: dict[str, list[int]] = {}
    for end, (length, kind) in _automaton.iter(lower):
        places.setdefault(kind, []).append(end - length + 1)
    spans = [("hex", m.start(), m.end(), 1.0) for m in _HEX.finditer(text)]
    for kind, starts in places.items():
        (pattern, valid), free = _RULES[kind], 0
        for start in sorted(starts):
            if start >= free and (match := pattern.match(text, start)):
                free = match.end()
                if valid(match):
                    spans.append((kind, start, free, 1.0))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(text: Column) -> Column:
    """Array of spans with secrets in each text; empty for a missing text."""
    return find_spans(text, secrets_in)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by kind and all spans of secrets in every document, with a digest of the basic kinds.

    One row for each row of ``documents``, repeated ones too; only ``doc_id`` and ``text`` are read.
    """
    found = read(spark, data_dir, "documents").select("doc_id", secrets(F.col("text")).alias("found"))
    counts = [F.size(of_kinds(F.col("found"), (kind,))).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    digest = F.sha2(listing(of_kinds(F.col("found"), BASE_KINDS)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listing(F.col("found")).alias("spans"))
