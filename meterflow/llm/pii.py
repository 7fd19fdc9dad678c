"""Find personal data in texts: patterns propose spans, checksums confirm them, context adds to the score."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.spans import find_spans, listing, of_kinds
from meterflow.llm.tables import read

#: ``iban`` and ``birth_date`` add to the first four.
KINDS = ("email", "ip", "card", "phone", "iban", "birth_date")
BASE_KINDS = KINDS[:4]
LEAST_SCORE = 0.5
#: Characters on each side of a span that are searched for context words.
CONTEXT = 40

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", re.ASCII)
#: Characters of a bank account by its country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_DATE = re.compile(r"\b(?:[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][01]?[0-9][./][0-9]{4})\b", re.ASCII)
_NOT_DIGITS = re.compile(r"[^0-9]+")

#: Whole words near a span that make its kind likelier, in any case.
_WORDS = {
    kind: re.compile(rf"(?<![^\W\d_])(?:{words})(?![^\W\d_])", re.IGNORECASE)
    for kind, words in {
        "email": "e?mails?|contact", "ip": "ip|address|host", "card": "cards?|visa|credit|payment", "phone": "(?:tele)?phone|call|tel|mobile",
        "iban": "iban|bank|account", "birth_date": "born|birth|birthday|birthdate|dob",
    }.items()
}
_LONGEST_WORD = 10
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.9, "phone": 0.6, "iban": 0.9, "birth_date": 0.2}


def luhn_holds(digits: str) -> bool:
    """The check digit of payment cards: every second digit from the right counts twice."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97_holds(iban: str) -> bool:
    """The check digits of bank accounts: letters count from A = 10, the first four go last."""
    moved = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in moved[4:] + moved[:4])) % 97 == 1


def _emails(text: str) -> list[tuple[int, int]]:
    """Looking back from each @ costs linear time also in a long run of letters."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (match := _DOMAIN.match(text, at)):
            free = match.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def _ibans(text: str) -> list[tuple[int, int]]:
    """What follows an account in capitals may be in the match, so it is cut to its country's length.

    After one that fails its check the search goes on behind its check digits.
    """
    found, at = [], 0
    while match := _IBAN.search(text, at):
        start, end = match.span()
        if length := _IBAN_LENGTHS.get(text[start : start + 2]):
            places = [i for i in range(start, end) if text[i] != " "]
            end = places[length - 1] + 1 if length <= len(places) else start
        whole = end > start and not re.match(r"\w", text[end : end + 1], re.ASCII)
        if whole and mod_97_holds(text[start:end]):
            found.append((start, end))
            at = end
        else:
            at = start + 4
    return found


def _ip_valid(span: str) -> bool:
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in span.split(".")))


def _card_valid(span: str) -> bool:
    digits = _NOT_DIGITS.sub("", span)
    return 16 <= len(digits) <= 19 and luhn_holds(digits)


def _phone_valid(span: str) -> bool:
    return 8 <= sum(c.isdigit() for c in span) <= 15


def _with_context(text: str, kind: str, start: int, end: int) -> float:
    word = _WORDS[kind]
    after = word.search(text, end, end + CONTEXT + _LONGEST_WORD)
    near = word.search(text, max(0, start - CONTEXT), start) or (after and after.start() < end + CONTEXT)
    return min(1.0, _SCORES[kind] + 0.35 * bool(near))


def personal_data_in(text: str) -> list[tuple[str, int, int, float]]:
    """Spans of personal data by kind, then start, each with its score.

    Within a kind spans don't overlap; the leftmost match counts and one that fails its check
    is passed over whole, but for bank accounts. Basic kinds are returned at any score, the others from ``LEAST_SCORE``.
    """
    spans = [("email", start, end) for start, end in _emails(text)]
    for kind, pattern, valid in (
        ("ip", _IP, _ip_valid), ("card", _CARD, _card_valid), ("phone", _PHONE, _phone_valid),
    ):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    spans += [("iban", *span) for span in _ibans(text)]
    spans += [("birth_date", *m.span()) for m in _DATE.finditer(text)]
    scored = [(*span, _with_context(text, *span)) for span in spans]
    return [s for s in scored if s[0] in BASE_KINDS or s[3] >= LEAST_SCORE]


def personal_data(text: Column) -> Column:
    """Array of spans with personal data in each text; empty for a missing text."""
    return find_spans(text, personal_data_in)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by kind and all spans of personal data in every document, with a digest of the basic kinds.

    One row for each row of ``documents``, repeated ones too; only ``doc_id`` and ``text`` are read. Missing and
    empty texts have no spans, and an empty table gives no rows. ``scores`` has the score of each span in ``spans``.
    """
    found = read(spark, data_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    counts = [F.size(of_kinds(F.col("found"), (kind,))).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    digest = F.sha2(listing(of_kinds(F.col("found"), BASE_KINDS)), 256)
    scores = F.array_join(F.transform("found", lambda s: F.round(s["score"], 2).cast("string")), ",")
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listing(F.col("found")).alias("spans"), scores.alias("scores"))
