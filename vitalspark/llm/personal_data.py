"""Finding and masking personal data.

One Aho-Corasick scan finds anchors: at-signs, plus-signs, address schemes and
words that announce an identifier.  A small deterministic parser at each
anchor expands it to the boundaries of the whole item and validates it.
Number groups have no anchor of their own and are found by their digit runs.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from vitalspark.llm.texts import map_texts
from vitalspark.sources.tables import read_table

# Kinds in the order in which items that start together are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

SCHEMES = ("http://", "https://", "ftp://", "www.")
CUES = ("account", "acct", "iban", "passport", "ssn", "customer id", "user id", "username", "login",
        "password", "passwd", "secret", "token", "api key", "api_key")
KEY_PREFIXES = ("AKIA", "ASIA")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
NUMBER_RUN = re.compile(r"[0-9][0-9.]{6,}+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
URL_REST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]{1,5})?(?:[/?#][^\s\"'<>]*)?")
# What stands between a cue and its identifier, with and without a word.
LEADS = (re.compile(r"\s?(?:no\.?|number|nr\.?)\s?[:=#]?\s?[\"']?", re.IGNORECASE),
         re.compile(r"\s?[:=#]?\s?[\"']?"))
IDENTIFIER = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]{4,}+")
IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:\s?[A-Za-z0-9]{4}){2,7}(?:\s?[A-Za-z0-9]{1,3})?")
KEY_REST = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")
DIGIT = re.compile(r"[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """All anchors in lower case."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("email", 1))
    automaton.add_word("+", ("phone", 1))
    for scheme in SCHEMES:
        automaton.add_word(scheme, ("url", len(scheme)))
    for cue in CUES:
        automaton.add_word(cue, ("account", len(cue)))
    for prefix in KEY_PREFIXES:
        automaton.add_word(prefix.lower(), ("key", len(prefix)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def is_address(match: str) -> bool:
    return all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in match.split("."))


def iban_end(text: str, start: int) -> int | None:
    """Where the account number that starts here ends, printed in groups or in
    one piece: after the last whole group with which its checksum is right."""
    match = IBAN.match(text, start)
    end = match.end() if match else start
    while end - start >= 15:
        if not text[end:end + 1].isalnum() and text[end - 1].isalnum():
            compact = "".join(text[start:end].split())
            if int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1:
                return end
        end -= 1
    return None


def find(text: str | None) -> list[Span]:
    """All items of a whole text as (kind, start, end), by start, then kind.

    Positions count code points; the end is exclusive.  Items of one kind never
    overlap.  Null and empty texts have none.
    """
    if not text:
        return []
    found: list[Span] = []
    ends = dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, end: int) -> None:
        found.append((kind, start, end))
        ends[kind] = end

    plain = 0  # the end of the last run that has no digit and so is no identifier

    def identifier(after: int) -> tuple[int, int] | None:
        nonlocal plain
        for lead in LEADS:
            if before := lead.match(text, after):
                start = before.end()
                if end := iban_end(text, start):
                    return start, end
                if start >= plain and (run := IDENTIFIER.match(text, start)):
                    if DIGIT.search(text, start, run.end()):
                        return start, run.end()
                    plain = run.end()
        return None

    # This capital alone would become two characters and shift all positions.
    for last, (anchor, length) in anchors().iter(text.replace("\u0130", "i").lower()):
        start, after = last + 1 - length, last + 1
        if anchor == "email":
            if start == ends["email"] or text[start - 1] not in LOCAL_PART or not (domain := DOMAIN.match(text, after)):
                continue
            begin = start
            while begin > ends["email"] and text[begin - 1] in LOCAL_PART:
                begin -= 1
            add("email", begin, domain.end())
        elif anchor == "phone":
            if start >= ends["phone"] and (match := PHONE.match(text, start)):
                ends["phone"] = match.end()
                if 10 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
                    add("phone", start, match.end())
        elif anchor == "url":
            if start >= ends["url"] and (match := URL_REST.match(text, after)):
                add("url", start, start + len(text[start:match.end()].rstrip(".,;:!?)]}")))
        elif start >= ends["account"] and (start == 0 or not text[start - 1].isalnum()):
            if anchor == "key":
                if text.startswith(KEY_PREFIXES, start) and (match := KEY_REST.match(text, after)):
                    add("account", start, match.end())
            elif span := identifier(after):
                add("account", *span)
    for run in NUMBER_RUN.finditer(text):
        for match in IP.finditer(text, run.start(), run.end()):
            if is_address(match[0]):
                found.append(("ip", match.start(), match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = NOT_DIGIT.sub("", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", match.start(), match.end()))
    found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return found


def mask(text: str | None) -> str | None:
    """The text with each item replaced by its kind in brackets; overlapping
    items are masked together under the first one's kind."""
    parts, at, spans = [], 0, find(text)
    for i, (kind, start, end) in enumerate(spans):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if spans else text


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType())]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and its items as ``spans``, an array of
    kind, start and end.  Null and empty texts have an empty array; repeated
    rows stay repeated."""
    return map_texts(docs, lambda texts: [[find(text) for text in texts]], [StructField("spans", SPANS)])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with masked texts and every other column unchanged.  Null texts
    stay null."""
    others = [name for name in docs.columns if name != "text"]
    masked = map_texts(docs, lambda texts: [[mask(text) for text in texts]],
                       [StructField("text", StringType())], keep=others)
    return masked.select(*docs.columns)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per kind and all spans of every document, spans written as
    ``kind:start:end`` and joined by commas."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = joined(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS)))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(base, 256).alias("base_sha256"), joined("spans").alias("spans"))
