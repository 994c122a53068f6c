"""Find personal data: patterns propose spans, checksums confirm them, context scores them.

Matches of a pattern and the text between them are taken with native string functions; the
lengths of both give each match its position. Four kinds are always reported when their
check passes: e-mail addresses, IPv4 addresses, card numbers (Luhn) and phone numbers in
international form. Further spans are reported when their score reaches a threshold: a
confirmed checksum (IBAN, mod 97; shorter card numbers, Luhn) or a fitting shape (identity numbers,
access tokens) gives a start value, and words near the span raise or lower it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import let

_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive quantifiers keep the match linear. A match may start right after the last one
# (\G) or where no character of its first part precedes it; other starts cannot succeed.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Characters of an IBAN by country. Without them a match would take in words that follow.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_BY_COUNTRY = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}"
                       for size, codes in IBAN_COUNTRIES.items())
_LISTED = "|".join(IBAN_COUNTRIES.values()).replace(" ", "|")
# Countries not listed may use any length.
IBAN = (rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_BY_COUNTRY}"
        rf"|(?!{_LISTED})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}})\b")
# Keys and access tokens: long runs of letters and digits, of both kinds.
SECRET = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+"
NATIONAL_ID = r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"

_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
_NO_NATIONAL_ID = r"^(?:000|666|9)|-00-|-0000$"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid_card(match: Column, shortest: int, longest: int) -> Column:
    return let(_digits(match), lambda d: F.length(d).between(shortest, longest) & F.call_function("luhn_check", d))


def _valid_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def valid_iban(match: Column) -> Column:
    """Mod-97 check: country and check digits move to the end, letters count from A = 10."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return (F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(step(r, c))) == 1
            ) & F.length(plain).between(15, 34)


@dataclass(frozen=True)
class Kind:
    """A kind of span: its pattern, its check, and whether context decides on it."""

    name: str
    pattern: str
    check: object
    needs: str  # a character or text without which the pattern cannot match
    # None: reported whenever the check passes.
    start_score: float | None = None
    for_it: str = ""
    against_it: str = ""


BASE = (
    Kind("email", EMAIL, lambda m: F.lit(True), "@"),
    Kind("ip", IP, lambda m: m.rlike(_IP_PARTS), "."),
    Kind("card", CARD, lambda m: _valid_card(m, 16, 19), ""),
    Kind("phone", PHONE, _valid_phone, "+"),
)
SCORED = (
    Kind("iban", IBAN, valid_iban, "", 0.7, r"\b(iban|bank|account|konto|compte|cuenta|bic|swift)\b",
         r"\b(isbn|order|sha|hash|token|serial)\b"),
    Kind("short_card", CARD, lambda m: _valid_card(m, 13, 15), "", 0.3,
         r"\b(card|visa|amex|credit|karte|carte|tarjeta)\b", r"\b(isbn|ean|gtin|order|serial|tracking)\b"),
    Kind("national_id", NATIONAL_ID, lambda m: ~m.rlike(_NO_NATIONAL_ID), "-", 0.3,
         r"\b(ssn|social security|tax ?id|national id)\b", r"\b(order|part|serial|phone|fax)\b"),
    Kind("secret", SECRET, lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"), "", 0.3,
         r"(token|secret|password|passwd|credential|bearer|authorization|(api|access|private)[ _-]?key)",
         r"\b(sha-?[0-9]*|md5|commit|checksum|digest|hash|isbn)\b"),
)
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.4
MIN_SCORE = 0.6


def kind_spans(text: Column, kind: Kind) -> Column:
    """Array of ``(kind, start, end, score)`` of one kind, in text order.

    Positions are code points, the end exclusive. Matches are leftmost and do not overlap
    within the kind; one that fails its check is dropped without another try.
    """
    def located(gaps: Column, matches: Column) -> Column:
        """Positions from the lengths of the gaps between matches."""
        def add(acc: Column, m: Column, i: Column) -> Column:
            start = acc["at"] + F.length(F.get(gaps, i))
            before = F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS))
            after = F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS))
            near = F.lower(F.concat_ws(" ", before, after))
            if kind.start_score is None:
                score = F.lit(1.0)
            else:
                score = (F.lit(kind.start_score) + near.rlike(kind.for_it).cast("double") * CONTEXT_WEIGHT
                         - near.rlike(kind.against_it).cast("double") * CONTEXT_WEIGHT)
            span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"),
                            (start + F.length(m)).alias("end"), score.cast("double").alias("score"))
            good = F.coalesce(kind.check(m), F.lit(False))
            return F.struct((start + F.length(m)).alias("at"),
                            F.when(good, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

        empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
        indexed = F.transform(matches, lambda m, i: F.struct(m.alias("m"), i.alias("i")))
        return F.aggregate(indexed, F.struct(F.lit(0).alias("at"), empty.alias("spans")),
                           lambda acc, x: add(acc, x["m"], x["i"]), lambda acc: acc["spans"])

    found = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                lambda m: F.when(F.size(m) > 0, let(F.split(text, kind.pattern, -1), lambda g: located(g, m))))
    possible = F.contains(text, F.lit(kind.needs)) if kind.needs else F.lit(True)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.coalesce(F.when(possible, found), none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` of every document row.

    ``spans`` holds all base spans, then scored spans of at least ``MIN_SCORE``, by kind and
    start. NULL and empty texts have no spans; repeated rows each get their own result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    per_kind = [kind_spans(F.col("text"), k) for k in BASE]
    per_kind += [F.filter(kind_spans(F.col("text"), k), lambda s: s["score"] >= MIN_SCORE) for k in SCORED]
    return docs.select("doc_id", text.alias("text")).select("doc_id", "text", F.concat(*per_kind).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, name: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("long")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of personal data by kind in every document, with all spans."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
    spans = F.col("spans")
    counts = [_count(spans, k.name).alias(f"n_{k.name}") for k in BASE]
    found_any = F.size(spans).cast("long").alias("n_spans")
    base = F.filter(spans, lambda s: s["kind"].isin([k.name for k in BASE]))
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(spans).alias("spans"), found_any)
