"""Personal data in texts.

Regular expressions propose spans and checks confirm them: the Luhn sum of card
numbers, the remainder by 97 of bank account numbers.  Forms that other numbers
share as well count only where a word nearby says what they are."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("score", "double"))

#: Kinds that are found by form and check alone, in the order of equal starts.
CERTAIN = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
LEAST_ACCOUNT = 15
#: Characters of an account number by country; others may have any length.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

#: Characters before and after a span in which context words count.
NEARBY = 40
#: What a context word adds, and the least score of a span that is reported.
CONTEXT, LEAST = 0.4, 0.6


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (doubled + sum(map(int, number[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    moved = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in moved[4:] + moved[:4])) % 97 == 1


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans of international bank account numbers.  Capitals and digits behind a
    number look like more of it, so each end of a word is tried: that of the country's
    length first, then the longest."""
    at = 0
    while m := ACCOUNT.search(text, at):
        ends = [i for i, c in enumerate(m[0] + " ") if c == " " and i - m[0].count(" ", 0, i) >= LEAST_ACCOUNT and mod97(m[0][:i])]
        if ends:
            length = ACCOUNT_LENGTHS.get(m[0][:2])
            at = m.start() + max(ends, key=lambda i: (i - m[0].count(" ", 0, i) == length, i))
            yield m.start(), at
        else:
            at = m.start() + 1


def all_of(form: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text, find=re.compile(form).finditer: (m.span() for m in find(text))


#: kind, what finds its spans, score without context, words that raise it
LIKELY: list[tuple[str, Callable[[str], Iterator[tuple[int, int]]], float, re.Pattern]] = [
    ("iban", accounts, 0.9, re.compile(r"iban|account|konto|compte|cuenta", re.I)),
    ("phone", all_of(r"(?<![\w.+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])"), 0.3, re.compile(r"phone|\btel|call|mobile|\bfax", re.I)),
    ("ssn", all_of(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"), 0.3, re.compile(r"\bssn\b|social security", re.I)),
]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+, found from the @
    signs so that long words cost no more than others."""
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        start = end + len(text[end:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        at = end = domain.end() if domain else at + 1


def certain(text: str) -> list[tuple[str, int, int]]:
    found = [("email", a, b) for a, b in emails(text)]
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
        found += [("card", *m.span()) for m in CARD.finditer(text) if 12 <= len(n := digits(m[0])) <= 19 and luhn(n)]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], CERTAIN.index(s[0])))


def personal_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) in code points, by start.  Certain spans score 1;
    likely ones are left out where they overlap others."""
    if not text:
        return []
    spans = [(*s, 1.0) for s in certain(text)]
    starts, ends = [], []  # of what is taken, in order and apart
    for _, a, b, _ in spans:
        if ends and a < ends[-1]:
            ends[-1] = max(b, ends[-1])
        else:
            starts.append(a)
            ends.append(b)
    for kind, find, score, words in LIKELY if DIGIT.search(text) else ():
        for a, b in find(text):
            near = words.search(text[max(0, a - NEARBY) : a]) or words.search(text[b : b + NEARBY])
            total = min(1.0, score + CONTEXT * bool(near))
            place = bisect_left(starts, b)
            if total >= LEAST and (not place or ends[place - 1] <= a):
                spans.append((kind, a, b, total))
                starts.insert(place, a)
                ends.insert(place, b)
    order = [*CERTAIN, "iban", "ssn"]
    return sorted(spans, key=lambda s: (s[1], order.index(s[0])))


def masks(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind in angle brackets) of what to mask, by start.  Spans that
    overlap are one, named by the first."""
    out: list[tuple[int, int, str]] = []
    for kind, a, b, _ in personal_spans(text):
        if out and a < out[-1][1]:
            start, end, mask = out.pop()
            out.append((start, max(end, b), mask))
        else:
            out.append((a, b, f"<{kind}>"))
    return out


def masked(text: str | None) -> str | None:
    """The text with each piece of personal data replaced by its mask."""
    out, end = [], 0
    for a, b, mask in masks(text):
        out += [text[end:a], mask]
        end = b
    return "".join([*out, text[end:]]) if out else text


@F.pandas_udf(SPANS)
def spans_of(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [dict(zip(("kind", "start", "end", "score"), s)) for s in personal_spans(t)])


@F.pandas_udf(T.StringType())
def masked_text(texts: pd.Series) -> pd.Series:
    return texts.map(masked, na_action="ignore")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `spans`: kind, start and end (code points, end exclusive) and score of each
    piece of personal data in `text`, by start.

    Whole texts are searched.  A null or empty text has no spans.  Every row and
    column is kept; a column named `spans` is replaced."""
    return docs.withColumn("spans", spans_of("text"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each piece of personal data in `text` by its kind, as in <email>.  A
    null text stays null; every row and other column is kept."""
    return docs.withColumn("text", masked_text("text"))
