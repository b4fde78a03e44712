"""Quality rules and personal data against plain rules.  All addresses, numbers and
junk lines are made up for the tests."""

import random
import re
from collections import Counter

from snapdiff.llm import personal, quality
from tests.llm.texts import SCHEMA, corpus, rows


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(grams)
    repeat = {j for i, g in enumerate(grams) if seen[g] > 1 for j in range(i, i + 3)}
    failed = len(words) < 50 or 100 * len(repeat) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeat), failed


def test_counts_and_verdict(spark):
    junk = " ".join(f"word{i}$$$" for i in range(80))
    clean = ". ".join(f"sentence number{i} has other words than{i + 1} these{i}" for i in range(20))
    docs = rows([*corpus(7), junk, clean, "a\nb\na\n \n \n", "\n".join(["line of text"] * 40)])
    got = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert {i: tuple(r)[1:7] for i, r in got.items()} == {d[0]: counts(d[1]) for d in docs}
    assert not any(r.kept and r.base_failed for r in got.values())
    junk_id, clean_id = len(docs) - 4, len(docs) - 3
    assert (got[junk_id].base_failed, got[junk_id].kept, got[clean_id].kept) == (False, False, True)


def test_good_documents_keep_their_columns(spark):
    df = spark.createDataFrame(rows(corpus(7)), SCHEMA)
    kept = {r.doc_id for r in quality.judge_documents(df).where("kept").collect()}
    good = quality.keep_good(df)
    assert good.columns == df.columns
    assert sorted(good.collect()) == sorted(r for r in df.collect() if r.doc_id in kept)


def test_order_of_rules_does_not_change_the_verdict(spark):
    df = quality.measured(spark.createDataFrame(rows(corpus(9)), SCHEMA))
    a, b = (quality.verdict(r) for r in (quality.RULES, quality.RULES[::-1]))
    assert df.where(a != b).count() == 0


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
OTHERS = {"ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_certain_spans_match_their_patterns():
    r = random.Random(4)
    number = lambda m: re.sub(r"\D", "", m[0])
    check = {
        "ip": lambda m: all(int(p) <= 255 for p in m[0].split(".")),
        "card": lambda m: 12 <= len(number(m)) <= 19 and personal.luhn(number(m)),
        "phone": lambda m: 9 <= len(number(m)) <= 15,
    }
    for _ in range(4000):
        text = "".join(r.choice(["a", "b.", "@", "-", "+", "1", "25", "4.", " ", "(", "é", "4111 1111 1111 1111", "x@y.zz"]) for _ in range(r.randint(0, 25)))
        want = [("email", *m.span()) for m in EMAIL.finditer(text)]
        for kind, form in OTHERS.items():
            want += [(kind, *m.span()) for m in re.finditer(form, text) if check[kind](m)]
        assert personal.certain(text) == sorted(want, key=lambda s: (s[1], personal.CERTAIN.index(s[0]))), text


def test_context_and_checksums():
    kinds = lambda t: [s[0] for s in personal.personal_spans(t)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 now") == ["iban"]
    assert kinds("pay to GB83 WEST 1234 5698 7654 32 now") == []
    assert kinds("call me: 555-123-4567") == ["phone"]
    assert kinds("part no. 555-123-4567") == []
    assert personal.masked("mail é@b a.b@c.de, 10.0.0.1") == "mail é@b <email>, <ip>"
    assert personal.masked(None) is None and personal.personal_spans("") == []


def test_account_numbers_before_capitals_and_digits():
    # Made-up sentences around the example numbers of the standard.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text in ("{} BIC: none", "{} 2024 was paid", "{} EUR 15", "{} {}", "AB12 3456 7890 12 {} OK", "{}, {} A1 B2"):
        assert personal.masked(text.format(german, british)) == text.format("<iban>", "<iban>")
    # Here the number and the next word have right check digits together as well.
    longer = next(t for i in range(1000) if personal.mod97(t := f"{german} {i:03}"))
    assert personal.masked(longer) == f"<iban>{longer[-4:]}"


def test_long_words_take_no_longer():
    assert personal.personal_spans("1" * 300_000 + "x" * 300_000 + " a@b.c") == [("email", 600_001, 600_006, 1.0)]


def test_spans_of_a_table(spark):
    df = spark.createDataFrame(rows(["to a@b.cc", None, ""]), SCHEMA)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal.find_personal_data(df).collect()}
    assert found == {0: [("email", 3, 9, 1.0)], 1: [], 2: []}
    assert [r.text for r in personal.mask_personal_data(df).orderBy("doc_id").collect()] == ["to <email>", None, ""]
    assert personal.find_personal_data(df.limit(0)).count() == 0 and quality.judge_documents(df.limit(0)).count() == 0
