import json

import pytest
import xxhash
from pyspark.sql import functions as F

from snapdiff.functions.jsontext import json_object_sql, quote_literal, quote_sql, stored_key_order
from snapdiff.functions.sqltext import lit_sql
from snapdiff.functions.text import UNICODE_WHITE_SPACE, unicode_trim, utf16_length
from snapdiff.functions.fingerprint import xxh3_hex
from tests.bruteforce import WHITE_SPACE

ODD_TEXTS = [
    "plain",
    "",
    'quote " and backslash \\',
    "tab\tnew\nline\rcr\bbs\fff",
    "unit\x1fsep \x00 nul \x0b vt \x7f del",
    "café 中文 \U0001f4b3 card",
    "\\u001f literal escape text",
]


def test_white_space_set_is_the_unicode_property():
    assert sorted(UNICODE_WHITE_SPACE) == sorted(WHITE_SPACE)
    assert len(set(UNICODE_WHITE_SPACE)) == 25


def test_unicode_trim_strips_all_white_space_and_nothing_else(spark):
    rows = [(c + "ab c" + c,) for c in WHITE_SPACE] + [("\u200bx\u200b",), ("\ufeffx",), ("\x1fx\x1f",)]
    out = [r[0] for r in spark.createDataFrame(rows, "v string").select(unicode_trim(F.col("v"))).collect()]
    assert out[: len(WHITE_SPACE)] == ["ab c"] * len(WHITE_SPACE)
    assert out[len(WHITE_SPACE):] == ["\u200bx\u200b", "\ufeffx", "\x1fx\x1f"]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_sql_literal_round_trips(spark, text):
    assert spark.range(1).select(F.expr(lit_sql(text))).first()[0] == text


def test_quote_matches_compact_json(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "v string")
    got = [r[0] for r in df.select(F.expr(quote_sql("v"))).collect()]
    assert got == [json.dumps(t, ensure_ascii=False) for t in ODD_TEXTS]
    assert got == [quote_literal(t) for t in ODD_TEXTS]


def test_quote_keeps_null(spark):
    assert spark.createDataFrame([(None,)], "v string").select(F.expr(quote_sql("v"))).first()[0] is None


def test_json_object_orders_and_separators(spark):
    names = ["bb", "a", "ccc", "é"]
    order = stored_key_order(names)
    assert order == ["a", "bb", "é", "ccc"]
    df = spark.createDataFrame([("1", None, "x\ny", "2")], "a string, bb string, ccc string, `é` string")
    entries = [(n, quote_sql(f"`{n}`")) for n in order]
    got = df.select(F.expr(json_object_sql(entries, compact=False))).first()[0]
    assert got == '{"a": "1", "é": "2", "ccc": "x\\ny"}'
    got = df.select(F.expr(json_object_sql(entries, compact=True))).first()[0]
    assert got == '{"a":"1","é":"2","ccc":"x\\ny"}'


def test_fingerprint_is_xxh3_of_utf8(spark):
    texts = ['{"a":"1"}', '{"k":"café"}', ""]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(xxh3_hex(F.col("p"))).collect()]
    assert got == [xxhash.xxh3_64_hexdigest(t.encode()) for t in texts]
    assert all(len(g) == 16 for g in got)


def test_utf16_length_counts_astral_twice(spark):
    df = spark.createDataFrame([("ab",), ("\U0001f4b3",), ("",)], "v string")
    assert [r[0] for r in df.select(utf16_length(F.col("v"))).collect()] == [2, 2, 0]
