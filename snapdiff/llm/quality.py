"""Quality rules for documents, as a cascade that stops at the first rule broken.

The rules differ in cost and in how much they reject.  Both are estimated on a
sample, and the rules run in the order of documents rejected per second, so most
bad documents never reach the expensive ones.  The order changes the cost of a
verdict, never the verdict.  Everything runs as column expressions."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: Documents on which the rules' cost and selectivity are estimated.
SAMPLE = 200


@dataclass(frozen=True)
class Rule:
    """A named condition that a bad document meets."""

    name: str
    breaks: str


#: Over the columns of `measured`.  Shares follow published filters for web text.
RULES = [
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.5 * n_lines"),
    Rule("few_letters", r"size(filter(words, w -> w rlike '\\p{L}')) < 0.7 * n_words"),
    Rule("cut_lines", r"size(filter(lines, l -> l rlike '(\\.\\.\\.|…)[\\x20\\x09-\\x0D]*$')) > 0.3 * n_lines"),
]


def measured(docs: DataFrame) -> DataFrame:
    """doc_id with the text's words, lines (those with a word) and what is counted in
    them; see `judge_documents`."""
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.array_remove(F.split("text", SPACE), "").alias("words"),
        F.expr(r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')").alias("lines"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    # The hash of each three-word window with its place, so that sorting brings equal ones together.
    windows = "transform(words, (w, i) -> struct(xxhash64(w, get(words, i + 1), get(words, i + 2)) as h, i as i))"
    df = df.withColumn("windows", F.expr(f"sort_array(slice({windows}, 1, greatest(size(words) - 2, 0)))"))
    again = "filter(windows, (x, j) -> x.h = get(windows, j - 1).h or x.h = get(windows, j + 1).h)"
    df = df.withColumn("places", F.expr(f"sort_array({again}.i)"))
    covered = "aggregate(places, named_struct('n', 0L, 'stop', 0), (s, p) -> named_struct('n', s.n + p + 3 - greatest(p, s.stop), 'stop', p + 3), s -> s.n)"
    counted = df.select(
        "doc_id",
        F.struct(
            "words",
            "lines",
            "n_symbols",
            F.size("words").cast("long").alias("n_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(covered).alias("n_repeat_words"),
        ).alias("of"),
    )
    # Generated rows: otherwise the optimizer would move a filter on the counts below
    # the steps that make them, and repeat a step for each word of a text.
    return counted.select("doc_id", F.explode(F.array("of")).alias("of")).select("doc_id", "of.*")


def base_failed() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def by_rejection_per_cost(docs: DataFrame, rules: list[Rule] = RULES) -> list[Rule]:
    """The rules in the order of documents rejected per second on a sample."""
    spark = docs.sparkSession
    rows = docs.select(F.lit(0).alias("doc_id"), "text").sample(0.1, 0).take(SAMPLE)
    if not rows:
        return rules
    sample = measured(spark.createDataFrame(rows, "doc_id int, text string")).where(~base_failed())

    def run(condition: str) -> tuple[int, float]:
        began = time.perf_counter()
        return sample.agg(F.count_if(F.expr(condition))).first()[0], time.perf_counter() - began

    run("false")
    _, idle = run("false")
    gain = {}
    for rule in rules:
        rejected, took = run(rule.breaks)
        gain[rule] = rejected / max(took - idle, 1e-3)
    return sorted(rules, key=lambda r: -gain[r])


def verdict(rules: list[Rule]) -> Column:
    """Whether a document breaks no rule; later rules run only while none is broken."""
    kept = F.lit(True)
    for rule in reversed(rules):
        kept = F.when(F.expr(rule.breaks), False).otherwise(kept)
    return F.when(base_failed(), False).otherwise(kept)


def judge_documents(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Count what the rules look at in each whole text, and judge it.

    Returns doc_id, n_words (what stands between spaces, tabs and line ends),
    word_chars (their characters), n_symbols (of #*$%&|<>), n_dup_lines (lines with
    a word that equal an earlier one), n_repeat_words (words in three-word windows
    found at least twice in the text), base_failed and kept.

    A null or empty text has no words and is rejected.  Repeated rows are judged
    alike.  Other columns are ignored, and an empty table gives no rows."""
    ordered = by_rejection_per_cost(docs, rules)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured(docs).select("doc_id", *counts, base_failed().alias("base_failed"), verdict(ordered).alias("kept"))


def keep_good(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The documents that break no rule, with all their columns."""
    ordered = by_rejection_per_cost(docs, rules)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc_id")
    judged = measured(docs.select(row, "text")).where(verdict(ordered))
    return judged.select(*(F.col("doc_id").getField(c).alias(c) for c in docs.columns))
