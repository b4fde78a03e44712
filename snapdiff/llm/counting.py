"""Token counts that follow edits without encoding a text anew.

A document's text is cut into leaves at places where the tokenizer always starts a
new word, so the leaves' counts add up to the whole.  A segment tree keeps the sums.
Edits replace the leaves they touch, with a leaf of context where they reach a border.
Edits that meet in a leaf are made together, so no text is encoded again twice, and only
the sums above changed leaves are updated."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.personal import masks
from snapdiff.llm.tokens import ranked

#: Least characters of a leaf.
LEAF = 400
#: Where byte-level vocabularies always start a word: at a single blank or line end between
#: other characters, and at punctuation behind a letter or digit.
BREAK = re.compile(r"(?<=\S)[ \t\n\r](?=\S)|(?<=[^\W_])(?=[.,;:!?()。，、！？；：])")
RESULT = "doc_id bigint, n_tokens bigint, n_edits bigint, n_tokens_after bigint, n_chars bigint, n_encoded_again bigint"

Edit = tuple[int, int, str]  # start, end and what takes their place


def leaves(text: str) -> list[str]:
    """The text in parts of at least LEAF characters, cut where words start."""
    out, start = [], 0
    while cut := BREAK.search(text, start + LEAF):
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class CountTree:
    """Token and character counts of a text's leaves, with sums of both above them."""

    def __init__(self, parts: list[str], tokens: list[int]):
        self.parts = list(parts)
        self.width = 1 << max(0, len(parts) - 1).bit_length()
        pad = self.width - len(parts)
        self.tokens = [0] * self.width + tokens + [0] * pad
        self.chars = [0] * self.width + [len(p) for p in parts] + [0] * pad
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def replace(self, first: int, last: int, text: str, tokens: int) -> None:
        """Put one text in the place of leaves first to last."""
        for leaf in range(first, last + 1):
            node = leaf + self.width
            self.parts[leaf] = text if leaf == first else ""
            self.tokens[node], self.chars[node] = (tokens, len(text)) if leaf == first else (0, 0)
            while node := node // 2:
                self._add_up(node)

    def text(self, first: int, last: int) -> str:
        return "".join(self.parts[first : last + 1])


def recount(tree: CountTree, edits: list[Edit], count) -> int:
    """Apply edits to a new tree, given by places in its text and not overlapping, and
    return how many characters were encoded again."""
    groups: list[tuple[int, int, int, list[Edit]]] = []  # first leaf, last leaf, start, edits
    for edit in sorted(edits):
        start, end, _ = edit
        first, at = tree.leaf_at(start)
        last, last_at = tree.leaf_at(max(start, end - 1))
        if last + 1 < len(tree.parts) and end + 1 >= last_at + len(tree.parts[last]):
            last += 1
        if first and at == start:  # the word before may go on
            first -= 1
            at -= len(tree.parts[first])
        if groups and first <= groups[-1][1]:
            first, before, at, held = groups.pop()
            held.append(edit)
            groups.append((first, max(before, last), at, held))
        else:
            groups.append((first, last, at, [edit]))
    texts = []
    for first, last, at, held in groups:
        old, done, out = tree.text(first, last), 0, []
        for start, end, new in held:
            out += [old[done : start - at], new]
            done = end - at
        texts.append("".join([*out, old[done:]]))
    for (first, last, _, _), text, tokens in zip(groups, texts, count(texts)):
        tree.replace(first, last, text, tokens)
    return sum(map(len, texts))


def count_after_edits(docs: DataFrame, rank_file: str, edits_of=masks) -> DataFrame:
    """Count the tokens of each whole text before and after edits to it; by default
    those that mask personal data.  `edits_of` gives a text's edits.

    Returns doc_id, n_tokens, n_edits, n_tokens_after, n_chars (before) and
    n_encoded_again (characters encoded for the edits).

    A null or empty text has no tokens.  Every row gives a row; other columns are
    ignored, and an empty table gives no rows."""

    def count(texts: list[str]) -> list[int]:
        encoder = ranked(rank_file)
        return [len(encoder.encode_to_numpy(t, allowed_special="all")) for t in texts]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                parts = leaves(text)
                tree = CountTree(parts, count(parts))
                before, edits = tree.tokens[1], edits_of(text)
                again = recount(tree, edits, count)
                out.append((doc_id, before, len(edits), tree.tokens[1], len(text), again))
            names = [c.split()[0] for c in RESULT.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * 6)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(counted, RESULT)
