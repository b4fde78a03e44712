"""Byte-pair encoding and decoding with a vocabulary of word ends.

A word's symbols form a doubly linked list.  A queue holds the neighbours that can
merge, by rank and place; the best is taken until none is left.  Entries whose
symbols have since merged are stale and skipped.  Words repeat, so each process
keeps the ids of those it has seen."""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose ids a process keeps.
REMEMBERED = 400_000
RESULT = "doc_id bigint, ids binary, decoded string, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
#: Unicode's White_Space; Python's own class has a few control characters more.
SPACE = r"[\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


@cache
def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself for visible Latin-1, and those from U+0100 on for the others."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {**{b: chr(b) for b in visible}, **{b: chr(0x100 + i) for i, b in enumerate(hidden)}}


class WordCoder(dict):
    """Maps a word to its number of ids, their bytes and its decoded text, by a
    tokenizer file with byte-level BPE, an end-of-word suffix and lower case."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*self.vocabulary.items(), *self.special.items()]}
        self.end = model["end_of_word_suffix"]
        self.merges = {}
        for rank, (a, b) in enumerate(model["merges"]):
            self.merges[self.vocabulary[a], self.vocabulary[b]] = (rank, self.vocabulary[a + b])
        letters = byte_letters()
        self.inner = [self.vocabulary[letters[b]] for b in range(256)]
        self.last = [self.vocabulary[letters[b] + self.end] for b in range(256)]
        words = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(words.replace(r"\s", SPACE[1:-1])).findall
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.spaces = regex.compile(SPACE + "+").sub

    def encode_word(self, word: str) -> list[int]:
        data = word.encode()
        ids = [self.inner[b] for b in data]
        ids[-1] = self.last[data[-1]]
        merges, end = self.merges, len(ids)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(*found, i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if (found := merges.get(pair))]
        heapify(queue)
        while queue:
            _, merged, i, (a, b) = heappop(queue)
            j = after[i]
            if ids[i] != a or j == end or ids[j] != b:
                continue  # stale
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if found := merges.get((merged, ids[k])):
                    heappush(queue, (*found, i, (merged, ids[k])))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], merged))):
                heappush(queue, (*found, h, (ids[h], merged)))
        return [i for i in ids if i >= 0]

    def __missing__(self, word: str) -> tuple[bytes, str]:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.encode_word(word)
        found = self[word] = np.array(ids, "<u4").tobytes(), self.decode(ids)
        return found

    def decode(self, ids: list[int]) -> str:
        """The ids' vocabulary strings, with a space between them."""
        return " ".join(map(self.strings.__getitem__, ids))

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids of a text as little-endian 32-bit integers, and their decoded text."""
        found = []
        for i, part in enumerate(self.marks(text)):
            if i % 2:
                found.append((np.array([self.special[part]], "<u4").tobytes(), part))
            elif part:
                plain = self.spaces(" ", unicodedata.normalize("NFC", part)).replace("Σ", "σ").lower()
                found += map(self.__getitem__, self.words(plain))
        ids, strings = zip(*found) if found else ((), ())
        return b"".join(ids), " ".join(strings)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns doc_id, ids (little-endian 32-bit integers), decoded (vocabulary strings
    joined by spaces), n_tokens and the digests of both, ids_sha256 and
    decoded_sha256.

    A null or empty text has no ids.  Every row gives a row; other columns are
    ignored, and an empty table gives no rows."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(tokenizer_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, out = batch.slice(start, 500), []
                for text in part["text"]:
                    ids, decoded = coder.encode(text.as_py() or "")
                    out.append((ids, decoded, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.string(), pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], [c.split()[0] for c in RESULT.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(coded, RESULT)
