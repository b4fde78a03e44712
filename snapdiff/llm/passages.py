"""Removal of word passages that an earlier document already holds.

Level-wise doubling: a passage of n words can only repeat where its parts of half
the length repeat.  Starting from short parts, only what repeats at one length is
looked at again at twice that length, until the length that decides is reached or
nothing is left.  Below that length one part stands for each window (see
`blocks.Anchors`), so the first level, which covers the whole corpus, moves about
a quarter as many facts as there are words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.llm import blocks

#: The shortest part that is looked at on its own.
LEAST_PART = 6
#: Words whose hashes a task keeps at hand.
REMEMBERED = 400_000

WINDOW_COLUMNS = "part int, key binary, row_id binary, doc_id binary, place binary, known binary"
RESULT = T.StructType().add("text", "string").add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")
LAST = np.iinfo(np.int64).max


class WordHashes(dict):
    """64-bit hash of each word, kept for the next time."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        h = self[word] = xxhash.xxh64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def levels(window: int) -> list[int]:
    """Part lengths before the deciding one, each at most half the next."""
    return [n for n in blocks.halvings(window)[:-1] if n >= LEAST_PART] or [window]


def _hashed(table, hashes: WordHashes) -> Iterator[tuple]:
    """(row id, doc id, hashes of the words) of each row."""
    for row_id, doc_id, text in zip(*map(table.column, ("row_id", "doc_id", "text"))):  # one text at a time
        doc_id = doc_id.as_py()
        yield row_id.as_py(), LAST if doc_id is None else doc_id, hashes.of(text.as_py().encode().split())


def _live(anchors: blocks.Anchors, rows: list, starts: np.ndarray, found: dict) -> np.ndarray:
    """Which windows of a chunk have a seed that repeats."""
    places = [found[r[0]][0] + starts[i] for i, r in enumerate(rows) if r[0] in found]
    return np.isin(anchors.seeds, np.concatenate(places)) if places else np.zeros(len(anchors.seeds), bool)


def first_parts(window: int, length: int, parts: int):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for rows, symbols, starts in blocks.chunks(_hashed(batch, hashes)):
                anchors = blocks.Anchors(symbols, starts, window, length)
                yield blocks.ask(anchors, np.array([r[0] for r in rows]), starts, parts)

    return seeds


def longer_parts(window: int, before: int, length: int, parts: int):
    """Seeds of twice the length, of the windows that are still alive."""

    def seeds(docs: pa.Table, found: pa.Table) -> pa.Table:
        places, out = blocks.by_row(found, place=np.int32), []
        live_rows = (r for r in _hashed(docs, WordHashes()) if r[0] in places)
        for rows, symbols, starts in blocks.chunks(live_rows):
            live = _live(blocks.Anchors(symbols, starts, window, before), rows, starts, places)
            anchors = blocks.Anchors(symbols, starts, window, length)
            keep = np.isin(anchors.places, anchors.seeds[live])
            anchors.places, anchors.owners, anchors.hashes = (x[keep] for x in (anchors.places, anchors.owners, anchors.hashes))
            out.append(blocks.ask(anchors, np.array([r[0] for r in rows]), starts, parts))
        return _table(out, blocks.SEED_COLUMNS)

    return seeds


def whole_windows(window: int, before: int, parts: int):
    """All windows still alive, each sent to the partition of its hash.  Where a
    chunk has a window in several documents, only the first of these can still be
    the first of all; the others are known to be repeats."""

    def windows(docs: pa.Table, found: pa.Table) -> pa.Table:
        places, out = blocks.by_row(found, place=np.int32), []
        live_rows = (r for r in _hashed(docs, WordHashes()) if r[0] in places)
        for rows, symbols, starts in blocks.chunks(live_rows):
            anchors = blocks.Anchors(symbols, starts, window, before)
            at = anchors.windows[_live(anchors, rows, starts, places)]
            key = blocks.window_hashes(symbols, window)[at]
            owner = np.searchsorted(starts, at, "right") - 1
            row_id, doc_id = (np.array([r[i] for r in rows])[owner] for i in (0, 1))
            known = _later(key, doc_id)
            part = np.where(known, row_id % parts, (key % np.uint64(parts)).astype(np.int64))
            out.append(blocks.pack(part, key=key, row_id=row_id, doc_id=doc_id, place=(at - starts[owner]).astype(np.int32), known=known))
        return _table(out, WINDOW_COLUMNS)

    return windows


def _later(key: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Which entries have a key that an entry of a smaller doc_id has too."""
    order = np.lexsort((doc_id, key))
    k, d = key[order], doc_id[order]
    new = np.concatenate(([True], k[1:] != k[:-1])) if len(k) else np.zeros(0, bool)
    later = np.zeros(len(key), bool)
    later[order] = d > d[np.flatnonzero(new)][np.cumsum(new) - 1] if len(k) else False
    return later


def later_windows(parts: int):
    def repeats(table: pa.Table) -> pa.Table:
        key, row_id, doc_id, place, known = blocks.unpack(
            table, key=np.uint64, row_id=np.int64, doc_id=np.int64, place=np.int32, known=np.bool_
        )
        keep = known.copy()
        keep[~known] = _later(key[~known], doc_id[~known])
        found = blocks.pack(row_id[keep] % parts, row_id=row_id[keep], place=place[keep])
        return pa.Table.from_batches([found]).rename_columns(["home", "row_id", "place"])

    return repeats


def _table(batches: list, columns: str) -> pa.Table:
    names = [c.split()[0] for c in columns.split(", ")]
    schema = pa.schema([(n, pa.int32() if i == 0 else pa.binary()) for i, n in enumerate(names)])
    return pa.Table.from_batches([b.cast(schema) if b.schema != schema else b for b in batches], schema)


def without(window: int):
    """Function that takes the repeated windows' words out of each text."""

    def cut(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        places, out = blocks.by_row(repeats, place=np.int32), []
        for row_id, text in zip(docs["row_id"].to_pylist(), docs["text"].to_pylist()):
            words = text.encode().split()
            kept, removed = words, 0
            if row_id in places:
                at = places[row_id][0]
                edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                gone = np.cumsum(edges)[: len(words)] > 0
                kept, removed = [words[i] for i in np.flatnonzero(~gone)], int(gone.sum())
                text = b" ".join(kept).decode()
            out.append((text, len(words), removed, hashlib.sha256(b" ".join(kept)).hexdigest()))
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4, types)]
        return pa.table([*columns, docs["row"]], [*RESULT.names, "row"])

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Take out each word covered by a run of `window` words that a document with a
    smaller doc_id also holds.  Words are what stands between spaces, tabs and line
    ends; runs are compared as they stand in the input.

    Returns every column, with text cut (kept words joined by one space where words
    were taken out, else unchanged), and n_words, n_removed and kept_sha256 (of the
    kept words joined by one space).

    A null text counts as empty.  Rows with one doc_id don't take words from each
    other; a null doc_id comes after all others.  Texts shorter than the window
    stay whole.  Columns named like a result are replaced, and an empty table gives no
    rows."""
    parts = blocks.part_count(docs)
    others = [c for c in docs.columns if c not in RESULT.names]
    rows = blocks.identified(docs, parts, F.struct(*others).alias("row"))
    homes = blocks.gathered(rows, "home", parts)
    lengths = levels(window)
    seeds = rows.select("row_id", "doc_id", "text").mapInArrow(first_parts(window, lengths[0], parts), blocks.SEED_COLUMNS)
    found = blocks.repeated_seeds(seeds, parts)
    for before, length in zip(lengths, lengths[1:]):
        seeds = homes.cogroup(blocks.gathered(found, "home", parts)).applyInArrow(longer_parts(window, before, length, parts), blocks.SEED_COLUMNS)
        found = blocks.repeated_seeds(seeds, parts)
    windows = homes.cogroup(blocks.gathered(found, "home", parts)).applyInArrow(whole_windows(window, lengths[-1], parts), WINDOW_COLUMNS)
    repeats = blocks.gathered(windows, "part", parts).applyInArrow(later_windows(parts), blocks.FOUND_COLUMNS)
    schema = T.StructType([*RESULT.fields, T.StructField("row", rows.schema["row"].dataType)])
    cut = homes.cogroup(blocks.gathered(repeats, "home", parts)).applyInArrow(without(window), schema)
    names = [*docs.columns, *(c for c in RESULT.names if c not in docs.columns)]
    return cut.select(*(F.col("row").getField(c).alias(c) if c in others else c for c in names))
