"""Encoding, counting and vector search against the tokenizers library and plain
arithmetic."""

import hashlib
import math
import os
import random

import numpy as np
from tokenizers import Tokenizer

from snapdiff.llm import bpe, counting, tokens, vectors
from snapdiff.llm.personal import masked, masks
from tests.llm.texts import SCHEMA, corpus, rows

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES = (os.path.join(FOLDER, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
ODD = [
    "Hello, WORLD!! it's 2024 don't", "<|endoftext|> a<|startoftext|>b <|endoftext|>", "ΣΑΣ İstanbul ǅ ﬁ ß", "é Å Å",
    "日本語 テスト 한국어", "a\x1cb\x1d!\x85? x​y", "x" * 3000, "؀́\U0001f600👩‍👩‍👧", "l'll 'S 'RE we'Ve", "①Ⅷ½ 12345",
]


def odd_text(r):
    return "".join(r.choice(["a", "The", " ", "'s", "'", "É", "é", "9", "!?", "\n", " ", "<|endoftext|>", "Σ", "ing", "😀", "\x1f"]) for _ in range(r.randint(0, 30)))


def test_remembered_words_give_the_ids_of_whole_texts():
    # Made-up texts of spaces, controls, quotes, scripts and a special token.
    library, rng = Tokenizer.from_file(BYTES), random.Random(3)
    bits = ["a", "B", "'s", "'", " ", "  ", "\n", "\t", "9", "é", "\u3000", "\x1c", "!", "_", "語", "<|endoftext|>", "\x85", "²"]
    texts = ["", *("".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(3000))]
    for text, ids in zip(texts, tokens.encode(texts, BYTES, 2)):
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]


def test_ids_and_decoded_text_equal_the_library(spark):
    r = random.Random(0)
    texts = [*corpus(6), *ODD, *(odd_text(r) for _ in range(500))]
    library = Tokenizer.from_file(WORDS)
    got = bpe.encode_and_decode(spark.createDataFrame(rows(texts), SCHEMA), WORDS).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, texts[row.doc_id]
        assert (row.n_tokens, row.decoded) == (len(ids), library.decode(ids, skip_special_tokens=False))
        assert row.decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()


def test_both_encoders_of_a_vocabulary_agree():
    r = random.Random(5)
    library, encoder = Tokenizer.from_file(BYTES), tokens.ranked(RANKS)
    for text in [*corpus(6), *ODD, *(odd_text(r) for _ in range(2000))]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode(text or "", allowed_special="all") == ids, text


def test_counts_after_edits_equal_a_fresh_count():
    r = random.Random(1)
    library = Tokenizer.from_file(BYTES)
    count = lambda texts: [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]
    pieces = ["word", " ", " and", "\n", "  ", "é", ".", " 12", "don't", " x", " the", "，", "語", "\r\n", "\t", "(", "\xa0", "_", "\x1c"]
    for _ in range(300):
        text = "".join(r.choice(pieces) for _ in range(r.randint(0, 900)))
        cuts = sorted(r.sample(range(len(text) + 1), min(len(text) + 1, 2 * r.randint(0, 4)) // 2 * 2))
        edits = [(a, b, r.choice(["", " ", "new", " new text ", "\n\n"])) for a, b in zip(cuts[::2], cuts[1::2])]
        parts = counting.leaves(text)
        tree = counting.CountTree(parts, count(parts))
        assert tree.tokens[1] == count([text])[0]
        counting.recount(tree, edits, count)
        for a, b, new in reversed(edits):
            text = text[:a] + new + text[b:]
        assert tree.text(0, len(parts)) == text
        assert tree.tokens[1] == count([text])[0]


def test_many_edits_encode_a_text_about_once():
    # Made-up lists without spaces: an address per line, and sentences in Chinese.
    library = Tokenizer.from_file(BYTES)
    count = lambda texts: [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]
    for text in ("".join(f"user{i}@mail.example\n" for i in range(3000)), "写信给user1@mail.example，谢谢。" * 2000):
        parts = counting.leaves(text)
        assert max(map(len, parts)) < 2 * counting.LEAF
        tree = counting.CountTree(parts, count(parts))
        edits = masks(text)
        again = counting.recount(tree, edits, count)
        assert len(edits) >= 2000 and again <= 2 * len(text)
        assert tree.text(0, len(parts)) == masked(text) and tree.tokens[1] == count([masked(text)])[0]


def test_counts_of_a_table(spark):
    # The address is made up for the test.
    docs = rows(["write to jane.doe@mail.example today " * 60, None, "", "plain"])
    got = {r.doc_id: r for r in counting.count_after_edits(spark.createDataFrame(docs, SCHEMA), RANKS).collect()}
    count = lambda t: len(Tokenizer.from_file(BYTES).encode(t, add_special_tokens=False))
    assert (got[0].n_tokens, got[0].n_edits, got[0].n_tokens_after) == (count(docs[0][1]), 60, count("write to <email> today " * 60))
    assert [got[i].n_tokens for i in (1, 2, 3)] == [0, 0, 1]


def test_counts_cover_the_whole_of_overlapping_spans(spark):
    # Made up for the test: a card number that starts with the last digit of an address.
    text = "from 10.0.0.0 4111 1111 1111 1111 on"
    got = counting.count_after_edits(spark.createDataFrame(rows([text, masked(text)]), SCHEMA), RANKS).orderBy("doc_id").collect()
    assert masked(text) == "from <ip> on"
    assert (got[0].n_edits, got[0].n_tokens_after) == (1, got[1].n_tokens)


def test_top_k_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 100)
    monkeypatch.setattr(vectors, "QUERIES", 3)
    r = random.Random(2)
    data = [(i, [r.choice([r.gauss(0, 0.2), 0.5, -1.0]) for _ in range(5)], "x") for i in range(390)]
    data += [(400 + i, data[0][1], "copy") for i in range(30)]
    data += [(500, None, ""), (520, [], ""), (540, [1.0, None], ""), (560, [math.nan] * 5, ""), (580, [math.inf] * 5, ""), (None, [1.0], "")]
    df = spark.createDataFrame(data, "vec_id bigint, embedding array<float>, ids string")
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v, _ in data if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q, a in whole.items():
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q)[:20]
            want += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, vectors.top_k(df).collect())) == sorted(want)
    assert vectors.top_k(df.limit(0)).count() == 0
    assert vectors.top_k(df.where("vec_id in (0, 3)")).count() == 1


def test_the_model_merges_each_remembered_word_once(monkeypatch):
    words, merged = tokens.WordIds(BYTES), []
    merge = words.merge
    monkeypatch.setattr(words, "merge", lambda piece: merged.append(piece) or merge(piece))
    # Made-up text: a word at the end of a sentence is the one within it.
    text = "The river rose. The river, the river! Été été. " * 20
    assert np.frombuffer(words.encode(text), "<u4").tolist() == Tokenizer.from_file(BYTES).encode(text, add_special_tokens=False).ids
    assert merged.count("Ġriver") == 1 and len(merged) <= 12
    words.forget()
    assert not words and not words.size
