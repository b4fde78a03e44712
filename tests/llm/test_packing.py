"""Packed sequences and binary token files.  Expected ids come from the tokenizers
library on whole texts."""

import os
import random
import uuid
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from snapdiff.llm import packing, records, tokens
from snapdiff.session import new_work_dir
from tests.llm.texts import SCHEMA, corpus, rows

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(text):
    return [*Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids, 2]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def fewest(items, capacity):
    @cache
    def best(left):
        if not left:
            return 0
        first, *rest = left
        options = {()}
        for i in rest:
            options |= {(*o, i) for o in options if first + sum(o) + i <= capacity}
        return 1 + min(best(tuple(sorted((Counter(rest) - Counter(o)).elements(), reverse=True))) for o in options)

    return best(tuple(sorted(items, reverse=True)))


def test_bin_completion_finds_the_fewest():
    r = random.Random(0)
    better = 0
    for _ in range(150):
        items = [r.randint(2, 16) for _ in range(r.randint(1, 10))]
        plan = packing.complete(Counter(items), 20)
        assert Counter(s for held, times in plan for s in held * times) == Counter(items)
        assert all(sum(held) <= 20 for held, _ in plan)
        assert sum(t for _, t in plan) == fewest(items, 20)
        assert packing.fewest_possible(Counter(items), 20) <= fewest(items, 20)
        better += sum(t for _, t in packing.best_fit(Counter(items), 20)) > fewest(items, 20)
    assert better  # best-fit alone would not do


def test_many_pieces_are_planned_by_their_counts():
    r = random.Random(1)
    counts = {s: r.randint(1, 10_000) for s in range(1, 1025)}
    plan = packing.complete(counts, 1024)
    assert sum(t for _, t in plan) <= packing.fewest_possible(counts, 1024) * 1.001 + 1 and len(plan) < 10_000


def test_documents_fill_sequences_without_gaps(spark):
    docs = rows([*corpus(3), "hello <|endoftext|> there"])
    got = packing.pack_documents(spark.createDataFrame(docs, SCHEMA).repartition(4), VOCABULARY, 256).collect()
    by_doc, by_sequence = {}, {}
    for p in got:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id, text, *_ in docs:
        ids, at = ids_of(text), 0
        for i, p in enumerate(sorted(by_doc.pop(doc_id))):
            assert (p.piece, p.start, p.ids_crc32) == (i, at, crc(ids[at : at + p.length]))
            assert p.length == 256 or i == 0
            at += p.length
        assert at == len(ids)
    assert not by_doc
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by_sequence) <= packing.fewest_possible(Counter(p.length for p in got), 256) + 1


def test_joined_sequences_hold_the_ids_of_their_documents(spark):
    docs = [*rows(corpus(3)), (None, *rows(["no id"])[0][1:])]
    packed = packing.pack_documents(spark.createDataFrame(docs, SCHEMA).repartition(4), VOCABULARY, 256, with_ids=True).checkpoint()
    whole = {r.sequence_id: r for r in packing.joined_sequences(packed).collect()}
    found = {}
    for p in packed.orderBy("doc_id", "piece").collect():
        held = np.frombuffer(whole[p.sequence_id].ids, "<u4")[p.offset : p.offset + p.length].tolist()
        assert len(held) == p.length and p.doc_id in whole[p.sequence_id].doc_ids
        found.setdefault(p.doc_id, []).extend(held)
    assert found == {doc_id: ids_of(text) for doc_id, text, *_ in docs}
    assert sum(len(r.doc_ids) for r in whole.values()) == packed.count()


def test_records_come_back_in_order(spark):
    docs = rows([*corpus(4), "hello <|endoftext|> there"])
    random.Random(0).shuffle(docs)
    folder = new_work_dir(spark, "test-sequences")
    records.write_sequences(spark.createDataFrame(docs, SCHEMA).repartition(4), folder, VOCABULARY)
    got, start = {r.doc_id: r for r in records.read_sequences(spark, folder).collect()}, 0
    for doc_id, text, *_ in sorted(docs, key=lambda d: d[0]):
        ids = ids_of(text)
        assert (got[doc_id].start, got[doc_id].n_tokens, bytes(got[doc_id].ids)) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    wanted = spark.createDataFrame([(3,), (3,), (11,), (-5,), (7,)], "doc_id bigint")
    fetched = {r.doc_id: r for r in records.fetch_sequences(spark, folder, wanted).collect()}
    assert fetched == {i: got[i] for i in (3, 7, 11)}
    assert records.fetch_sequences(spark, folder, wanted.where("doc_id < 0")).count() == 0


def test_files_keep_their_order_past_the_hundred_thousandth(spark):
    names = [f"part-{i:05d}-made-up.txt" for i in (7, 99_999, 100_000, 1_000_000)]
    files = spark.createDataFrame([(n,) for n in reversed(names)], "file string")
    assert [r.file for r in files.orderBy(records.file_number(files.file)).collect()] == names


def test_damage_is_noticed():
    data = records.frame(5, np.array([1, 70_000, 10]))
    assert records.unframe(data)[0] == 5 and records.unframe(data)[1].tolist() == [1, 70_000, 10] and records.unframe(data)[2] == len(data)
    for i in range(len(data) - 1):
        with pytest.raises(ValueError):
            records.unframe(data[:i] + bytes([data[i] ^ 1]) + data[i + 1 :])


def test_empty_tables(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(df, VOCABULARY).count() == 0
    folder = new_work_dir(spark, f"test-{uuid.uuid4().hex}")
    records.write_sequences(df, folder, VOCABULARY)
    assert records.read_sequences(spark, folder).count() == 0


def test_a_task_hands_on_few_documents_and_keeps_no_words(spark):
    handed = []

    class Docs:  # runs what a task would run, to see its batches
        def select(self, *columns):
            return self

        def mapInArrow(self, cut, schema):
            texts = pa.RecordBatch.from_pydict({"doc_id": range(1200), "text": ["a few words"] * 1200})
            handed.extend(cut(iter([texts])))

    packing.pieces(Docs(), VOCABULARY, 1024, 2, with_ids=True)
    assert [b.num_rows for b in handed] == [500, 500, 200]
    assert not tokens.word_ids(VOCABULARY)


def test_the_index_is_made_without_moving_ids(spark):
    folder = new_work_dir(spark, "sequences")
    records.write_sequences(spark.createDataFrame(rows(["a few words", None]), SCHEMA), folder, VOCABULARY)
    slim = records._records(spark, folder, with_ids=False).orderBy("doc_id").collect()
    assert [(r.ids, r.n_tokens) for r in slim] == [(None, len(ids_of("a few words"))), (None, 1)]
    assert [r.start for r in spark.read.parquet(f"{folder}/index").orderBy("doc_id").collect()] == [0, slim[0].n_tokens]
