"""The corpus operators over the tables of a folder, with digests of what they make.

Vocabularies are read from the folder that TOKENIZER_DIR names."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm import bpe, codes, counting, packing, passages, personal, quality, records, simhash, suffixes, vectors
from snapdiff.session import new_work_dir
from snapdiff.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents").select("doc_id", "text")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.pack_documents(texts(spark, base), vocabulary("byte_bpe_50k.json"))


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """All documents written as binary token records to a new folder below the
    checkpoint folder, and read back."""
    folder = new_work_dir(spark, "sequences")
    records.write_sequences(texts(spark, base), folder, vocabulary("byte_bpe_50k.json"))
    return records.read_sequences(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose fingerprints differ in at most two bits, in groups."""
    return simhash.near_duplicates(texts(spark, base), words=3, distance=2)


def token_counts_after_masking(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents before and after personal data is masked."""
    return counting.count_after_edits(texts(spark, base), vocabulary("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """What the quality rules count in each document, and whether it is kept."""
    return quality.judge_documents(texts(spark, base))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document in 13-word passages that an earlier document holds."""
    return passages.remove_repeated_passages(texts(spark, base), 13).drop("text")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: counts, and spans as kind:start:end.  The first
    digest covers what form and check alone decide."""
    kinds = ", ".join(f"'{k}'" for k in personal.CERTAIN)
    found = personal.find_personal_data(texts(spark, base))
    found = found.withColumn("base", F.expr(f"filter(spans, s -> s.score = 1 and s.kind in ({kinds}))"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in personal.CERTAIN]
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select("doc_id", *counts, F.sha2(F.expr(listed.format("base")), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of each document in 200-byte strings that occur more than once."""
    return suffixes.remove_repeated_strings(texts(spark, base), 200).drop("kept")


def byte_pair_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Ids of each document by byte-pair encoding, and their decoded text, as digests."""
    return bpe.encode_and_decode(texts(spark, base), vocabulary("word_bpe_49k.json")).drop("ids", "decoded")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return vectors.top_k(read_table(spark, base, "embeddings"), every=20, k=20)


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every vector as four one-byte codes, in hex, with its squared error and that of
    all vectors of its label.  The digest covers the codebooks' numbers in order."""
    found = codes.compress(read_table(spark, base, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.with_group_error(found.rows, "label").select(
        "vec_id", F.expr("array_join(transform(codes, c -> lower(lpad(hex(c), 2, '0'))), '')").alias("code"), "error",
        F.col("group_error").alias("label_error"), F.lit(digest).alias("codebooks_sha256"),
    )
