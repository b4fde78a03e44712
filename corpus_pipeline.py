"""From raw documents to packed training sequences.

Each stage works on what the one before kept and is written before the next begins,
so a run that stops loses one stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.packing import pack_documents
from snapdiff.llm.passages import remove_repeated_passages
from snapdiff.llm.personal import mask_personal_data
from snapdiff.llm.quality import keep_good
from snapdiff.llm.queries import vocabulary
from snapdiff.llm.simhash import near_duplicates
from snapdiff.session import new_work_dir
from snapdiff.sources.tables import read_table


def recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the smallest doc_id, of each group of near duplicates.  A null
    doc_id comes last.  Rows are numbered and written first, as a doc_id may be missing
    or shared and numbers given anew could differ."""
    folder = new_work_dir(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"), words=3, distance=2)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(numbered.select("row", "doc.doc_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first"))
    return numbered.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without 13-word passages that an earlier document holds."""
    return recounted(remove_repeated_passages(docs, 13), docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data masked by its kind."""
    return recounted(mask_personal_data(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's tokens with their place in sequences of 1024;
    `packing.joined_sequences` makes whole sequences of them."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
