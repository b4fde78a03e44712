"""Fixed-width text files and directory listings read directly from storage.

Text is read with the line separator fixed to LF, so a lone CR stays inside
a record and a CR before the LF stays at its end (framing removes exactly one).
The text source keeps the raw bytes of a line, so the record is recovered
exactly as binary; files split into tasks like any text input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.records import frame_records


def read_lines(spark: SparkSession, paths: str | list[str], recursive: bool = False) -> DataFrame:
    """Raw lines of text files: path, value (binary, LF removed)."""
    reader = spark.read.option("lineSep", "\n").option("wholetext", "false")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(paths if isinstance(paths, list) else [paths])
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("value"))


def read_records(spark: SparkSession, paths: str | list[str], recursive: bool = False) -> DataFrame:
    """Framed records of text files: path, record (binary)."""
    return frame_records(read_lines(spark, paths, recursive), keep=("path",))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Regular files below root (recursively): path, relative, filename,
    modified_at, length.  Names starting with '_' or '.' are skipped by
    Spark's file listing."""
    root = root.rstrip("/")
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "modificationTime", "length")
    )
    # Listed paths are fully qualified (file:/..., hdfs://...), so the root is too.
    base_name = F.element_at(F.split(F.col("path"), "/"), -1)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    top = system.makeQualified(folder).toString() + "/"
    relative = F.when(F.col("path").startswith(top), F.substring("path", len(top.encode("utf-16-le")) // 2 + 1, 1 << 30))
    return df.select(
        "path", relative.alias("relative"), base_name.alias("filename"),
        F.col("modificationTime").alias("modified_at"), "length",
    )
