"""Directory jobs: listings, filename resemblance, one-to-one pairing, run
names, archive targets and the processed-pairs ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators import pairing as P
from snapdiff.sources.tables import Landing

GROUP = ["scheduled_id"]


def _files(t: Landing | DataFrame) -> DataFrame:
    """Distinct landed files: scheduled_id, side, file_id, path, relative, filename, modified_at."""
    files = t.files if isinstance(t, Landing) else t.dropDuplicates(["file_id"])
    return files.select(
        F.col("schedule_id").alias("scheduled_id"), "side", "file_id", "path", "relative", "filename", "modified_at"
    )


def landed_file_listing(spark: SparkSession, base: str) -> DataFrame:
    """Current listing under each schedule's roots: relative path below the
    root of the file's side, and the filename."""
    t = Landing(spark, base)
    s = t.schedules.select(F.col("id").alias("schedule_id"), "old_path", "new_path")
    f = t.files.join(s, "schedule_id")
    root = F.when(F.col("side") == "old", F.col("old_path")).when(F.col("side") == "new", F.col("new_path"))
    prefix = F.concat(root, F.lit("/"))
    relative = F.when(
        F.col("path").startswith(prefix), F.expr("substring(path, char_length(_root) + 2)")
    )
    return (
        f.withColumn("_root", root)
        .select(
            "file_id",
            F.col("schedule_id").alias("scheduled_id"),
            "side",
            F.col("_root").alias("root"),
            relative.alias("relative"),
            F.element_at(F.split(F.col("path"), "/", -1), -1).alias("filename"),
        )
    )


def filename_resemblance_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every old/new filename pair of a schedule sharing at least one byte, with
    its resemblance score."""
    files = _files(Landing(spark, base)).select(*GROUP, "side", "relative", "filename").distinct()  # a path is one file
    old = files.where("side = 'old'")
    new = files.where("side = 'new'")
    scores = P.resemblance_scores(old, new, GROUP)
    names_o = old.select(*GROUP, F.col("relative").alias("old_relative"), F.col("filename").alias("old_filename"))
    names_n = new.select(*GROUP, F.col("relative").alias("new_relative"), F.col("filename").alias("new_filename"))
    return scores.join(names_o, [*GROUP, "old_relative"]).join(names_n, [*GROUP, "new_relative"]).select(
        *GROUP, "old_relative", "new_relative", "old_filename", "new_filename", "score"
    )


def listed_paths(t: Landing | DataFrame) -> DataFrame:
    """One row per path below a schedule's root: a path is one file, however often it
    is listed, and holds what was written there last (ties: the smallest file_id)."""
    last = F.struct("modified_at", -F.col("file_id"))
    first = F.max_by(F.struct("file_id", "path", "modified_at", "downloaded_at"), last).alias("first")
    listed = (t.landed_files if isinstance(t, Landing) else t).withColumnRenamed("schedule_id", "scheduled_id")
    return listed.groupBy(*GROUP, "side", "relative").agg(first).select(
        *GROUP, "side", "relative", F.element_at(F.split("relative", "/"), -1).alias("filename"), "first.*"
    )


def accepted_pairs(t: Landing, files: DataFrame | None = None, ledger: DataFrame | None = None) -> DataFrame:
    """scheduled_id, step, old_relative, new_relative, score of the greedy
    one-to-one pairing, without pairs the schedule has already processed."""
    files = listed_paths(t if files is None else files)
    done = processed(t) if ledger is None else ledger.select(*GROUP, F.col("old_filename").alias("old_relative"), F.col("new_filename").alias("new_relative")).distinct()
    return P.match_by_name(files.where("side = 'old'"), files.where("side = 'new'"), GROUP, exclude=done).select(
        *GROUP, "step", "old_relative", "new_relative", "score"
    )


def filename_pairing(spark: SparkSession, base: str) -> DataFrame:
    """Greedy one-to-one pairing of each schedule's old and new files."""
    return accepted_pairs(Landing(spark, base))


def with_file_names(t: Landing | DataFrame, pairs: DataFrame) -> DataFrame:
    """Accepted pairs with both files' names, paths and ids."""
    files = listed_paths(t)
    o = files.where("side = 'old'").select(*GROUP, F.col("relative").alias("old_relative"), F.col("filename").alias("old_filename"), F.col("path").alias("old_path"), F.col("file_id").alias("old_file_id"), F.col("downloaded_at").alias("old_downloaded_at"))
    n = files.where("side = 'new'").select(*GROUP, F.col("relative").alias("new_relative"), F.col("filename").alias("new_filename"), F.col("path").alias("new_path"), F.col("file_id").alias("new_file_id"), F.col("modified_at").alias("new_modified_at"), F.col("downloaded_at").alias("new_downloaded_at"))
    return pairs.join(o, [*GROUP, "old_relative"]).join(n, [*GROUP, "new_relative"])


def common_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Shared filename blocks of each accepted pair, by position in the old name."""
    t = Landing(spark, base)
    p = with_file_names(t, accepted_pairs(t))
    return p.select(*GROUP, "old_relative", "new_relative", P.common_chunks(F.col("old_filename"), F.col("new_filename")).alias("chunks"))


def scheduled_run_names(spark: SparkSession, base: str) -> DataFrame:
    """Run name of each accepted pair from its schedule id and common chunks."""
    c = common_chunks(spark, base)
    return c.select(*GROUP, "old_relative", "new_relative", P.run_name(F.col("scheduled_id"), F.col("chunks")).alias("run_name"))


def no_resemblance_files(spark: SparkSession, base: str) -> DataFrame:
    """Files sharing no byte of their name with any file on the other side."""
    files = _files(Landing(spark, base))
    return P.files_without_resemblance(files, GROUP, "relative", "filename").select(*GROUP, "side", "relative", "filename")


def unpaired_files(spark: SparkSession, base: str) -> DataFrame:
    """Files in no accepted pair, with the reason: no_resemblance or outmatched."""
    t = Landing(spark, base)
    files = _files(t)
    pairs = accepted_pairs(t)
    paired = pairs.select(*GROUP, F.lit("old").alias("side"), F.col("old_relative").alias("relative")).unionByName(
        pairs.select(*GROUP, F.lit("new").alias("side"), F.col("new_relative").alias("relative"))
    )
    lonely = P.files_without_resemblance(files, GROUP, "relative", "filename").select(*GROUP, "side", "relative").withColumn("_none", F.lit(True))
    return (
        files.join(paired, [*GROUP, "side", "relative"], "left_anti")
        .join(lonely, [*GROUP, "side", "relative"], "left")
        .select(*GROUP, "side", "relative", F.when(F.col("_none"), "no_resemblance").otherwise("outmatched").alias("reason"))
    )


def processed_pair_set(spark: SparkSession, base: str) -> DataFrame:
    """The processed-pairs ledger reduced to one row per schedule and pair."""
    return (
        Landing(spark, base)
        .processed_pairs.groupBy("scheduled_id", "old_filename", "new_filename")
        .agg(
            F.min("processed_at").alias("first_processed_at"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("comparison_id").alias("runs"),
        )
    )


def merged_ledger(ledger: DataFrame, pairs: DataFrame, schedules: DataFrame) -> DataFrame:
    """Ledger pairs (is_new false) plus accepted pairs whose schedule exists and
    that are not yet recorded (is_new true); idempotent."""
    known = ledger.select("scheduled_id", "old_filename", "new_filename").distinct().withColumn("is_new", F.lit(False))
    cand = (
        pairs.select("scheduled_id", F.col("old_relative").alias("old_filename"), F.col("new_relative").alias("new_filename"))
        .join(schedules.select(F.col("id").alias("scheduled_id")), "scheduled_id", "left_semi")
        .join(known, ["scheduled_id", "old_filename", "new_filename"], "left_anti")
        .distinct()
        .withColumn("is_new", F.lit(True))
    )
    return known.unionByName(cand)


def record_processed_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The processed-pairs ledger after merging this cycle's accepted pairs."""
    t = Landing(spark, base)
    return merged_ledger(t.processed_pairs, accepted_pairs(t), t.schedules)


def archive_targets(spark: SparkSession, base: str) -> DataFrame:
    """Where both files of each accepted pair move after reconciliation."""
    t = Landing(spark, base)
    p = with_file_names(t, accepted_pairs(t)).join(
        t.schedules.select(F.col("id").alias("scheduled_id"), "archive_path"), "scheduled_id"
    )
    return p.select(
        *GROUP,
        F.col("old_path").alias("old_source"),
        F.concat("archive_path", F.lit("/matching/old/"), "old_relative").alias("old_target"),
        F.col("new_path").alias("new_source"),
        F.concat("archive_path", F.lit("/matching/new/"), "new_relative").alias("new_target"),
    )


def stale_landed_files(spark: SparkSession, base: str) -> DataFrame:
    """Landed files already recorded as processed for their schedule."""
    t = Landing(spark, base)
    pp = t.processed_pairs
    ends = pp.select(
        "scheduled_id", F.lit("old").alias("side"), F.col("old_filename").alias("relative"),
        "old_filename", "new_filename", "processed_at",
    ).unionByName(
        pp.select(
            "scheduled_id", F.lit("new").alias("side"), F.col("new_filename").alias("relative"),
            "old_filename", "new_filename", "processed_at",
        )
    )
    files = _files(t).select("file_id", *GROUP, "side", "relative")
    return (
        files.join(ends, [*GROUP, "side", "relative"])
        .groupBy("file_id", *GROUP, "side", "relative")
        .agg(
            F.count_distinct("old_filename", "new_filename").alias("pairs"),
            F.max("processed_at").alias("last_processed_at"),
        )
    )


def processed(t: Landing) -> DataFrame:
    """Pairs that a schedule has processed, by the files' relative paths."""
    return t.processed_pairs.select(*GROUP, F.col("old_filename").alias("old_relative"), F.col("new_filename").alias("new_relative")).distinct()


def approx_pair_candidates(spark: SparkSession, base: str, max_block_pairs: int = 10_000) -> DataFrame:
    """The few old/new pairs worth a closer look in schedules with many files, with their
    exact scores.

    Files that share a lower-cased alphanumeric token of their names are candidates, unless
    more than max_block_pairs pairs share it, as they do an extension.  Whatever the tokens
    say, each file's best partner is a candidate too.  Pairs already processed are left out.
    via tells what made the pair one: 'block' for a token, else 'best'."""
    t = Landing(spark, base)
    files = _files(t).select(*GROUP, "side", "relative", "filename").distinct()
    words = F.array_distinct(F.split(F.lower("filename"), "[^0-9a-z]+"))
    tokens = files.select(*GROUP, "side", "relative", F.explode(words).alias("token")).where("token != ''")
    counts = [F.count_if(F.col("side") == s) for s in ("old", "new")]
    blocks = tokens.groupBy(*GROUP, "token").agg((counts[0] * counts[1]).alias("pairs")).where(F.col("pairs").between(1, max_block_pairs))
    tokens = tokens.join(blocks.select(*GROUP, "token"), [*GROUP, "token"], "left_semi")
    ends = [tokens.where(F.col("side") == s).select(*GROUP, "token", F.col("relative").alias(f"{s}_relative")) for s in ("old", "new")]
    done = processed(t)
    blocked = ends[0].join(ends[1], [*GROUP, "token"]).select(*GROUP, "old_relative", "new_relative").distinct().join(done, [*GROUP, "old_relative", "new_relative"], "left_anti")
    for side in ("old", "new"):
        bytes_of = P.numbered_bytes(F.col("filename")).alias(f"{side}_bytes")
        blocked = blocked.join(files.where(F.col("side") == side).select(*GROUP, F.col("relative").alias(f"{side}_relative"), bytes_of), [*GROUP, f"{side}_relative"])
    score = F.size(F.array_intersect("old_bytes", "new_bytes")).cast("bigint").alias("score")
    blocked = blocked.select(*GROUP, "old_relative", "new_relative", score, F.lit("block").alias("via"))
    best = P.best_partners(files.where("side = 'old'"), files.where("side = 'new'"), GROUP, exclude=done).withColumn("via", F.lit("best"))
    both = blocked.unionByName(best).groupBy(*GROUP, "old_relative", "new_relative")
    return both.agg(F.max("score").alias("score"), F.max("via").alias("via"))


# Expected-result SQL (DuckDB) for the ledger and listing queries.
PROCESSED_PAIR_SET_SQL = """
SELECT scheduled_id, old_filename, new_filename, min(processed_at) AS first_processed_at, count(*) AS copies,
       count(DISTINCT comparison_id) AS runs
FROM processed_pairs GROUP BY 1, 2, 3"""

LANDED_FILE_LISTING_SQL = """
WITH f AS (SELECT DISTINCT ON (file_id) * FROM landed_files ORDER BY file_id),
r AS (SELECT f.file_id, f.schedule_id AS scheduled_id, f.side, f.path,
             CASE f.side WHEN 'old' THEN s.old_path WHEN 'new' THEN s.new_path END AS root
      FROM f JOIN schedules s ON s.id = f.schedule_id)
SELECT file_id, scheduled_id, side, root,
  CASE WHEN starts_with(path, root || '/') THEN substr(path, length(root) + 2) END AS relative,
  string_split(path, '/')[-1] AS filename
FROM r"""

FILENAME_RESEMBLANCE_SCORES_SQL = """
WITH f AS (SELECT DISTINCT schedule_id, side, relative, filename FROM landed_files),
b AS (SELECT schedule_id, side, relative, filename, substr(hex(encode(filename)), 2 * i + 1, 2) AS byte
      FROM f, range(0, octet_length(encode(filename))) t(i)),
c AS (SELECT schedule_id, side, relative, filename, byte, count(*) AS m FROM b GROUP BY ALL)
SELECT o.schedule_id AS scheduled_id, o.relative AS old_relative, n.relative AS new_relative,
       o.filename AS old_filename, n.filename AS new_filename, sum(least(o.m, n.m))::BIGINT AS score
FROM c o JOIN c n ON o.schedule_id = n.schedule_id AND o.byte = n.byte AND o.side = 'old' AND n.side = 'new'
GROUP BY ALL"""

STALE_LANDED_FILES_SQL = """
WITH f AS (SELECT DISTINCT ON (file_id) * FROM landed_files ORDER BY file_id),
e AS (SELECT scheduled_id, 'old' AS side, old_filename AS relative, old_filename, new_filename, processed_at FROM processed_pairs
      UNION ALL SELECT scheduled_id, 'new', new_filename, old_filename, new_filename, processed_at FROM processed_pairs)
SELECT f.file_id, f.schedule_id AS scheduled_id, f.side, f.relative,
       count(DISTINCT (e.old_filename, e.new_filename)) AS pairs, max(e.processed_at) AS last_processed_at
FROM f JOIN e ON e.scheduled_id = f.schedule_id AND e.side = f.side AND e.relative = f.relative
GROUP BY ALL"""


def waiting_landed_files(spark: SparkSession, base: str) -> DataFrame:
    """Landed files that were already in the landing zone when their schedule
    last ran (modified_at before last_run_at) and are still there: deliveries
    a cycle did not pair or archive, with the days they have waited up to that
    run."""
    t = Landing(spark, base)
    s = t.schedules.where("last_run_at IS NOT NULL").selectExpr("id AS schedule_id", "last_run_at")
    waited = "(unix_micros(last_run_at) - unix_micros(modified_at)) / 86400000000.0D"
    return (
        t.files.join(s, "schedule_id")
        .where("modified_at < last_run_at")
        .selectExpr("file_id", "schedule_id AS scheduled_id", "side", "relative", "modified_at", "last_run_at", f"{waited} AS waited_days")
    )
