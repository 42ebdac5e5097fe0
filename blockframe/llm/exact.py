"""Exact dedup by distributed radix partitioning, most significant bytes first.

All documents start in one group. Each round reads the next run of bytes of
every document still in question and splits its group by them. A group that
has shrunk to one document, or whose documents have ended, is finished. Texts
are compared by their bytes throughout; digests are output only. Runs get
longer from round to round, because few unequal texts survive the first ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockframe.sinks.storage import run_folder

RUNS = (64, 8192, 1 << 20)  # bytes per round; the last one repeats


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space turned into one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of equal texts in ``docs(doc_id, text)``, one row per document.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The smallest
    doc_id of a group stays; a null doc_id counts as larger than any other.
    Rows that repeat a doc_id are rows of their own, and of those that share
    the smallest one just one is kept.
    """
    spark = docs.sparkSession
    text = normalised(F.col("text")).cast("binary")
    width = RUNS[0]
    root = run_folder(spark, "radix")
    first = [F.length("t").alias("size"), F.substring("t", 1, width).alias("run")]
    rows = docs.select("doc_id", text.alias("t"))
    heads = rows.select(*first).groupBy("size", "run").count().where("count > 1")
    heads.select("size", "run", F.monotonically_increasing_id().alias("part")).write.parquet(f"{root}/heads")
    heads = spark.read.parquet(f"{root}/heads")
    # Documents that are alone after the first run are done; of the others the rest of the text is kept.
    # The table of groups grows with the input, so it is merged, never broadcast, whatever its size here.
    split = rows.select("doc_id", F.sha2("t", 256).alias("text_sha256"), *first,
                        F.expr(f"substring(t, {width + 1})").alias("rest")).join(heads.hint("merge"), ["size", "run"], "left")
    (split.select("doc_id", "text_sha256", "part", F.when(F.col("part").isNotNull(), F.col("rest")).alias("rest"),
                  F.monotonically_increasing_id().alias("row")).write.parquet(f"{root}/0"))
    stored = spark.read.parquet(f"{root}/0")
    groups = stored.where("part is null").select("row", "doc_id", "text_sha256", F.col("row").alias("group"))
    left = stored.where("part is not null")
    turn = 0
    while True:
        ended = left.where("length(rest) = 0").select("row", "doc_id", "text_sha256", F.concat_ws(
            ":", F.lit(turn), "part").alias("group"))
        groups = groups.withColumn("group", F.col("group").cast("string")).unionByName(ended)
        left = left.where("length(rest) > 0")
        if left.isEmpty():
            break
        turn += 1
        width = RUNS[min(turn, len(RUNS) - 1)]
        runs = left.select("*", F.substring("rest", 1, width).alias("run"))
        parts = runs.groupBy("part", "run").agg(F.count("*").alias("n")).select(
            "part", "run", "n", F.monotonically_increasing_id().alias("next"))
        parts.write.parquet(f"{root}/parts-{turn}")
        (runs.join(spark.read.parquet(f"{root}/parts-{turn}"), ["part", "run"])
         .select("doc_id", "text_sha256", "row", F.col("next").alias("part"),
                 F.when(F.col("n") > 1, F.expr(f"substring(rest, {width + 1})")).otherwise(F.lit(b"")).alias("rest"))
         .write.parquet(f"{root}/{turn}"))
        left = spark.read.parquet(f"{root}/{turn}")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    best = groups.groupBy("group").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    shared = best.where("group_size > 1")
    shared.write.parquet(f"{root}/shared")
    shared = spark.read.parquet(f"{root}/shared")
    return groups.join(shared, "group", "left").select(
        "doc_id", F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")
