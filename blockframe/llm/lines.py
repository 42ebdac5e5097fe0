"""Line dedup: remove lines that appear on many different sites.

Per line hash, a HyperLogLog sketch of the sites is merged by the aggregation
itself, so a line on a third of all pages costs one sketch per task. Lines
whose estimate lies too near the threshold to trust are counted exactly.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.session import bound_arrow_batches, ship_package
from blockframe.sinks.storage import run_folder


def _drop_positions(text, positions) -> str:
    gone = set(positions)
    return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)


def widespread_lines(lines: DataFrame, min_sites: int, log_registers: int = 10) -> DataFrame:
    """Lines of ``(h1, h2, site, place)`` on at least ``min_sites`` sites, with their first place."""
    spread = lines.groupBy("h1", "h2").agg(
        F.hll_sketch_agg("site", log_registers).alias("sketch"), F.min("place").alias("first"),
        F.count("*").alias("n")).where(F.col("n") >= min_sites)
    spread = spread.select("h1", "h2", "first", F.hll_sketch_estimate("sketch").alias("sites")).checkpoint()
    doubt = max(1.0, 4 * 1.04 / math.sqrt(2 ** log_registers) * min_sites)
    near = spread.where(F.abs(F.col("sites") - min_sites) <= doubt)
    exact = (lines.join(near.select("h1", "h2"), ["h1", "h2"], "left_semi")
             .select("h1", "h2", "site").distinct().groupBy("h1", "h2").agg(F.count("site").alias("exact"))
             .where(F.col("exact") >= min_sites))
    return (spread.where(F.col("sites") > min_sites + doubt).select("h1", "h2", "first")
            .unionByName(near.join(exact, ["h1", "h2"]).select("h1", "h2", "first"))).checkpoint()


def remove_boilerplate(docs: DataFrame, min_sites: int = 5) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, plus ``lines_removed``.

    A line (compared without surrounding spaces) is boilerplate if it appears
    under at least ``min_sites`` different values of ``source``. Its first
    place (smallest doc_id, then position) stays, so no passage vanishes from
    the corpus: of a copied text, the first copy remains whole. Every row is
    returned, with all its columns; null and empty texts stay as they are,
    empty lines stay, and null sources count as no site. Rows equal in doc_id
    and text are treated as one document. A column ``lines_removed`` that
    ``docs`` already has is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bound_arrow_batches(spark)
    path = run_folder(spark, "lines")
    line = F.trim(F.col("line"))
    (docs.select(F.col("doc_id").alias("d"), F.xxhash64("text").alias("t"), F.col("source").alias("site"),
                 F.posexplode(F.split("text", "\n")).alias("p", "line"))
     .where(line != "")
     .select(F.xxhash64(line).alias("h1"), F.hash(line).alias("h2"), F.col("site").cast("string").alias("site"),
             F.struct("d", "t", "p").alias("place")).write.parquet(path))
    lines = spark.read.schema("h1 long, h2 int, site string, place struct<d:{0},t:long,p:int>".format(
        docs.schema["doc_id"].dataType.simpleString())).parquet(path)
    spread = widespread_lines(lines, min_sites)
    cuts = (lines.join(spread, ["h1", "h2"]).where(~F.col("place").eqNullSafe(F.col("first")))
            .select("place.*").distinct()
            .groupBy(F.col("d").alias("_d"), F.col("t").alias("_t")).agg(F.collect_list("p").alias("_cut")))

    @F.pandas_udf("string")
    def rest(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _drop_positions(t, c) for t, c in zip(texts, cuts)], dtype=object)

    # the row goes along as one column, so that no name in it can clash
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    text = F.col("doc.text")
    joined = whole.join(cuts, F.col("doc.doc_id").eqNullSafe(F.col("_d")) & (F.xxhash64(text) == F.col("_t")), "left")
    has = F.col("_cut").isNotNull()
    new = F.when(has, rest(F.when(has, text), F.col("_cut"))).otherwise(text)
    return joined.select(*[(new if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns if c.lower() != "lines_removed"],
                         F.coalesce(F.size("_cut"), F.lit(0)).cast("int").alias("lines_removed"))
