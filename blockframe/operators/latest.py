"""Keep one version of each key without shuffling the rows themselves."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockframe.sinks.storage import run_folder


def same_key(left: DataFrame, right: DataFrame, key: list[str]) -> Column:
    """Join condition under which NULL keys are equal too."""
    return reduce(and_, (left[k].eqNullSafe(right[k]) for k in key))


def keep_latest(rows: DataFrame, key: list[str], order: Column) -> DataFrame:
    """Of rows with an equal key, those with the greatest ``order``, which should differ between versions.

    Only keys and ``order`` are shuffled, to find the keys that have several
    versions. These are written once, so that Spark knows their size when it
    joins them: where few keys repeat, the rows, however wide, stay in place.
    ``rows`` is computed twice and must give the same rows both times.
    """
    ordered = rows.withColumn("_order", order)
    contested = ordered.select(*key, "_order").groupBy(*key).agg(
        F.max("_order").alias("_best"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    path = run_folder(rows.sparkSession, "contested-keys")
    contested.write.parquet(path)
    known = rows.sparkSession.read.schema(contested.schema).parquet(path)
    kept = ordered.join(known, same_key(ordered, known, key), "left").where(
        F.col("_best").isNull() | (F.col("_order") == F.col("_best")))
    return kept.select(*[ordered[c] for c in rows.columns])
