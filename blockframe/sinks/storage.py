"""Upsert tables on plain Parquet.

Two layouts, both for a single writer:

* **Archive** ``(id, block_json)`` partitioned by ``height_bucket = id div
  width``. Heights known to be new are appended. Replacing heights rewrites
  only the buckets they fall in, with dynamic partition overwrite, and only
  when a document actually changed.
* **Keyed tables** (``tx``, ``block``, ``tx_out_detail``, ``offsets``) take
  each batch in one of ``SLOTS`` partitions. Writing a batch again overwrites
  its partition, so a replay adds nothing. Before the slots are used again,
  ``make_room`` folds them into one partition with the latest row per key, so
  their number stays bounded however long a stream runs. Readers keep the
  latest row per key by an ``_order`` value (a later archive id or log
  position wins) and shuffle only recent rows and those they replace.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

DEFAULT_BUCKET_WIDTH = 100


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables, inside the session's checkpoint folder.

    ``spark.checkpoint.dir`` names storage every executor can reach; jobs
    never fall back to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return f"{root.rstrip('/')}/blockframe/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a folder of its own and read back, for jobs that build each round on the last.

    A checkpoint keeps the size estimated for its plan. Joins multiply estimates,
    so over many rounds these numbers grow until planning takes longer than the
    work. A stored table has its real size.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def try_read(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there; any other fault is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


# ---------------------------------------------------------------- archive
def with_bucket(df: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    return df.withColumn("height_bucket", F.floor(F.col("id") / width).cast("bigint"))


def archive_append(docs: DataFrame, path: str, width: int = DEFAULT_BUCKET_WIDTH) -> None:
    """Append documents for heights not stored yet; one file per touched bucket."""
    rows = with_bucket(docs.select("id", "block_json"), width)
    (rows.repartition("height_bucket").sortWithinPartitions("id")
     .write.mode("append").partitionBy("height_bucket").parquet(path))


def archive_read(spark: SparkSession, path: str, lo: int | None = None, hi: int | None = None,
                 width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Documents of the bucketed archive, optionally only heights ``lo..hi`` (inclusive).

    A height range is also stated on ``height_bucket``, so only the folders
    that can hold those heights are listed and read.
    """
    existing = try_read(spark, path)
    if existing is None:
        return spark.createDataFrame([], "id bigint, block_json string")
    if lo is not None:
        existing = existing.where((F.col("height_bucket") >= lo // width) & (F.col("id") >= lo))
    if hi is not None:
        existing = existing.where((F.col("height_bucket") <= hi // width) & (F.col("id") <= hi))
    return existing.select("id", "block_json")


def _touched_buckets(new: DataFrame, old: DataFrame) -> DataFrame:
    """The stored rows in buckets that new documents fall in.

    Only folders between the lowest and the highest such bucket are read; a
    semi-join leaves out those in between that no new document touches.
    """
    lo, hi = new.agg(F.min("height_bucket"), F.max("height_bucket")).first()
    return old.where(F.col("height_bucket").between(lo, hi)).join(
        new.select("height_bucket").distinct(), "height_bucket", "left_semi")


def archive_upsert(spark: SparkSession, docs: DataFrame, path: str,
                   width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Replace or add documents by height; returns ``(id, replaced)`` of the changed heights.

    Unchanged documents are filtered out first, so a replay writes nothing.
    Only the buckets holding a changed height are rewritten. The changed rows
    are checkpointed before the write, because the write replaces the files
    they were compared against.
    """
    new = with_bucket(docs.select("id", "block_json"), width)
    old = try_read(spark, path)
    if old is None:
        changed = new.withColumn("replaced", F.lit(False))
    else:
        old = _touched_buckets(new, old).select(
            "id", F.col("block_json").alias("old_json"), "height_bucket")
        cmp = new.join(old, ["height_bucket", "id"], "left")
        changed = (cmp.where(F.col("old_json").isNull() | (F.col("old_json") != F.col("block_json")))
                   .select("id", "block_json", "height_bucket",
                           F.col("old_json").isNotNull().alias("replaced")))
    changed = changed.checkpoint(eager=True)
    if changed.isEmpty():
        return spark.createDataFrame([], "id bigint, replaced boolean")
    if old is None:
        (changed.drop("replaced").repartition("height_bucket").sortWithinPartitions("id")
         .write.mode("append").partitionBy("height_bucket").parquet(path))
    else:
        kept = (_touched_buckets(changed, old).join(changed.select("id"), "id", "left_anti")
                .select("id", F.col("old_json").alias("block_json"), "height_bucket"))
        merged = kept.unionByName(changed.drop("replaced"))
        (merged.repartition("height_bucket").sortWithinPartitions("id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("height_bucket").parquet(path))
    return changed.select("id", "replaced")


# ---------------------------------------------------------------- keyed tables
SLOTS = 64


def batch_label(run: int, batch: int) -> str:
    """Sortable label of one write: runs rise with each new stream checkpoint."""
    return f"r{run:06d}-b{batch:012d}"


def _batch_number(label: str) -> int | None:
    """The batch that ``batch_label`` made ``label`` for; None for labels of other kinds."""
    number = label.partition("-b")[2]
    return int(number) if number.isdigit() else None


def write_batch(rows: DataFrame, path: str, label: str, order: Column,
                drop: tuple[str, ...] = (), slots: int = SLOTS) -> None:
    """Write one batch into its partition; writing the same label again replaces it.

    ``order`` ranks versions of a key (higher wins on read); ``drop`` names
    helper columns it was computed from. Batches ``slots`` apart share a
    partition: writers of more than ``slots`` batches call ``make_room`` first.
    """
    number = _batch_number(label)
    slot = label if number is None else f"slot-{number % slots:04d}"
    (rows.withColumn("_order", order).drop(*drop).withColumn("_label", F.lit(label)).withColumn("_batch", F.lit(slot))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_batch").parquet(path))


def replace_batch(rows: DataFrame, path: str, label: str, slots: int = SLOTS) -> None:
    """As ``write_batch``, for batches that can differ when written again, or hold no rows; later labels win."""
    slot = f"slot-{_batch_number(label) % slots:04d}"
    (rows.withColumn("_order", F.lit(0)).withColumn("_label", F.lit(label))
     .write.mode("overwrite").parquet(f"{path}/_batch={slot}"))


def _last_fold(spark: SparkSession, path: str) -> tuple[int, str]:
    """Number of the table's last complete fold and the label up to which it holds everything."""
    folds = try_read(spark, f"{path}-folds", "n int, until string, copy int")
    last = folds and folds.orderBy(F.col("n").desc()).first()
    return (last.n, last.until) if last else (-1, "")


def _parts(spark: SparkSession, path: str, schema=None) -> tuple[DataFrame, DataFrame | None] | None:
    """The table's rows written since its last fold, and those of the fold; None if nothing was written."""
    rows = try_read(spark, path, schema)
    if rows is None:
        return None
    n, until = _last_fold(spark, path)
    recent = rows.where(~F.col("_batch").startswith("folded-"))
    if n < 0:
        return recent, None
    return recent.where(F.col("_label") >= until), rows.where(F.col("_batch") == f"folded-{n % 2}")


def _latest(rows: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Latest row per key by ``(_order, _label)``, which are kept."""
    others = [*[c for c in columns if c not in key], "_order", "_label"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct("_order", "_label")).alias("r"))
    return latest.select(*key, *[F.col(f"r.{c}").alias(c) for c in others])


def _current(parts: tuple[DataFrame, DataFrame | None], key: list[str], columns: list[str]) -> DataFrame:
    """Latest row per key of recent and folded rows; folded rows without a newer version are not shuffled by hash."""
    recent, folded = parts
    if folded is None:
        return _latest(recent, key, columns)
    cols = list(dict.fromkeys([*key, *columns, "_order", "_label"]))
    recent, folded = recent.select(*cols), folded.select(*cols)
    touched = recent.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]).distinct()
    match = F.lit(True)
    for i, k in enumerate(key):
        match = match & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    newer = _latest(recent.unionByName(folded.join(touched, match, "left_semi")), key, columns)
    return folded.join(touched, match, "left_anti").select(*newer.columns).unionByName(newer)


def make_room(spark: SparkSession, path: str, key: list[str], label: str, slots: int = SLOTS) -> None:
    """Fold the table before ``label`` is written, if that begins a new round of slots or a new run.

    The latest row per key of all earlier batches goes to one partition. Two
    such partitions take turns, and a fold counts once its label is written,
    after its rows: a stop at any point leaves the last complete fold and the
    batches since in place, and the fold is made again.
    """
    number = _batch_number(label)
    if number is None or number % slots:
        return
    parts = _parts(spark, path)
    n, until = _last_fold(spark, path)
    if parts is None or until >= label or parts[0].where(F.col("_label") < label).isEmpty():
        return
    recent, folded = parts
    columns = [c for c in recent.columns if c not in ("_order", "_label", "_batch")]
    rows = _current((recent.where(F.col("_label") < label), folded), key, columns)
    (rows.repartition(*key).withColumn("_batch", F.lit(f"folded-{(n + 1) % 2}"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(path))
    (spark.createDataFrame([(n + 1, label, (n + 1) % 2)], "n int, until string, copy int").coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("copy").parquet(f"{path}-folds"))


def read_latest(spark: SparkSession, path: str, key: list[str], columns: list[str],
                schema=None, empty: StructType | None = None, before: str | None = None) -> DataFrame:
    """Latest row per key across all batches, or those with a label below ``before``.

    ``empty`` names the columns of a table to which no row has been written yet.
    """
    parts = _parts(spark, path, schema)
    if parts is None:
        if empty is not None:
            return spark.createDataFrame([], empty).select(*key, *[c for c in columns if c not in key])
        raise FileNotFoundError(path)
    if before is not None:
        parts = parts[0].where(F.col("_label") < before), parts[1]
    return _current(parts, key, columns).drop("_order", "_label")


def compact(spark: SparkSession, path: str, key: list[str], columns: list[str], out_path: str,
            schema=None) -> DataFrame:
    """Write the latest row per key of a keyed table as one batch of a new table.

    The old table is left in place; point readers and writers at ``out_path``
    once the write has finished.
    """
    parts = _parts(spark, path, schema)
    if parts is None:
        raise FileNotFoundError(path)
    label = "r000000-compacted"
    (_current(parts, key, columns).withColumn("_label", F.lit(label)).withColumn("_batch", F.lit(label))
     .repartition(*key).write.mode("overwrite").partitionBy("_batch").parquet(out_path))
    return read_latest(spark, out_path, key, columns)
