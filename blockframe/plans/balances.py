"""A stored table of address balances that follows the archive.

``refresh_balances`` compares the archive with what the table was last
refreshed to and works on the difference only: new, replaced and dropped
documents, the transactions in them, the outputs those make or spend, and the
addresses of these outputs. Below ``root`` lie four keyed tables:

* ``copies``: each transaction of each document with its inputs and outputs,
  so that a dropped document can be undone and a lower copy can take over;
* ``points``: each output place, what it holds and how many inputs spend it;
* ``balances``: the result, one row per address;
* ``documents``: a fingerprint per height. It is written last: a refresh that
  stops before is made again from the state before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.operators import archive as A
from blockframe.sinks import storage

_COPY = "tx_id string, id bigint, tx_pos int, here boolean, outs array<struct<point_index:bigint,value:bigint,address:string>>, ins array<struct<point_tx:string,point_index:bigint>>"
_TABLES = {
    "documents": (["id"], "id bigint, fingerprint bigint, run bigint"),
    "copies": (["tx_id", "id", "tx_pos"], _COPY),
    "points": (["point_tx", "point_index"],
               "point_tx string, point_index bigint, held array<struct<value:bigint,address:string>>, spends bigint"),
    "balances": (["address"], "address string, received bigint, spent bigint, outputs bigint, unspent_count bigint"),
}


def _read(spark: SparkSession, root: str, name: str, before: str | None = None) -> DataFrame:
    """Latest row per key, optionally as it was before the batch ``before``."""
    key, schema = _TABLES[name]
    empty = spark.createDataFrame([], schema)
    return storage.read_latest(spark, f"{root}/{name}", key, empty.columns, empty=empty.schema, before=before).select(*empty.columns)


def _write(spark: SparkSession, rows: DataFrame, root: str, name: str, label: str) -> None:
    path, key = f"{root}/{name}", _TABLES[name][0]
    storage.make_room(spark, path, key, label)
    storage.replace_batch(rows, path, label)


def read_balances(spark: SparkSession, root: str) -> DataFrame:
    """``(address, received, spent, balance, unspent_count)`` as of the last complete refresh."""
    last = _read(spark, root, "documents").agg(F.max("run")).first()[0]
    before = None if last is None else storage.batch_label(0, last + 1)
    rows = _read(spark, root, "balances", before or storage.batch_label(0, 0)).where("outputs > 0")
    return rows.select("address", "received", "spent", (F.col("received") - F.col("spent")).alias("balance"), "unspent_count")


def _changed_documents(archive: DataFrame, known: DataFrame) -> DataFrame:
    """``(id, fingerprint)`` of heights whose document is new, another or gone (NULL)."""
    now = archive.select("id", F.coalesce(F.xxhash64("block_json"), F.lit(0)).alias("fingerprint"))
    before = known.select("id", F.col("fingerprint").alias("old"))
    return now.join(before, "id", "full").where(~F.col("fingerprint").eqNullSafe(F.col("old"))).select("id", "fingerprint")


def _copies(archive: DataFrame) -> DataFrame:
    outs = F.transform("tx_out_list", lambda o: F.struct(
        o["vout"].cast("bigint").alias("point_index"), F.coalesce(o["value"], F.lit(0)).cast("bigint").alias("value"), o["address"].alias("address")))
    ins = F.transform("tx_in_list", lambda i: F.struct(i["previous_tx_hash"].alias("point_tx"), i["output_tx_id"].cast("bigint").alias("point_index")))
    return A.transactions(archive).where("tx_id is not null").select(
        "tx_id", "id", "tx_pos", F.lit(True).alias("here"), outs.alias("outs"), ins.alias("ins"))


def _changed_transactions(stored: DataFrame, written: DataFrame) -> DataFrame:
    """``(tx_id, was, now)``: the copy that counted and the one that counts, where they differ.

    ``stored`` holds copies before the refresh, ``written`` those it adds or
    takes away. The copy from the highest document counts.
    """
    gone = lambda rows: rows.where("here").withColumn("place", F.struct("id", "tx_pos"))
    touched = written.select("tx_id").distinct()
    before = gone(stored.join(touched, "tx_id", "left_semi")).select("*", F.lit(False).alias("new"))
    kept = before.join(written.select("tx_id", "id", "tx_pos"), ["tx_id", "id", "tx_pos"], "left_anti")
    rows = before.unionByName(kept.withColumn("new", F.lit(True))).unionByName(gone(written).withColumn("new", F.lit(True)))
    content = F.struct("outs", "ins")
    counted = lambda new: F.max_by(F.when(F.col("new") == new, content), F.when(F.col("new") == new, F.col("place")))
    per_tx = rows.groupBy("tx_id").agg(counted(False).alias("was"), counted(True).alias("now"))
    return per_tx.where(~F.col("was").eqNullSafe(F.col("now")))


def _point_changes(txs: DataFrame) -> DataFrame:
    """``(point_tx, point_index, made, held, spends)``: whether the place is made anew, what it then holds, and added spends."""
    none = F.lit(None).cast("struct<value:bigint,address:string>")
    entry = lambda tx, index, made, held, spends: F.struct(
        tx.alias("point_tx"), index.alias("point_index"), F.lit(made).alias("made"), held.alias("held"), F.lit(spends).cast("bigint").alias("spends"))
    outs = lambda side, held: F.transform(F.coalesce(f"{side}.outs", F.array()), lambda o: entry(
        F.col("tx_id"), o["point_index"], True, F.struct(o["value"], o["address"]) if held else none, 0))
    ins = lambda side, sign: F.transform(F.coalesce(f"{side}.ins", F.array()), lambda i: entry(i["point_tx"], i["point_index"], False, none, sign))
    rows = txs.select(F.inline(F.concat(outs("was", False), outs("now", True), ins("was", -1), ins("now", 1))))
    return rows.where("point_tx is not null and point_index is not null").groupBy("point_tx", "point_index").agg(
        F.max("made").alias("made"), F.collect_list("held").alias("held"), F.sum("spends").alias("spends"))


def _balance_changes(points: DataFrame) -> DataFrame:
    """What changed places take from and give to each address."""
    entries = lambda held, spends, sign: F.transform(F.coalesce(held, F.array()), lambda o: F.struct(
        o["address"].alias("address"), (sign * o["value"]).alias("received"),
        F.when(F.col(spends) > 0, sign * o["value"]).otherwise(0).alias("spent"), F.lit(sign).cast("bigint").alias("outputs"),
        F.when(F.col(spends) > 0, 0).otherwise(sign).cast("bigint").alias("unspent_count")))
    rows = points.select(F.inline(F.concat(entries("old_held", "old_spends", -1), entries("held", "spends", 1))))
    sums = ["received", "spent", "outputs", "unspent_count"]
    per_address = rows.where("address is not null").groupBy("address").agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
    return per_address.where(" or ".join(f"{c} != 0" for c in sums))


def refresh_balances(spark: SparkSession, archive: DataFrame, root: str) -> DataFrame:
    """Bring the balance table below ``root`` to the state of ``archive`` and return it.

    Documents are compared by a fingerprint of their text; only changed ones
    are parsed. Refreshing to the same state again writes nothing. One writer
    at a time.
    """
    documents = _read(spark, root, "documents")
    last = documents.agg(F.max("run")).first()[0]
    # the first load takes the last slot, so that the second refresh folds it and later ones need not shuffle it
    run = storage.SLOTS - 1 if last is None else last + 1
    label = storage.batch_label(0, run)
    changed = _changed_documents(archive, documents).checkpoint()
    if changed.isEmpty():
        return read_balances(spark, root)

    stored = _read(spark, root, "copies", label)
    taken = stored.where("here").join(changed.select("id"), "id", "left_semi").select(
        "tx_id", "id", "tx_pos", F.lit(False).alias("here"), F.array().cast("array<struct<point_index:bigint,value:bigint,address:string>>").alias("outs"),
        F.array().cast("array<struct<point_tx:string,point_index:bigint>>").alias("ins"))
    fresh = _copies(archive.join(changed.where("fingerprint is not null").select("id"), "id", "left_semi")).checkpoint()
    key = _TABLES["copies"][0]
    written = taken.join(fresh.select(*key), key, "left_anti").unionByName(fresh).checkpoint()

    moves = _point_changes(_changed_transactions(stored, written)).checkpoint()
    old = _read(spark, root, "points", label).select("point_tx", "point_index", F.col("held").alias("old_held"), F.col("spends").alias("old_spends"))
    points = moves.join(old, ["point_tx", "point_index"], "left").select(
        "point_tx", "point_index", "old_held", F.coalesce("old_spends", F.lit(0)).alias("old_spends"),
        F.when(F.col("made"), F.col("held")).otherwise(F.coalesce("old_held", F.col("held"))).alias("held"),
        (F.col("spends") + F.coalesce("old_spends", F.lit(0))).alias("spends")).checkpoint()
    deltas = _balance_changes(points)
    sums = [c for c in deltas.columns if c != "address"]
    so_far = _read(spark, root, "balances", label).select("address", *[F.col(c).alias(f"old_{c}") for c in sums])
    balances = deltas.join(so_far, "address", "left").select(
        "address", *[(F.col(c) + F.coalesce(f"old_{c}", F.lit(0))).alias(c) for c in sums]).checkpoint()

    _write(spark, written, root, "copies", label)
    _write(spark, points.drop("old_held", "old_spends"), root, "points", label)
    _write(spark, balances, root, "balances", label)
    _write(spark, changed.withColumn("run", F.lit(run).cast("bigint")), root, "documents", label)
    return read_balances(spark, root)
