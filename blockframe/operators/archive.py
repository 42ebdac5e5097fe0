"""Typed tables from the JSON block archive ``(id, block_json)``.

``documents`` parses once; the other functions flatten or deduplicate it.
Invalid documents (not JSON, no ``block.block_id`` or no ``tx`` list) are
kept by ``documents`` with ``valid = false`` and dropped by the rest.

Transaction ids can occur in several documents (competing blocks carry the
same transactions). ``distinct_transactions`` keeps the copy from the
highest archive id; only hashes and positions are shuffled to find repeats.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.functions.wire import (clean_lists, document_reject_reason, document_valid, parse_document,
                                       with_columns_once)
from blockframe.operators.latest import keep_latest


def documents(archive: DataFrame, scripts: bool = False) -> DataFrame:
    """``(id, valid, block_height, block, tx)``; block_height falls back to the id."""
    doc = parse_document(F.col("block_json"), scripts)
    parsed = with_columns_once(archive.select("id", "block_json"), d=doc).drop("block_json")
    return parsed.select(
        "id", document_valid(F.col("d")).alias("valid"),
        F.coalesce(F.col("d.block.block_height"), F.col("id")).alias("block_height"),
        F.col("d.block").alias("block"), F.col("d.tx").alias("tx"))


def valid_documents(archive: DataFrame, scripts: bool = False) -> DataFrame:
    return documents(archive, scripts).where("valid").drop("valid")


def rejected_documents(archive: DataFrame) -> DataFrame:
    """``(id, reason)`` for every document that cannot be used."""
    doc = parse_document(F.col("block_json"))
    reason = document_reject_reason(F.col("block_json"), doc)
    return archive.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


def transactions(archive: DataFrame, scripts: bool = False, unnamed_blocks: bool = False) -> DataFrame:
    """One row per (document id, tx position) of every valid document.

    ``unnamed_blocks`` also takes those of JSON documents without a ``block_id``.

    Columns: id, tx_pos, block_height, plus the transaction record's fields
    with placeholder addresses nulled and ``vout`` filled from position.
    """
    docs = documents(archive, scripts) if unnamed_blocks else valid_documents(archive, scripts)
    tx = docs.select("id", "block_height", F.posexplode("tx").alias("tx_pos", "t"))
    return tx.select("id", F.col("tx_pos").cast("int").alias("tx_pos"), "block_height",
                     clean_lists(F.col("t")).alias("t")).select("id", "tx_pos", "block_height", "t.*")


def distinct_transactions(txs: DataFrame) -> DataFrame:
    """One row per ``tx_id``: the copy from the highest (id, tx_pos). Input and output lists are not shuffled for it."""
    return keep_latest(txs, ["tx_id"], F.struct("id", "tx_pos"))


class Ledger(NamedTuple):
    """Inputs and outputs of transactions as tables of their own, in place of nested lists."""

    inputs: DataFrame
    outputs: DataFrame


def outputs(txs: DataFrame | Ledger) -> DataFrame:
    """One row per tx_out_list entry: id, tx_pos, tx_id, vout, value, address, block_time."""
    if isinstance(txs, Ledger):
        return txs.outputs
    flat = txs.select("id", "tx_pos", "tx_id", "block_time",
                      F.explode("tx_out_list").alias("o"))
    return flat.select("id", "tx_pos", "tx_id", F.col("o.vout").alias("vout"),
                       F.col("o.value").alias("value"), F.col("o.address").alias("address"),
                       "block_time")


def inputs(txs: DataFrame | Ledger) -> DataFrame:
    """One row per tx_in_list entry with its list position ``vin``."""
    if isinstance(txs, Ledger):
        return txs.inputs
    flat = txs.select("id", "tx_pos", "tx_id", "block_time", F.posexplode("tx_in_list").alias("vin", "i"))
    return flat.select("id", "tx_pos", "tx_id", F.col("vin").cast("int").alias("vin"),
                       F.col("i.previous_tx_hash").alias("previous_tx_hash"),
                       F.col("i.output_tx_id").alias("output_tx_id"),
                       F.col("i.sequence_no").alias("sequence_no"),
                       F.col("i.address").alias("address"), "block_time")


def tx_out_detail(txs: DataFrame) -> DataFrame:
    """Flat output rows with deterministic id ``tx_id:vout`` (replays collapse onto it)."""
    return outputs(txs).select(
        F.col("id").alias("height"), F.concat_ws(":", "tx_id", F.col("vout").cast("string")).alias("id"),
        "tx_id", "vout", F.col("value").alias("amount"), F.col("address").alias("receiver"),
        F.col("block_time").alias("when"))


def embedded_data(distinct_txs: DataFrame) -> DataFrame:
    """What people wrote into the chain: the data of every ``OP_RETURN`` output, as bytes and, where it is text, as text.

    ``distinct_txs`` needs script text. ``data`` joins all pushes of a script;
    ``text`` is NULL if that is empty, not UTF-8, or holds control characters
    other than tabs and line ends.
    """
    outs = distinct_txs.select("tx_id", "block_time", F.explode("tx_out_list").alias("o")).where(
        F.col("o.script_pub_key").rlike(r"^\s*OP_RETURN(\s|$)"))
    pushed = F.regexp_extract_all(F.col("o.script_pub_key"), F.lit(r"\s0[xX]([0-9a-fA-F]*)"), 1)
    rows = outs.select("tx_id", F.col("o.vout").alias("vout"), "block_time", F.unhex(F.array_join(pushed, "")).alias("data"))
    text = F.try_validate_utf8(F.col("data").cast("string"))
    control = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]"
    return rows.withColumn("text", F.when((F.length("data") > 0) & ~text.rlike(control), text))


def output_ids(distinct_txs: DataFrame) -> DataFrame:
    """``(id, tx_id, vout)`` with ``id = tx_id:vout`` for every distinct output."""
    flat = distinct_txs.select("tx_id", F.explode("tx_out_list.vout").alias("vout"))
    return flat.select(F.concat_ws(":", "tx_id", F.col("vout").cast("string")).alias("id"),
                       "tx_id", "vout")


def wire_names(archive: DataFrame) -> DataFrame:
    """Per (document, tx position): the model-named fields renamed from wire names."""
    docs = valid_documents(archive)
    tx = docs.select("id", F.col("block.header").alias("h"), F.posexplode("tx").alias("tx_pos", "t"))
    return tx.select("id", F.col("tx_pos").cast("int").alias("tx_pos"),
                     F.col("t.tx_id").alias("tx_id"), F.col("t.version_no").alias("version_no"),
                     F.col("t.lock_time").alias("lock_time"),
                     F.col("h.prev_hash").alias("prev_hash"),
                     F.col("h.merkle_root").alias("merkle_root"))


def full_block_rows(archive: DataFrame) -> DataFrame:
    """Typed full-block rows with per-document counts, invalid documents excluded."""
    docs = valid_documents(archive)
    return docs.select(
        "id", "block_height", F.col("block.block_id").alias("block_id"),
        F.col("block.tx_number").alias("tx_number"), F.col("block.difficulty").alias("difficulty"),
        F.col("block.header").alias("header"), F.size("tx").cast("int").alias("tx_count"),
        F.aggregate("tx", F.lit(0).cast("bigint"),
                    lambda a, t: a + F.coalesce(F.size(t["tx_out_list"]), F.lit(0))).alias("n_out"),
        F.aggregate("tx", F.lit(0).cast("bigint"),
                    lambda a, t: a + F.coalesce(F.size(t["tx_in_list"]), F.lit(0))).alias("n_in"),
        F.aggregate("tx", F.lit(0).cast("bigint"), lambda a, t: a + F.coalesce(F.size(F.filter(
            t["tx_out_list"], lambda o: o["address"].isNull() | o["address"].isin("false", ""))),
            F.lit(0))).alias("null_out_addr"))


# Equivalent SQL (DuckDB, over a view ``block_archive``) for the flattening
# above: usable documents, their transactions with list position, the copy of
# each transaction from the highest archive id, and its outputs.
ARCHIVE_OUTPUTS_CTE = """
docs AS (
  SELECT id, block_json FROM block_archive
  WHERE json_valid(block_json)
    AND json_extract_string(block_json, '$.block.block_id') IS NOT NULL
    AND json_type(json_extract(block_json, '$.tx')) = 'ARRAY'
), txs AS (
  SELECT id, unnest(json_extract(block_json, '$.tx[*]')) AS t,
         generate_subscripts(json_extract(block_json, '$.tx[*]'), 1) - 1 AS tx_pos
  FROM docs
), dtx AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY json_extract_string(t, '$.hash')
                                 ORDER BY id DESC, tx_pos DESC) AS rn
    FROM txs) WHERE rn = 1
), all_outs AS (
  SELECT id, json_extract_string(t, '$.hash') AS tx_id,
         CAST(json_extract(t, '$.block_time') AS BIGINT) AS block_time,
         unnest(json_extract(t, '$.tx_out_list[*]')) AS o,
         generate_subscripts(json_extract(t, '$.tx_out_list[*]'), 1) - 1 AS vout
  FROM txs
), outs AS (
  SELECT json_extract_string(t, '$.hash') AS tx_id,
         CAST(json_extract(t, '$.block_time') AS BIGINT) AS block_time,
         unnest(json_extract(t, '$.tx_out_list[*]')) AS o,
         generate_subscripts(json_extract(t, '$.tx_out_list[*]'), 1) - 1 AS vout
  FROM dtx
), ins AS (
  SELECT json_extract_string(t, '$.hash') AS tx_id,
         unnest(json_extract(t, '$.tx_in_list[*]')) AS i,
         generate_subscripts(json_extract(t, '$.tx_in_list[*]'), 1) - 1 AS vin
  FROM dtx
)"""

TX_OUT_DETAIL_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + """
SELECT id AS height, tx_id || ':' || CAST(vout AS VARCHAR) AS id, tx_id, CAST(vout AS INT) AS vout,
       CAST(json_extract(o, '$.value') AS BIGINT) AS amount,
       NULLIF(NULLIF(json_extract_string(o, '$.address'), 'false'), '') AS receiver,
       block_time AS "when"
FROM all_outs"""

OUTPUT_IDS_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + """
SELECT tx_id || ':' || CAST(vout AS VARCHAR) AS id, tx_id, CAST(vout AS INT) AS vout FROM outs"""

WIRE_RENAME_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + """
SELECT t.id, CAST(t.tx_pos AS INT) AS tx_pos, json_extract_string(t.t, '$.hash') AS tx_id,
       CAST(json_extract(t.t, '$.version') AS INT) AS version_no,
       CAST(json_extract(t.t, '$.nLockTime') AS BIGINT) AS lock_time,
       json_extract_string(d.block_json, '$.block.header.prevHash') AS prev_hash,
       json_extract_string(d.block_json, '$.block.header.merkleRoot') AS merkle_root
FROM txs t JOIN docs d ON d.id = t.id"""

HEADER_STRUCT_SQL = """struct_pack(
         hash := json_extract_string(block_json, '$.block.header.hash'),
         version := CAST(json_extract(block_json, '$.block.header.version') AS INT),
         prev_hash := json_extract_string(block_json, '$.block.header.prevHash'),
         merkle_root := json_extract_string(block_json, '$.block.header.merkleRoot'),
         time := CAST(json_extract(block_json, '$.block.header.time') AS BIGINT),
         bits := CAST(json_extract(block_json, '$.block.header.bits') AS BIGINT),
         nonce := CAST(json_extract(block_json, '$.block.header.nonce') AS BIGINT))"""

PARSE_FULL_BLOCKS_SQL = "WITH " + ARCHIVE_OUTPUTS_CTE + """
, counts AS (
  SELECT id, sum(coalesce(json_array_length(json_extract(t, '$.tx_out_list')), 0)) AS n_out,
         sum(coalesce(json_array_length(json_extract(t, '$.tx_in_list')), 0)) AS n_in,
         sum(coalesce(len(list_filter(json_extract(t, '$.tx_out_list[*]'), lambda o:
             json_extract_string(o, '$.address') IS NULL
             OR json_extract_string(o, '$.address') IN ('false', ''))), 0)) AS null_out_addr
  FROM txs GROUP BY id)
SELECT d.id, coalesce(CAST(json_extract(block_json, '$.block.block_height') AS BIGINT), d.id) AS block_height,
       json_extract_string(block_json, '$.block.block_id') AS block_id,
       CAST(json_extract(block_json, '$.block.tx_number') AS INT) AS tx_number,
       CAST(json_extract(block_json, '$.block.difficulty') AS DOUBLE) AS difficulty,
       """ + HEADER_STRUCT_SQL + """ AS header,
       CAST(json_array_length(json_extract(block_json, '$.tx')) AS INT) AS tx_count,
       CAST(coalesce(c.n_out, 0) AS BIGINT) AS n_out, CAST(coalesce(c.n_in, 0) AS BIGINT) AS n_in,
       CAST(coalesce(c.null_out_addr, 0) AS BIGINT) AS null_out_addr
FROM docs d LEFT JOIN counts c ON c.id = d.id
WHERE json_extract_string(block_json, '$.block.header.hash') IS NOT NULL"""

ARCHIVE_SCAN_SQL = """
SELECT id, block_json,
       coalesce(json_valid(block_json)
                AND json_extract_string(block_json, '$.block.block_id') IS NOT NULL
                AND json_type(json_extract(block_json, '$.tx')) = 'ARRAY', false) AS valid
FROM block_archive"""

ARCHIVE_ID_SCAN_SQL = "SELECT id FROM block_archive"
