"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding ``raw_blocks``,
``block_archive``, ``message_log``, ``saved_offsets`` and ``ingest_log``
(``<name>.parquet``) and returns a DataFrame. Jobs that write tables write
them into a fresh folder under the session's ``spark.checkpoint.dir`` and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.operators import archive as A
from blockframe.operators import audit, blocks, decode, flows, fullblock, graph, integrity, ledger, messages, rank
from blockframe.plans import analysis, importer, log_import
from blockframe.sinks import storage
from blockframe.sources import archive as archive_src
from blockframe.sources import log as log_src
from blockframe.sources import raw as raw_src
from blockframe.session import bound_arrow_batches, ship_package
from blockframe.sources.tables import read_table


def _raw(spark, folder):
    ship_package(spark)
    return read_table(spark, folder, "raw_blocks")


def _archive(spark, folder):
    ship_package(spark)
    return read_table(spark, folder, "block_archive")


def _log(spark, folder):
    ship_package(spark)
    return read_table(spark, folder, "message_log")


def _saved(spark, folder):
    return read_table(spark, folder, "saved_offsets")


def _decoded(spark, folder):
    return decode.decoded_distinct_blocks(_raw(spark, folder))


def _counted(spark, folder):
    """Decodable blocks with their number of transactions only."""
    return decode.decoded_distinct_blocks(_raw(spark, folder), counts_only=True)


def _distinct_txs(spark, folder):
    return A.distinct_transactions(A.transactions(_archive(spark, folder)))


def _ledger(spark, folder):
    """Inputs and outputs of all transactions in a new bucketed table, for jobs that join them."""
    location = storage.run_folder(spark, "ledger")
    return ledger.store_ledger(_distinct_txs(spark, folder), "ledger_" + location.rsplit("-", 1)[-1], location)


# ---------------------------------------------------------------- scans
def raw_block_scan(spark: SparkSession, folder: str, lo: int | None = None,
                   hi: int | None = None) -> DataFrame:
    return raw_src.raw_block_scan(_raw(spark, folder), lo, hi)


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    return archive_src.archive_scan(_archive(spark, folder))


def archive_id_scan(spark: SparkSession, folder: str) -> DataFrame:
    return archive_src.archive_id_scan(_archive(spark, folder))


def log_range_read(spark: SparkSession, folder: str, topic: str = "tx", partition: int = 0,
                   start: int | None = None, until: int | None = None) -> DataFrame:
    return log_src.log_range_read(_log(spark, folder), topic, partition, start, until)


def offsets_lookup(spark: SparkSession, folder: str, topic: str = "tx") -> DataFrame:
    return log_src.offsets_lookup(_saved(spark, folder), topic)


def first_rows(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    return audit.first_rows(_archive(spark, folder), n)


def keyset_page(spark: SparkSession, folder: str, cursor: int = -1, size: int = 1024) -> DataFrame:
    return audit.keyset_page(_archive(spark, folder).select("id"), cursor, size)


# ---------------------------------------------------------------- raw blocks
def block_headers(spark: SparkSession, folder: str) -> DataFrame:
    return decode.block_headers(_raw(spark, folder))


def block_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    return decode.block_difficulty(_raw(spark, folder))


def decode_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``FullBlock`` rows (block summary and nested transactions) of every decodable block."""
    return fullblock.full_blocks(_decoded(spark, folder))


def block_summary(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.block_summary(_counted(spark, folder))


def block_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.block_transactions(_decoded(spark, folder))


def tx_outputs(spark: SparkSession, folder: str, network: str = "mainnet") -> DataFrame:
    return blocks.tx_outputs(_decoded(spark, folder), network)


def tx_inputs(spark: SparkSession, folder: str, network: str = "mainnet") -> DataFrame:
    return blocks.tx_inputs(_decoded(spark, folder), network)


def script_text(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.script_texts(_decoded(spark, folder))


def output_addresses(spark: SparkSession, folder: str, network: str = "mainnet") -> DataFrame:
    return blocks.output_addresses(_decoded(spark, folder), network)


def input_addresses(spark: SparkSession, folder: str, network: str = "mainnet") -> DataFrame:
    return blocks.input_addresses(_decoded(spark, folder), network)


def block_rewards(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.block_rewards(_decoded(spark, folder))


def ingest_totals(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.ingest_totals(decode.decode_blocks(decode.distinct_raw_rows(_raw(spark, folder)), counts_only=True))


def blocks_to_json(spark: SparkSession, folder: str) -> DataFrame:
    chosen = fullblock.one_block_per_height(_decoded(spark, folder))
    return fullblock.blocks_to_json(fullblock.full_blocks(chosen))


def main_chain(spark: SparkSession, folder: str) -> DataFrame:
    heads = _counted(spark, folder).select("block_id", "height",
                                           F.col("header.prev_hash").alias("prev_hash"))
    return graph.main_chain(heads)


def archive_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    docs = A.valid_documents(_archive(spark, folder))
    return analysis.archive_conflicts(docs, _decoded(spark, folder))


# ---------------------------------------------------------------- archive documents
def parse_full_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of usable documents; the rejects with reasons go to a table."""
    arc = _archive(spark, folder)
    rejects = A.rejected_documents(arc)
    rejects.write.mode("overwrite").parquet(storage.run_folder(spark, "rejected-documents"))
    rows = A.full_block_rows(arc)
    return rows.where(F.col("header.hash").isNotNull())


def tx_out_detail(spark: SparkSession, folder: str) -> DataFrame:
    return A.tx_out_detail(A.transactions(_archive(spark, folder)))


def output_ids(spark: SparkSession, folder: str) -> DataFrame:
    return A.output_ids(_distinct_txs(spark, folder))


def wire_rename(spark: SparkSession, folder: str) -> DataFrame:
    return A.wire_names(_archive(spark, folder))


def prettify_json(spark: SparkSession, folder: str) -> DataFrame:
    from blockframe.functions.wire import prettify
    bound_arrow_batches(spark)
    return _archive(spark, folder).select("id", prettify(F.col("block_json")).alias("pretty"))


def top_receivers(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.top_receivers(A.transactions(_archive(spark, folder), unnamed_blocks=True))


def daily_chain_activity(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.daily_chain_activity(A.valid_documents(_archive(spark, folder)))


def approx_distinct_receivers(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_distinct_receivers(A.transactions(_archive(spark, folder)))


def resolve_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.resolve_inputs(_ledger(spark, folder))


def transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Fills the transfers table in a run folder and returns it."""
    path = storage.run_folder(spark, "transfers")
    ledger.transfers(_ledger(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def unspent_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.unspent_outputs(_ledger(spark, folder))


def address_balances(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.address_balances(_ledger(spark, folder))


def address_received_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.address_received_totals(_distinct_txs(spark, folder))


def tx_fees(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.tx_fees(_ledger(spark, folder))


def address_clusters(spark: SparkSession, folder: str) -> DataFrame:
    ins = A.inputs(_distinct_txs(spark, folder)).select("tx_id", "address")
    return graph.address_clusters(ins)


def fee_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return flows.fee_rate_by_day(_ledger(spark, folder))


def address_retention(spark: SparkSession, folder: str) -> DataFrame:
    return flows.address_retention(_distinct_txs(spark, folder))


def embedded_data(spark: SparkSession, folder: str) -> DataFrame:
    return A.embedded_data(A.distinct_transactions(A.transactions(_archive(spark, folder), scripts=True)))


def coin_days_destroyed(spark: SparkSession, folder: str) -> DataFrame:
    return flows.coin_days_destroyed(_ledger(spark, folder))


def chain_balance_history(spark: SparkSession, folder: str) -> DataFrame:
    return flows.balance_history(_ledger(spark, folder))


def entity_payments(spark: SparkSession, folder: str) -> DataFrame:
    return flows.entity_payments(_ledger(spark, folder))


def address_rank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    return rank.address_rank(_distinct_txs(spark, folder), damping)


def trace_coins(spark: SparkSession, folder: str, address: str | None = None) -> DataFrame:
    return flows.trace_coins(_ledger(spark, folder), address)


# ---------------------------------------------------------------- archive audit
def archive_stats(spark: SparkSession, folder: str) -> DataFrame:
    return audit.archive_stats(_archive(spark, folder).select("id"))


def missing_heights(spark: SparkSession, folder: str, tip: int | None = None) -> DataFrame:
    return audit.missing_heights(spark, _archive(spark, folder).select("id"), tip)


def archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.archive_audit(_archive(spark, folder).select("id"))


def archive_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived block checked against its own hashes."""
    return integrity.archive_integrity(_archive(spark, folder))


def ingest_rate(spark: SparkSession, folder: str) -> DataFrame:
    return audit.ingest_rate(read_table(spark, folder, "ingest_log"))


# ---------------------------------------------------------------- messages
def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Current-dialect records; bad records are diverted to a quarantine table."""
    log = _log(spark, folder)
    messages.quarantine(log).write.parquet(storage.run_folder(spark, "quarantine"))
    return messages.parse_messages(log)


def parse_legacy_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.parse_legacy_messages(_log(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    path = storage.run_folder(spark, "quarantine")
    messages.quarantine(_log(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.replayed_messages(_log(spark, folder))


def log_partition_lag(spark: SparkSession, folder: str) -> DataFrame:
    return messages.log_partition_lag(_log(spark, folder), _saved(spark, folder))


def approx_top_receivers(spark: SparkSession, folder: str) -> DataFrame:
    return messages.heavy_receivers(_log(spark, folder))


# ---------------------------------------------------------------- imports and upserts
def chain_import(spark: SparkSession, folder: str, stop: int | None = None, root: str | None = None) -> DataFrame:
    """Import the heights the archive lacks; returns what was stored.

    New documents, rejects and the write log go below ``root``, a new folder by
    default. Given the same ``root`` again, the job resumes from what it holds.
    """
    base = _archive(spark, folder)
    root = root or storage.run_folder(spark, "chain-import")
    arc = f"{root}/archive"
    out = importer.import_blocks(spark, _raw(spark, folder), importer.stored_ids(spark, base, arc),
                                 arc, stop, rejects_path=f"{root}/rejects", log_path=f"{root}/ingest_log")
    return out


def archive_from_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild the blocks the archive lacks from topic messages, into an archive folder below ``root``.

    ``root`` is a new folder by default. Given the same one again, the job resumes from what it holds.
    """
    root = root or storage.run_folder(spark, "archive-from-log")
    ids = importer.stored_ids(spark, _archive(spark, folder), f"{root}/archive")
    return log_import.archive_from_log(spark, _log(spark, folder), ids, f"{root}/archive", f"{root}/problems")


def incremental_backfill(spark: SparkSession, folder: str, stop: int | None = None,
                         root: str | None = None) -> DataFrame:
    """Backfill up to ``stop`` (default: the highest raw height)."""
    raw = _raw(spark, folder)
    if stop is None:
        stop = raw.agg(F.max("height")).first()[0]
    return chain_import(spark, folder, stop, root).select("height", "block_id", "tx_number")


def tx_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Writes archived transactions into the keyed tx table as one batch and reads it back.

    A later archive id (then a later list position) wins; writing the same
    batch label again replaces the batch, so a rerun changes nothing.
    """
    path = storage.run_folder(spark, "tx")
    txs = A.transactions(_archive(spark, folder))
    rows = txs.select("tx_id", "block_id", "block_time", "version_no", "lock_time",
                      F.size("tx_in_list").cast("int").alias("n_in"),
                      F.size("tx_out_list").cast("int").alias("n_out"), "id", "tx_pos")
    storage.write_batch(rows, path, storage.batch_label(0, 0),
                        F.struct(F.col("id"), F.col("tx_pos")), drop=("id", "tx_pos"))
    return storage.read_latest(spark, path, ["tx_id"], ["tx_id", "block_id", "block_time",
                                                        "version_no", "lock_time", "n_in", "n_out"], empty=rows.schema)


def block_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Writes each valid document's block summary into the keyed block table and reads it back."""
    path = storage.run_folder(spark, "block")
    docs = A.valid_documents(_archive(spark, folder))
    rows = docs.select(F.col("block.block_id").alias("block_id"), "block_height",
                       F.col("block.tx_number").alias("tx_number"),
                       F.col("block.difficulty").alias("difficulty"),
                       F.col("block.header").alias("header"), "id")
    storage.write_batch(rows, path, storage.batch_label(0, 0), F.col("id"), drop=("id",))
    return storage.read_latest(spark, path, ["block_id"],
                               ["block_id", "block_height", "tx_number", "difficulty", "header"], empty=rows.schema)


def tx_out_detail_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the flat output rows twice, as a replay would, and reads the table back.

    Ids are ``tx_id:vout``, so the replayed batch collapses onto the first.
    """
    path = storage.run_folder(spark, "tx_out_detail")
    detail = A.tx_out_detail(A.transactions(_archive(spark, folder)))
    rows = detail.select("id", "tx_id", "amount", "receiver", "when", "height")
    for batch in range(2):
        storage.write_batch(rows, path, storage.batch_label(0, batch), F.col("height"),
                            drop=("height",))
    return storage.read_latest(spark, path, ["id"], ["id", "tx_id", "amount", "receiver", "when"], empty=rows.schema)


# ---------------------------------------------------------------- exports, messages, catalog
def json_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export usable documents as text (twice, to show it replaces) and read the files back."""
    from blockframe.sinks.files import json_file_export as export
    root = storage.run_folder(spark, "json-export")
    arc = _archive(spark, folder)
    for _ in range(2):
        rejected = export(arc, f"{root}/files")
    rejected.write.mode("overwrite").parquet(f"{root}/not_exported")
    lines = archive_src.json_file_scan(spark, f"{root}/files")
    parsed = lines.select("height", "block_id",
                          F.from_json("line", "tx array<string>").alias("d"))
    return parsed.select(F.col("height").alias("id"), "block_id",
                         F.size("d.tx").cast("int").alias("tx_count"))


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish archive documents to a new file log and return the messages appended."""
    from blockframe.sinks.files import append_to_file_log, topic_messages as build
    log_path = f"{storage.run_folder(spark, 'topic-messages')}/log"
    out = append_to_file_log(build(_archive(spark, folder)), log_path, {"tx": 6, "block": 2})
    return out.select("topic", F.col("key").cast("string").alias("msg_key"), "position", "height",
                      F.col("value").cast("string").alias("value"))


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the chain namespace under a run folder, load the archive and saved offsets into it.

    Running the creation twice changes nothing: tables are created only if
    absent, and only absent offsets and heights are added. Returns each
    table's row count.
    """
    from blockframe.sinks.catalog import create_tables as create
    from blockframe.sinks.catalog import load_archive
    location = storage.run_folder(spark, "namespace")
    namespace = "chain_" + location.rsplit("-", 1)[-1]
    for _ in range(2):
        tables = create(spark, namespace, location, offsets=_saved(spark, folder)).collect()
        load_archive(spark, namespace, _archive(spark, folder))
    counts = [spark.table(f"`{namespace}`.`{t.tableName}`").agg(
        F.lit(t.tableName).alias("table_name"), F.count("*").alias("row_count")) for t in tables]
    union = counts[0]
    for df in counts[1:]:
        union = union.unionByName(df)
    return union


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register block, tx, tx_out_detail (archive) and decoded views; count rows with SQL."""
    from blockframe.sinks.catalog import register_views
    arc = _archive(spark, folder)
    txs = A.transactions(arc)
    docs = A.valid_documents(arc)
    views = register_views(spark, {
        "archive_block": docs.select("id", "block_height", "block.*"),
        "archive_tx": A.distinct_transactions(txs),
        "archive_tx_out_detail": A.tx_out_detail(txs),
        "decoded_block": blocks.block_summary(_counted(spark, folder)),
        "message_record": messages.parse_messages(_log(spark, folder)),
    })
    union = " UNION ALL ".join(f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}"
                               for v in views)
    return spark.sql(union)


# Equivalent SQL (DuckDB, over a view ``block_archive``) for the upsert jobs:
# the tables they leave behind.
TX_UPSERT_SQL = "WITH " + A.ARCHIVE_OUTPUTS_CTE + """
SELECT json_extract_string(t, '$.hash') AS tx_id, json_extract_string(t, '$.block_id') AS block_id,
       CAST(json_extract(t, '$.block_time') AS BIGINT) AS block_time,
       CAST(json_extract(t, '$.version') AS INT) AS version_no,
       CAST(json_extract(t, '$.nLockTime') AS BIGINT) AS lock_time,
       CAST(coalesce(json_array_length(json_extract(t, '$.tx_in_list')), 0) AS INT) AS n_in,
       CAST(coalesce(json_array_length(json_extract(t, '$.tx_out_list')), 0) AS INT) AS n_out
FROM dtx"""

BLOCK_UPSERT_SQL = "WITH " + A.ARCHIVE_OUTPUTS_CTE + """
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY json_extract_string(block_json, '$.block.block_id')
                                 ORDER BY id DESC) AS rn FROM docs) WHERE rn = 1)
SELECT json_extract_string(block_json, '$.block.block_id') AS block_id,
       coalesce(CAST(json_extract(block_json, '$.block.block_height') AS BIGINT), id) AS block_height,
       CAST(json_extract(block_json, '$.block.tx_number') AS INT) AS tx_number,
       CAST(json_extract(block_json, '$.block.difficulty') AS DOUBLE) AS difficulty,
       """ + A.HEADER_STRUCT_SQL + """ AS header
FROM latest"""

TX_OUT_DETAIL_UPSERT_SQL = "WITH " + A.ARCHIVE_OUTPUTS_CTE + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tx_id, vout ORDER BY id DESC) AS rn FROM all_outs)
SELECT tx_id || ':' || CAST(vout AS VARCHAR) AS id, tx_id,
       CAST(json_extract(o, '$.value') AS BIGINT) AS amount,
       NULLIF(NULLIF(json_extract_string(o, '$.address'), 'false'), '') AS receiver,
       block_time AS "when"
FROM ranked WHERE rn = 1"""

JSON_FILE_EXPORT_SQL = "WITH " + A.ARCHIVE_OUTPUTS_CTE + """
SELECT coalesce(CAST(json_extract(block_json, '$.block.block_height') AS BIGINT), id) AS id,
       json_extract_string(block_json, '$.block.block_id') AS block_id,
       CAST(json_array_length(json_extract(block_json, '$.tx')) AS INT) AS tx_count
FROM docs WHERE strpos(block_json, chr(10)) = 0 AND strpos(block_json, chr(13)) = 0"""

RAW_BLOCK_SCAN_SQL = "SELECT height, raw, CAST(octet_length(raw) AS INT) AS size FROM raw_blocks"
