"""Each query with equivalent SQL returns the same rows as DuckDB over the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from blockframe.operators import archive, audit, decode, flows, ledger, messages
from blockframe.plans import analysis, jobs
from blockframe.sources import log

CASES = {
    "top_receivers": (jobs.top_receivers, analysis.TOP_RECEIVERS_SQL),
    "tx_out_detail": (jobs.tx_out_detail, archive.TX_OUT_DETAIL_SQL),
    "daily_chain_activity": (jobs.daily_chain_activity, analysis.DAILY_CHAIN_ACTIVITY_SQL),
    "address_received_totals": (jobs.address_received_totals, ledger.ADDRESS_RECEIVED_TOTALS_SQL),
    "unspent_outputs": (jobs.unspent_outputs, ledger.UNSPENT_OUTPUTS_SQL),
    "resolve_inputs": (jobs.resolve_inputs, ledger.RESOLVE_INPUTS_SQL),
    "archive_stats": (jobs.archive_stats, audit.ARCHIVE_STATS_SQL),
    "missing_heights": (jobs.missing_heights, audit.MISSING_HEIGHTS_SQL),
    "archive_audit": (jobs.archive_audit, audit.ARCHIVE_AUDIT_SQL),
    "ingest_rate": (jobs.ingest_rate, audit.INGEST_RATE_SQL),
    "keyset_page": (jobs.keyset_page, audit.KEYSET_PAGE_SQL),
    "first_rows": (jobs.first_rows, audit.FIRST_ROWS_SQL),
    "offsets_lookup": (jobs.offsets_lookup, log.OFFSETS_LOOKUP_SQL),
    "log_partition_lag": (jobs.log_partition_lag, messages.LOG_PARTITION_LAG_SQL),
    "parse_messages": (jobs.parse_messages, messages.PARSE_MESSAGES_SQL),
    "parse_legacy_messages": (jobs.parse_legacy_messages, messages.PARSE_LEGACY_MESSAGES_SQL),
    "quarantine_bad_messages": (jobs.quarantine_bad_messages, messages.QUARANTINE_BAD_MESSAGES_SQL),
    "replayed_messages": (jobs.replayed_messages, messages.REPLAYED_MESSAGES_SQL),
    "approx_top_receivers": (jobs.approx_top_receivers, messages.APPROX_TOP_RECEIVERS_SQL),
    "tx_fees": (jobs.tx_fees, ledger.TX_FEES_SQL),
    "address_balances": (jobs.address_balances, ledger.ADDRESS_BALANCES_SQL),
    "fee_rate_by_day": (jobs.fee_rate_by_day, flows.FEE_RATE_BY_DAY_SQL),
    "address_retention": (jobs.address_retention, flows.ADDRESS_RETENTION_SQL),
    "coin_days_destroyed": (jobs.coin_days_destroyed, flows.COIN_DAYS_DESTROYED_SQL),
    "chain_balance_history": (jobs.chain_balance_history, flows.BALANCE_HISTORY_SQL),
    "transfers": (jobs.transfers, ledger.TRANSFERS_SQL),
    "output_ids": (jobs.output_ids, archive.OUTPUT_IDS_SQL),
    "wire_rename": (jobs.wire_rename, archive.WIRE_RENAME_SQL),
    "parse_full_blocks": (jobs.parse_full_blocks, archive.PARSE_FULL_BLOCKS_SQL),
    "archive_scan": (jobs.archive_scan, archive.ARCHIVE_SCAN_SQL),
    "archive_id_scan": (jobs.archive_id_scan, archive.ARCHIVE_ID_SCAN_SQL),
    "tx_upsert": (jobs.tx_upsert, jobs.TX_UPSERT_SQL),
    "block_upsert": (jobs.block_upsert, jobs.BLOCK_UPSERT_SQL),
    "tx_out_detail_upsert": (jobs.tx_out_detail_upsert, jobs.TX_OUT_DETAIL_UPSERT_SQL),
    "json_file_export": (jobs.json_file_export, jobs.JSON_FILE_EXPORT_SQL),
    "raw_block_scan": (jobs.raw_block_scan, jobs.RAW_BLOCK_SCAN_SQL),
    "block_headers": (jobs.block_headers, decode.BLOCK_HEADERS_SQL),
    "block_difficulty": (jobs.block_difficulty, decode.BLOCK_DIFFICULTY_SQL),
}
TABLES = ["raw_blocks", "block_archive", "message_log", "saved_offsets", "ingest_log"]


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return float(f"{v:.12g}") if not math.isnan(v) else "nan"
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, data_dir, sf, name):
    folder = os.path.join(data_dir, sf)
    fn, sql = CASES[name]
    got = _rows(fn(spark, folder).collect())
    want = _rows(duck(folder, sql))
    assert got == want
