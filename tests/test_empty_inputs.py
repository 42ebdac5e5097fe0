"""Every operator accepts empty inputs and returns an empty (or all-zero) result."""

from blockframe import schemas as S
from blockframe.operators import archive as A
from blockframe.operators import audit, blocks, decode, fullblock, graph, ledger, messages
from blockframe.plans import analysis


def test_empty_archive(spark):
    arc = spark.createDataFrame([], S.ARCHIVE)
    txs = A.transactions(arc)
    dtx = A.distinct_transactions(txs)
    for df in (A.tx_out_detail(txs), A.full_block_rows(arc), A.wire_names(arc), A.output_ids(dtx),
               ledger.resolve_inputs(dtx), ledger.transfers(dtx), ledger.unspent_outputs(dtx),
               ledger.address_balances(dtx), ledger.tx_fees(dtx), analysis.top_receivers(txs),
               analysis.daily_chain_activity(A.valid_documents(arc)),
               graph.address_clusters(A.inputs(dtx).select("tx_id", "address")),
               audit.archive_audit(arc.select("id")), audit.keyset_page(arc.select("id"))):
        assert df.count() == 0
    assert tuple(audit.archive_stats(arc.select("id")).first()) == (0, -1, 0)


def test_empty_raw_blocks(spark):
    raw = spark.createDataFrame([], S.RAW_BLOCKS)
    decoded = decode.decoded_distinct_blocks(raw)
    for df in (decode.block_headers(raw), blocks.block_summary(decoded), blocks.tx_outputs(decoded),
               blocks.tx_inputs(decoded), blocks.block_rewards(decoded),
               fullblock.blocks_to_json(fullblock.full_blocks(fullblock.one_block_per_height(decoded))),
               graph.main_chain(decoded.select("block_id", "height", "header.prev_hash"))):
        assert df.count() == 0
    assert tuple(blocks.ingest_totals(decode.decode_blocks(raw)).first()) == (0, 0, 0)


def test_empty_log(spark):
    log = spark.createDataFrame([], S.MESSAGE_LOG)
    saved = spark.createDataFrame([], S.OFFSETS)
    for df in (messages.parse_messages(log), messages.parse_legacy_messages(log), messages.quarantine(log),
               messages.replayed_messages(log), messages.log_partition_lag(log, saved),
               messages.heavy_receivers(log)):
        assert df.count() == 0
    assert audit.ingest_rate(spark.createDataFrame([], S.INGEST_LOG)).count() == 0
