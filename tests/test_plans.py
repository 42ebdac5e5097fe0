"""Physical plans read only what a job needs and keep Python out of JVM-only jobs."""

import os

from blockframe.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_id_scan_reads_no_documents(spark, sf001):
    plan = _plan(jobs.archive_id_scan(spark, sf001))
    assert "ReadSchema: struct<id:bigint>" in plan


def test_height_range_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.raw_block_scan(spark, sf001, 10, 20))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(height,10)" in plan


def test_partition_range_read_pushes_position_filters(spark, sf001):
    plan = _plan(jobs.log_range_read(spark, sf001, "tx", 1, 5, 50))
    assert "PushedFilters: [IsNotNull(topic), IsNotNull(partition), IsNotNull(offset), EqualTo(topic,tx)" in plan


def test_archive_jobs_have_no_python_stage(spark, sf001):
    for job in (jobs.tx_out_detail, jobs.resolve_inputs, jobs.parse_full_blocks, jobs.archive_audit):
        plan = _plan(job(spark, sf001))
        assert "ArrowEvalPython" not in plan and "MapInArrow" not in plan, job.__name__


def test_test_data_dir_is_set():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_flat_outputs_never_parse_scripts(spark, sf001):
    for job in (jobs.tx_out_detail, jobs.top_receivers, jobs.resolve_inputs):
        plan = _plan(job(spark, sf001))
        assert "script_pub_key" not in plan and "script_sig" not in plan, job.__name__


def test_decoded_headers_and_audits_stay_narrow(spark, sf001):
    plan = _plan(jobs.block_summary(spark, sf001))
    assert plan.count("MapInArrow") == 1
    assert "ReadSchema: struct<id:bigint>" in _plan(jobs.archive_audit(spark, sf001))


def test_joins_on_stored_ledgers_shuffle_nothing(spark, sf001):
    from blockframe.operators import ledger
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        stored = jobs._ledger(spark, sf001)
        for job in (ledger.resolve_inputs, ledger.unspent_outputs):
            plan = _plan(job(stored))
            assert "SortMergeJoin" in plan and "Exchange" not in plan, job.__name__
    finally:
        spark.conf.set(key, before)


def test_archive_range_prunes_buckets(spark):
    from pyspark.sql import functions as F

    from blockframe.sinks import storage
    path = storage.run_folder(spark, "test-range") + "/archive"
    storage.archive_append(spark.range(0, 1000).select("id", F.lit("{}").alias("block_json")), path)
    df = storage.archive_read(spark, path, 250, 260)
    assert sorted(r.id for r in df.collect()) == list(range(250, 261))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(height_bucket" in plan and "(height_bucket#" in plan


def test_documents_and_messages_are_parsed_once(spark, sf001):
    for job in (jobs.tx_out_detail, jobs.top_receivers, jobs.daily_chain_activity, jobs.parse_messages):
        plan = _plan(job(spark, sf001))
        assert plan.count("from_json(") <= 2, job.__name__
        assert "Filter" not in plan.split("from_json(")[0].splitlines()[-1], job.__name__
