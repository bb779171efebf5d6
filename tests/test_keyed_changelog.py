"""The table that a stream's changelog maintains, folded now and then."""

from quiver.streaming.changelog import KeyedChangelog


def test_folded_log_equals_the_last_record_per_key(spark, tmp_path):
    log, want = KeyedChangelog(f"{tmp_path}/counts", ["k"], fold_every=3), {}
    for batch_id in range(8):
        rows = [(k, batch_id * 10 + i) for i, k in enumerate([batch_id % 4, None, 9])]
        if batch_id == 5:
            rows = []
        batch = spark.createDataFrame(rows, "k long, n long")
        log.write_batch(batch, batch_id)
        if batch_id in (3, 7):                      # replayed after a failure
            log.write_batch(batch, batch_id)
        want.update(rows)
        assert {r.k: r.n for r in log.latest(spark).collect()} == want
    assert log.folded(spark) == 5
    # Only the last state and the two batches after it are read.
    read = log.latest(spark)._jdf.queryExecution().executedPlan().toString()
    assert "_batch#" in read and "> 5" in read


def test_unfinished_state_is_not_read(spark, tmp_path):
    log = KeyedChangelog(f"{tmp_path}/counts", ["k"], fold_every=2)
    log.write_batch(spark.createDataFrame([(1, 1)], "k long, n long"), 0)
    (tmp_path / "counts-state" / "_batch=0").mkdir(parents=True)
    assert log.folded(spark) is None
    assert [tuple(r) for r in log.latest(spark).collect()] == [(1, 1)]


def test_small_files_share_a_batch(spark, tmp_path):
    from quiver.streaming.jobs import category_stats
    rows = spark.range(60).selectExpr("CAST(id % 3 AS string) AS category", "CAST(id AS double) AS score", "id AS timestamp")
    rows.repartition(12).write.parquet(f"{tmp_path}/land")
    log = category_stats(spark, f"{tmp_path}/land", f"{tmp_path}/out", f"{tmp_path}/ckpt", rows.schema)
    assert sorted((r.category, r["count"]) for r in log.latest(spark).collect()) == [("0", 20), ("1", 20), ("2", 20)]
    assert len(list((tmp_path / "out").glob("_batch=*"))) == 1
