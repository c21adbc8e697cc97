import os

import pytest
from pyspark.sql import functions as F

from compare import tables_dir
from reviewlens.operators.stats import reviews_per_key
from reviewlens.operators.tags import tag_occurrences, tag_owner_counts
from reviewlens.sources.tables import load_table
from reviewlens.streaming import counting
from reviewlens.streaming.review_counts import parquet_stream, update_review_counts
from reviewlens.streaming.tag_counts import update_tag_counts


def _as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate batches of files (a stream's arrivals)."""
    bucketed = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for b in range(parts):
        path = os.path.join(folder, f"batch={b}")
        bucketed.where(F.col("_b") == b).drop("_b").write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, watched):
    """Move the next batch's files into the watched folder."""
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), os.path.join(watched, name))


def test_review_counts_resume_after_a_stop(spark, tmp_path):
    reviews = load_table(spark, tables_dir("odd"), "reviews")
    staged = _split_into_files(reviews, str(tmp_path / "staged"), 3)
    watched = str(tmp_path / "incoming")
    os.makedirs(watched)
    out = str(tmp_path / "out")
    _feed(staged[:1], watched)
    first = update_review_counts(spark, watched, out, max_files_per_trigger=1)
    assert first.count() > 0
    _feed(staged[1:], watched)
    update_review_counts(spark, watched, out, max_files_per_trigger=1)
    final = update_review_counts(spark, watched, out)
    want = reviews_per_key(reviews, "product_id")
    assert _as_set(final, ["product_id", "n_reviews"]) == _as_set(want, ["product_id", "n_reviews"])


def test_tag_counts_resume_after_a_stop(spark, tmp_path):
    lines = load_table(spark, tables_dir("odd"), "photo_lines")
    staged = _split_into_files(lines, str(tmp_path / "staged"), 2)
    watched = str(tmp_path / "incoming")
    os.makedirs(watched)
    out = str(tmp_path / "out")
    _feed(staged[:1], watched)
    update_tag_counts(spark, watched, out)
    _feed(staged[1:], watched)
    final = update_tag_counts(spark, watched, out)
    want = tag_owner_counts(tag_occurrences(lines))
    assert _as_set(final, ["tag", "owner", "n"]) == _as_set(want, ["tag", "owner", "n"])


def test_snapshots_bound_what_readers_open(spark, tmp_path, monkeypatch):
    incoming, table = str(tmp_path / "incoming"), str(tmp_path / "table")

    def deliver(key, batches):
        for i in range(batches):
            spark.createDataFrame([(key,), (f"{key}{i}",)], "k string").coalesce(1).write.mode("append").parquet(incoming)

    def run():
        counting.run_counts(parquet_stream(spark, incoming, 1), ["k"], "n", table, str(tmp_path / "checkpoint"),
                            snapshot_batches=3)

    def current():
        return {r.k: r.n for r in counting.current_counts(spark, table, ["k"], "n").collect()}

    deliver("a", 8)
    run()
    want = {"a": 8} | {f"a{i}": 1 for i in range(8)}
    assert current() == want
    epochs = spark.read.parquet(f"{table}/since={counting.latest_snapshot(spark, table)}").select("epoch").distinct()
    assert epochs.count() <= 4

    # A stop after the snapshot's files are written, but before it is listed.
    deliver("b", 4)
    write = counting.take_snapshot

    def stopped(spark, path, epoch, keys, count_col):
        partial = counting.current_counts(spark, path, keys, count_col).limit(1)
        partial.write.parquet(f"{path}/since={epoch}/epoch={epoch - 1}/attempt={counting._attempt_id()}")
        raise RuntimeError("stopped")

    monkeypatch.setattr(counting, "take_snapshot", stopped)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.setattr(counting, "take_snapshot", write)
    assert current().items() >= want.items()
    run()
    assert current() == want | {"b": 4} | {f"b{i}": 1 for i in range(4)}


def test_a_replayed_batch_counts_once_beside_a_snapshot(spark, tmp_path):
    table = str(tmp_path / "table")
    batches = [spark.createDataFrame([(k,) for k in keys], "k string") for keys in ("aab", "b", "ac", "c")]
    write = counting._writer(spark, table, ["k"], "n", 2)
    for epoch, batch in enumerate(batches[:3]):
        write(batch, epoch)
    write = counting._writer(spark, table, ["k"], "n", 2)
    write(batches[2], 2)
    write(batches[3], 3)
    assert {r.k: r.n for r in counting.current_counts(spark, table, ["k"], "n").collect()} == {"a": 3, "b": 2, "c": 2}


def test_large_batches_are_not_shuffled_by_epoch(spark, tmp_path):
    table = str(tmp_path / "table")
    counting._writer(spark, table, ["k"], "n", 2)(spark.createDataFrame([("a",)], "k string"), 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        plan = counting.current_counts(spark, table, ["k"], "n")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan


def test_no_counts_are_held_between_batches(spark, tmp_path):
    source = str(tmp_path / "incoming")
    spark.range(100).selectExpr("cast(id as string) as k").write.parquet(source)
    query = counting.run_counts(parquet_stream(spark, source), ["k"], "n", str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert query.lastProgress["stateOperators"] == []
    assert counting.current_counts(spark, str(tmp_path / "table"), ["k"], "n").count() == 100
