"""Stream jobs give the batch result, exactly once, across restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from stargaze import streaming
from stargaze.operators import calendar, cleaning
from stargaze.sources.landing import validate_lines


def _drops(df, col):
    files = sorted(r[0] for r in df.select(col).distinct().collect())
    half = max(1, len(files) // 2)
    return [df.where(F.col(col).isin(files[:half])), df.where(F.col(col).isin(files[half:]))]


def _run_each(drops, landing_dir, start):
    for drop in drops:
        drop.write.mode("append").parquet(landing_dir)
        q = start()
        q.awaitTermination()
        assert q.exception() is None
    # A restart with nothing new must not add anything.
    q = start()
    q.awaitTermination()


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_clean_stream_equals_batch_cleaning(spark, small_dir):
    reviews = spark.read.parquet(f"{small_dir}/product_reviews.parquet")
    root = tempfile.mkdtemp(prefix="stream-clean-")
    out, ckpt, land = f"{root}/out", f"{root}/ckpt", f"{root}/landing"
    _run_each(
        _drops(reviews, "source_file"),
        land,
        lambda: streaming.start_clean_stream(streaming.landing_stream(spark, land, reviews.schema), out, ckpt),
    )
    got = spark.read.parquet(out)
    want = cleaning.clean_reviews(reviews)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_yearly_stream_equals_batch_counts(spark, small_dir):
    reviews = spark.read.parquet(f"{small_dir}/product_reviews.parquet")
    root = tempfile.mkdtemp(prefix="stream-yearly-")
    out, ckpt, land = f"{root}/out", f"{root}/ckpt", f"{root}/landing"
    _run_each(
        _drops(reviews, "source_file"),
        land,
        lambda: streaming.start_yearly_counts_stream(streaming.landing_stream(spark, land, reviews.schema), out, ckpt),
    )
    assert _rows(streaming.yearly_counts_snapshot(spark, out)) == _rows(calendar.yearly_counts(reviews))


def test_quarantine_stream_routes_every_line_once(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/landing_lines.parquet")
    root = tempfile.mkdtemp(prefix="stream-lines-")
    out, ckpt, land = f"{root}/out", f"{root}/ckpt", f"{root}/landing"
    _run_each(
        _drops(lines, "file_name"),
        land,
        lambda: streaming.start_quarantine_stream(
            streaming.landing_stream(spark, land, streaming.jobs.LINE_SCHEMA), out, ckpt
        ),
    )
    cols = ["file_name", "line_no", "status", "reason"]
    assert _rows(spark.read.parquet(out).select(*cols)) == _rows(validate_lines(lines).select(*cols))


def test_daily_landings_stream_equals_batch_counts(spark, small_dir):
    reviews = spark.read.parquet(f"{small_dir}/product_reviews.parquet")
    root = tempfile.mkdtemp(prefix="stream-daily-")
    out, ckpt, land = f"{root}/out", f"{root}/ckpt", f"{root}/landing"
    ordered = [r[0] for r in reviews.groupBy("source_file").agg(F.min("landed_at").alias("t")).orderBy("t").collect()]
    drops = [reviews.where(F.col("source_file") == f) for f in ordered]
    _run_each(
        drops,
        land,
        lambda: streaming.start_daily_landings_stream(streaming.landing_stream(spark, land, reviews.schema), out, ckpt),
    )
    usable = F.col("star_rating").isNotNull() & F.col("review_body").isNotNull()
    want = reviews.groupBy(F.to_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(usable).alias("usable_reviews")
    )
    assert _rows(streaming.daily_landings_snapshot(spark, out)) == _rows(want)


def test_reviews_share_states_and_keep_their_own_changes(spark, small_dir, monkeypatch):
    monkeypatch.setattr(streaming.jobs, "_REVIEW_GROUPS", 4)
    one = spark.read.parquet(f"{small_dir}/product_reviews.parquet").where("star_rating IS NOT NULL AND review_body IS NOT NULL").limit(1)

    def drop(n):
        # Every other review changes its rating in the second drop, every third its text in the third.
        at = F.timestamp_seconds(F.lit(1_400_000_000 + n))
        rating = F.when((F.col("id") % 2 == 0) & F.lit(n > 0), 1).otherwise(5)
        body = F.when((F.col("id") % 3 == 0) & F.lit(n > 1), "worse").otherwise("good")
        new = {"review_id": F.concat(F.lit("R"), "id"), "star_rating": rating, "review_body": body, "source_file": F.lit(f"{n}.tsv"), "landed_at": at}
        return one.crossJoin(spark.range(60)).withColumns(new).select(one.columns)

    root = tempfile.mkdtemp(prefix="stream-groups-")
    out, land = f"{root}/out", f"{root}/landing"
    for n in range(3):
        drop(n).write.mode("append").parquet(land)
        query = streaming.start_changed_reviews_stream(streaming.landing_stream(spark, land, one.schema), out, f"{root}/ckpt")
        query.awaitTermination()
        assert 0 < query.lastProgress.stateOperators[0].numRowsTotal <= 4
    found = spark.read.parquet(out).select("review_id", "source_file", "is_new", "rating_changed", "text_changed")
    want = [(f"R{i}", "0.tsv", True, False, False) for i in range(60)]
    want += [(f"R{i}", "1.tsv", False, True, False) for i in range(0, 60, 2)]
    want += [(f"R{i}", "2.tsv", False, False, True) for i in range(0, 60, 3)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
