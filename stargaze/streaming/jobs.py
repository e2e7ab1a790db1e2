"""Streaming jobs over landing drops (folders of Parquet files)."""

from __future__ import annotations

import hashlib
import pickle
import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stargaze.functions.dates import parse_review_date
from stargaze.operators import modeling
from stargaze.operators.calendar import late_reviews_by_year
from stargaze.operators.ingest import ingest_report
from stargaze.operators.cleaning import clean_reviews, drop_missing
from stargaze.schema import review_schema
from stargaze.sources.landing import validate_lines

# What runs in tasks travels by value, so executors need not have this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def landing_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing_dir`` (oldest first)."""
    reader = spark.readStream.schema(schema or review_schema()).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_clean_stream(
    stream: DataFrame,
    cleaned_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Clean arriving reviews exactly like the batch job and append them.

    The file sink records each committed batch in its metadata log, so
    every input row gives exactly one output row across restarts.
    """
    cleaned = clean_reviews(stream)
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _trigger(writer, available_now, interval).start(cleaned_dir)


def yearly_counts_stream(stream: DataFrame, min_year: int = 2000) -> DataFrame:
    """Running count of usable reviews per review year, late reviews included.

    No watermark: a review counts however late it lands. The state is one
    counter per year, so it stays small.
    """
    year = F.year(parse_review_date("review_date"))
    usable = drop_missing(stream).where(year >= min_year)
    return usable.groupBy(year.alias("review_year")).agg(F.count(F.lit(1)).alias("review_count"))


def start_yearly_counts_stream(
    stream: DataFrame,
    counts_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep per-year counts current; each batch writes the full, current table.

    Batch ``n`` is written to ``{counts_dir}/batch={n}`` with overwrite, so a
    replayed batch replaces its own output; ``yearly_counts_snapshot`` reads
    the newest one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")

    counts = yearly_counts_stream(stream)
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def yearly_counts_snapshot(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The latest per-year counts written by ``start_yearly_counts_stream``."""
    snapshots = spark.read.parquet(counts_dir)
    latest = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == latest).select("review_year", "review_count").orderBy("review_year")


def start_quarantine_stream(
    lines: DataFrame,
    routed_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Validate arriving landing lines and append them, partitioned by status.

    ``{routed_dir}/status=quarantined`` holds each rejected line's original
    text and reason, ``status=accepted`` the typed fields. The file sink makes
    every line appear exactly once across restarts; read the folder root so
    the sink's log is honoured.
    """
    routed = validate_lines(lines)
    writer = (
        routed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("status")
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(routed_dir)


def start_score_stream(
    stream: DataFrame,
    model: PipelineModel,
    scores_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Score arriving usable reviews with a saved model and append the scores."""
    usable = clean_reviews(stream)
    scored = modeling.score(model, usable, ["review_id", "source_file", "landed_at"])
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _trigger(writer, available_now, interval).start(scores_dir)


def start_ingest_report_stream(
    stream: DataFrame,
    report_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the per-file ingest report (rows read, kept, missing) current.

    The state is one row per landing file. Each batch writes the files it
    changed to ``{report_dir}/batch={n}`` (overwrite, so a replay replaces
    its own output); ``ingest_report_snapshot`` keeps each file's latest row.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{report_dir}/batch={batch_id}")

    report = ingest_report(stream)
    writer = report.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def ingest_report_snapshot(spark: SparkSession, report_dir: str) -> DataFrame:
    """The latest report row of every landing file written by the stream."""
    rows = spark.read.parquet(report_dir)
    latest = rows.groupBy("source_file").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "batch"]), "batch").alias("r"))
    return latest.select("r.*")


def daily_landings_stream(stream: DataFrame) -> DataFrame:
    """Reviews and usable reviews per UTC landing day, event time ``landed_at``.

    No watermark: a delivery counts however late it is registered. The state
    is one counter per day.
    """
    usable = F.col("star_rating").isNotNull() & F.col("review_body").isNotNull()
    day = F.window(F.col("landed_at"), "1 day")
    return (
        stream.groupBy(day.alias("w"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(usable).alias("usable_reviews"))
        .select(
            # Windows start at UTC midnight; name the day in UTC whatever the session time zone.
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("landing_day"),
            "reviews",
            "usable_reviews",
        )
    )


def start_daily_landings_stream(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Write changed daily counters per batch to ``{out_dir}/batch={n}`` (update mode).

    ``daily_landings_snapshot`` keeps each day's latest counter.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    counts = daily_landings_stream(stream)
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def daily_landings_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest counter of every landing day written by the stream."""
    rows = spark.read.parquet(out_dir)
    latest = rows.groupBy("landing_day").agg(F.max_by(F.struct("reviews", "usable_reviews"), "batch").alias("r"))
    return latest.select("landing_day", "r.reviews", "r.usable_reviews").orderBy("landing_day")


def start_late_reviews_stream(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    late_days: int = 30,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep per-year counts of usable and late-landing reviews current.

    No watermark, since the point is to count reviews however late they
    land; the state is one counter per year. Each batch writes the full
    table to ``{out_dir}/batch={n}`` (complete mode, overwrite per batch).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    counts = late_reviews_by_year(stream, late_days)
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def late_reviews_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest per-year late-landing counts written by the stream."""
    snapshots = spark.read.parquet(out_dir)
    latest = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == latest).select("review_year", "reviews", "late_reviews").orderBy(
        "review_year"
    )


#: Reviews are dealt by review_id into this many groups, since a call per review
#: costs far more than its comparison. A checkpoint holds for one number only.
_REVIEW_GROUPS = 1 << 13


def _changes(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Deliveries that differ from the one just before of the same review.

    The state maps each review of the group to its latest delivery: landed_at,
    source_file, rating and the digests of its texts and of its other columns.
    """
    digest = lambda values: hashlib.sha256(repr(tuple(values)).encode("utf-8", "surrogatepass")).digest()
    deliveries = [row for part in parts for row in zip(part["landed_at"], part["source_file"], part["values"])]
    latest = pickle.loads(state.get[0]) if state.exists else {}
    found = []
    for landed_at, file, values in sorted(deliveries, key=lambda row: row[:2]):
        review, rating, *_ = values
        last = latest.get(review)
        if last is not None and (landed_at, file) <= last[:2]:
            continue  # a copy, or a file delivered again
        now = latest[review] = (int(landed_at), file, rating, digest(values[2:4]), digest(values[4:]))
        if last is None:
            found.append((landed_at, file, values, True, False, False))
        elif now[2:] != last[2:]:
            found.append((landed_at, file, values, False, rating != last[2], now[3] != last[3]))
    state.update((pickle.dumps(latest),))
    if found:
        yield pd.DataFrame(found, columns=["landed_at", "source_file", "values", "is_new", "rating_changed", "text_changed"])


def changed_reviews_stream(stream: DataFrame) -> DataFrame:
    """Deliveries of usable reviews that are new or differ from the delivery just before.

    Landing files must arrive in the order of landed_at; what comes later is
    skipped. Adds is_new, rating_changed and text_changed. The state holds some
    hundred bytes per review, whatever its texts, and never expires, since a
    review may be delivered again after any time.
    """
    usable = drop_missing(stream)
    first = ["review_id", "star_rating", "review_headline", "review_body"]
    packed = [*first, *[c for c in usable.columns if c not in (*first, "source_file", "landed_at")]]
    # One column of text passes through pandas faster than many, numbers and nulls unchanged.
    deliveries = usable.select(
        F.pmod(F.xxhash64("review_id"), F.lit(_REVIEW_GROUPS)).alias("review_group"),
        F.unix_micros("landed_at").alias("landed_at"),
        "source_file",
        F.array(*[F.col(c).cast("string") for c in packed]).alias("values"),
    )
    changed = deliveries.groupBy("review_group").applyInPandasWithState(
        _changes,
        "landed_at bigint, source_file string, values array<string>, is_new boolean, rating_changed boolean, text_changed boolean",
        "latest binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    values = {c: F.col("values")[i].cast(usable.schema[c].dataType) for i, c in enumerate(packed)}
    values |= {"landed_at": F.timestamp_micros("landed_at"), "source_file": F.col("source_file")}
    return changed.select(*[values[c].alias(c) for c in usable.columns], "is_new", "rating_changed", "text_changed")


def start_changed_reviews_stream(
    stream: DataFrame,
    changes_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append each new or changed review once, across restarts."""
    changed = changed_reviews_stream(stream)
    writer = changed.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _trigger(writer, available_now, interval).start(changes_dir)
