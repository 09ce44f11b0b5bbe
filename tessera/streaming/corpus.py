"""Streaming corpus statistics: document frequency, word length, top-k terms, hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tessera.functions import text as tok
from tessera.functions.parse import utc_day
from tessera.operators.ranking import top_k
from tessera.operators.text import frequency_order
from tessera.streaming import upsert
from tessera.streaming.sources import once_per_line

FREQUENCY_SCHEMA = StructType([StructField("term", StringType()), StructField("doc_freq", LongType())])
LENGTH_SCHEMA = StructType(
    [StructField("initial", StringType()), StructField("total", LongType()), StructField("words", LongType())]
)
HOURLY_SCHEMA = StructType(
    [StructField("hour", TimestampType()), StructField("term", StringType()), StructField("count", LongType())]
)
DAILY_SCHEMA = StructType(
    [StructField("day", DateType()), StructField("term", StringType()), StructField("doc_freq", LongType())]
)


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_document_frequency(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True, top: str | None = None, k: int = 20
) -> StreamingQuery:
    """Keep ``term, doc_freq`` current in the upsert log ``table``.

    With ``top`` set, each micro-batch also publishes the current top ``k`` terms to ``top``.
    """
    counts = (
        once_per_line(lines)
        .where(F.col("text").isNotNull())
        .select(F.explode(tok.distinct_terms("text")).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert.write_batch(batch, table, batch_id)
        if top:
            current = upsert.read_current(batch.sparkSession, table, ["term"], FREQUENCY_SCHEMA)
            upsert.write_batch(top_k(current, k, frequency_order()), top, batch_id)

    return _start(counts, sink, checkpoint, available_now)


def document_frequency(spark: SparkSession, table: str) -> DataFrame:
    """Current ``term, doc_freq``."""
    return upsert.read_current(spark, table, ["term"], FREQUENCY_SCHEMA)


def published_top_k(spark: SparkSession, top: str) -> DataFrame:
    """The top-k terms published by the newest micro-batch: ``rank, term, doc_freq``."""
    ids = upsert.batches(spark, top)
    if not ids:
        return spark.createDataFrame([], "rank int, term string, doc_freq bigint")
    return spark.read.parquet(f"{top.rstrip('/')}/batch={ids[-1]}").select("rank", "term", "doc_freq")


def start_avg_word_length(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep running length totals and counts per initial letter in the upsert log ``table``."""
    totals = (
        once_per_line(lines)
        .where(F.col("text").isNotNull())
        .select(F.explode(tok.words("text")).alias("token"))
        .groupBy(F.substring("token", 1, 1).alias("initial"))
        .agg(F.sum(F.length("token")).cast("long").alias("total"), F.count(F.lit(1)).alias("words"))
    )
    return _start(totals, lambda b, i: upsert.write_batch(b, table, i), checkpoint, available_now)


def avg_word_length(spark: SparkSession, table: str) -> DataFrame:
    """Current ``initial, avg_len, words``."""
    totals = upsert.read_current(spark, table, ["initial"], LENGTH_SCHEMA)
    return totals.select("initial", (F.col("total") / F.col("words")).cast(DoubleType()).alias("avg_len"), "words")


def start_hourly_term_counts(
    lines: DataFrame, table: str, checkpoint: str, lateness: str = "6 hours", available_now: bool = True
) -> StreamingQuery:
    """Per hour of writing and term, the number of line occurrences, in the upsert log ``table``.

    The watermark trails the newest ``written_at`` by ``lateness``; lines written before it are
    dropped as too late, and the state of hours behind it is released.
    """
    counts = (
        lines.withWatermark("written_at", lateness)
        .dropDuplicatesWithinWatermark(["line_id"])
        .where(F.col("text").isNotNull())
        .select("written_at", F.explode(tok.distinct_terms("text")).alias("term"))
        .groupBy(F.window("written_at", "1 hour").alias("w"), "term")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("hour"), "term", "count")
    )
    return _start(counts, lambda b, i: upsert.write_batch(b, table, i), checkpoint, available_now)


def hourly_term_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current ``hour, term, count``."""
    return upsert.read_current(spark, table, ["hour", "term"], HOURLY_SCHEMA)


def start_daily_document_frequency(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per UTC day of writing and term, the number of lines, in the upsert log ``table``.

    A line counts in the day it was written, however late it lands: there is no watermark, and a batch
    with late lines writes new counts for their days.
    """
    counts = (
        once_per_line(lines)
        .where(F.col("text").isNotNull())
        .select(utc_day("written_at").alias("day"), F.explode(tok.distinct_terms("text")).alias("term"))
        .groupBy("day", "term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )
    return _start(counts, lambda b, i: upsert.write_batch(b, table, i), checkpoint, available_now)


def daily_document_frequency(spark: SparkSession, table: str) -> DataFrame:
    """Current ``day, term, doc_freq``."""
    return upsert.read_current(spark, table, ["day", "term"], DAILY_SCHEMA)
