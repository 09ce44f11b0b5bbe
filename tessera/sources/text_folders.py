"""Folders of plain text files, loaded into landing tables.

A folder is read as a file stream that runs until it has loaded what is there and then ends. Its
checkpoint, kept inside the table, remembers the files loaded, so running the load again adds only new
files. A load that was interrupted is repeated as a whole and replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tessera.sources.landing import CONTENT_COLUMN

# Line ids of one load begin here times its number, so they never meet those of another.
IDS_PER_LOAD = 1 << 42


def _schema(content: str) -> StructType:
    times = [StructField(c, TimestampType()) for c in ("written_at", "landed_at")]
    return StructType([StructField("line_id", LongType()), StructField("path", StringType()), StructField("line_no", LongType()), *times, StructField(content, StringType())])


def _numbered(lines: DataFrame) -> DataFrame:
    """``lines`` (``path, block, text`` and more) with ``number`` over all lines and ``line_no`` within a file.

    A large file is read in blocks by several tasks. Each keeps the order of its lines, so numbers follow
    from how many lines the blocks before it have; only this table, one row per block, is summed up in one task.
    """
    at = lines.withColumn("_at", F.monotonically_increasing_id()).checkpoint()  # stored, so that ids stay the same
    blocks = at.groupBy("path", "block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy("path", "block")
    blocks = blocks.withColumn("_before", F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    blocks = blocks.withColumn("_before", F.coalesce("_before", F.lit(0)))
    blocks = blocks.withColumn("_file", F.min("_before").over(Window.partitionBy("path")))
    number = F.col("_before") + F.col("_at") - F.col("_first")
    return at.join(blocks, ["path", "block"]).withColumn("number", number).withColumn("line_no", number - F.col("_file") + 1)


def load_text_folder(spark: SparkSession, folder: str, table: str, kind: str) -> None:
    """Load the text files in ``folder`` that the landing table at ``table`` doesn't hold yet.

    ``kind`` names the landing table's layout. Lines end at LF, CR LF or CR, and the end of a file adds none;
    empty lines stay. Files are UTF-8; a file must not change once it is there. Raises, before anything is
    written, if ``folder`` doesn't exist.
    """
    content = CONTENT_COLUMN[kind]
    spark.read.text(folder)  # raises for a missing folder

    def write(batch: DataFrame, load: int) -> None:
        loaded = _numbered(batch).select(
            (F.col("number") + F.lit(load * IDS_PER_LOAD)).alias("line_id"), "path", "line_no", "written_at", F.current_timestamp().alias("landed_at"), F.col("text").alias(content)
        )
        loaded.write.mode("overwrite").parquet(f"{table.rstrip('/')}/load={load}")

    # Files that are older than others already loaded count as new too.
    files = spark.readStream.option("maxFileAge", "36500d").text(folder)
    lines = files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("text"),
    )
    query = lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{table.rstrip('/')}/_loaded").trigger(availableNow=True).start()
    query.awaitTermination()


def read_loaded(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """The landing table that :func:`load_text_folder` keeps at ``table``; empty if no file has come yet."""
    schema = _schema(CONTENT_COLUMN[kind])
    return spark.read.schema(schema).parquet(table).select(*schema.names)
