"""Reading corpus tables and cutting lineage with tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.session import fresh_dir


TEXTS_AT_ONCE = 2000


def limit_batches(spark: SparkSession) -> None:
    """Send at most 2,000 rows to Python at once: texts are long, and a batch is held in memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_AT_ONCE:
        spark.conf.set(setting, TEXTS_AT_ONCE)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    What follows no longer depends on the tasks that made it, so a lost executor costs a reread, and
    the shuffle files behind it are deleted at once.
    """
    spark = df.sparkSession
    limit_batches(spark)
    path = fresh_dir(spark, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
