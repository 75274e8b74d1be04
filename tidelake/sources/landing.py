"""Delivered landing data: the five entity tables as string rows, and the landing file layout.

Landing rows arrive as strings exactly as the files carry them, one ``ingest_date`` per delivery
day. They come either from tables that already hold the delivered records (one Parquet table per
entity with an ``ingest_date`` column) or from the files themselves, laid out as
``{root}/{entity}/ingest_date=YYYY-MM-DD/*.{csv,jsonl}``.
"""

from __future__ import annotations

from datetime import datetime, timezone
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..contracts import Contract
from ..contracts.logistics import CONTRACTS, SOURCE_TABLES
from .lake import MissingDay, folder_exists

DAY = "ingest_date"


def string_schema(contract: Contract) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in contract.fields])


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def landing_table(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """One entity's delivered rows: contract fields as strings plus ``ingest_date``."""
    contract = CONTRACTS[entity]
    df = read_table(spark, tables_dir, SOURCE_TABLES[entity])
    missing = [c for c in contract.field_names + [DAY] if c not in df.columns]
    if missing:
        raise ValueError(f"{entity}: delivered table lacks columns {missing}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in contract.field_names],
                     F.col(DAY).cast("date").alias(DAY))


def landing_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {e: landing_table(spark, tables_dir, e) for e in CONTRACTS}


def landing_file_name(entity: str, day_col: str = DAY) -> F.Column:
    """Landing key of the file that delivered a row: ``{entity}/ingest_date=D/{entity}_YYYYMMDD.ext``."""
    ext = "jsonl" if CONTRACTS[entity].file_format == "jsonl" else "csv"
    d = F.col(day_col)
    return F.concat(
        F.lit(f"{entity}/ingest_date="), F.date_format(d, "yyyy-MM-dd"),
        F.lit(f"/{entity}_"), F.date_format(d, "yyyyMMdd"), F.lit(f".{ext}"),
    )


class RunStamp:
    """Load time and batch id shared by every row one run lands."""

    def __init__(self, load_ts: str | None = None, batch_id: str | None = None):
        now = datetime.now(timezone.utc).replace(microsecond=0)
        self.load_ts = load_ts or now.strftime("%Y-%m-%dT%H:%M:%SZ")
        self.batch_id = batch_id or f"batch-{uuid.uuid4().hex[:12]}"


def add_lineage(df: DataFrame, stamp: RunStamp, source_file: F.Column,
                day_col: str = DAY) -> DataFrame:
    """Append ``_ingest_date``, ``_source_file``, ``_load_ts`` and ``_batch_id`` (all strings)."""
    return df.withColumns({
        "_ingest_date": F.date_format(F.col(day_col), "yyyy-MM-dd"),
        "_source_file": source_file.cast("string"),
        "_load_ts": F.lit(stamp.load_ts),
        "_batch_id": F.lit(stamp.batch_id),
    })


def read_landing_files(spark: SparkSession, landing_root: str, entity: str,
                       days: list[str] | None = None, check_header: bool = False) -> DataFrame:
    """Read delivered CSV or JSON Lines files of an entity with an all-string schema.

    CSV columns bind by position after the header; JSON keys bind by name and unknown keys are
    dropped. The day comes from the ``ingest_date=`` folder and the file from ``_metadata``.
    """
    contract = CONTRACTS[entity]
    base = f"{landing_root.rstrip('/')}/{entity}"
    paths = [f"{base}/ingest_date={d}" for d in days] if days else [base]
    schema = string_schema(contract)
    reader = spark.read.option("basePath", base)
    for path in paths if days else ():
        if not folder_exists(spark, path):
            raise MissingDay(f"{entity} was not delivered: {path}")
    if contract.file_format == "csv":
        reader = reader.schema(schema).option("header", True).option("encoding", "UTF-8") \
            .option("multiLine", True).option("escape", '"')
        if check_header:
            reader = reader.option("enforceSchema", False)
        df = reader.csv(paths)
    else:
        df = reader.schema(schema).json(paths)
    return df.select(*contract.field_names, F.col(DAY).cast("date").alias(DAY),
                     F.col("_metadata.file_path").alias("__file_path"))


def source_key(file_path: F.Column, landing_root: str) -> F.Column:
    """Landing key of a file: its path from the entity folder on."""
    return F.regexp_extract(file_path, r"([^/]+/ingest_date=[^/]+/[^/]+)$", 1)
