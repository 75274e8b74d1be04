"""Looking up a row's parent among the rows of the same delivery day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = "ingest_date"


def look_up(rows: DataFrame, field: str, parents: DataFrame, key: str, columns: Mapping[str, str],
            how: str = "left", day_col: str = DAY) -> DataFrame:
    """Add columns of the parent whose ``key`` equals ``field`` on the same day.

    ``columns`` maps the parent's column names to the names they get. Parents are unique per day
    and key, so a left lookup neither adds nor drops rows; a missing parent gives nulls.
    """
    side = parents.select(F.col(day_col).alias("__parent_day"), F.col(key).alias("__parent_key"),
                          *[F.col(name).alias(new) for name, new in columns.items()])
    same = (F.col(day_col) == F.col("__parent_day")) & (F.col(field) == F.col("__parent_key"))
    return rows.join(side, same, how).drop("__parent_day", "__parent_key")
