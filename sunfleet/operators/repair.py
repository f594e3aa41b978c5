"""Cleaning stored warnings and merging those that were posted repeatedly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FULL_WIDTH_DIGITS = "０１２３４５６７８９"
# Space, tab, carriage return, line feed and full-width space.
BLANKS = " \t\r\n　"


def clean_plant_no(plant_no: Column) -> Column:
    """ASCII digits for full-width ones, and no blanks at either end."""
    return F.trim(F.translate(plant_no, FULL_WIDTH_DIGITS, "0123456789"), F.lit(BLANKS))


def clean_warnings(warn: DataFrame) -> DataFrame:
    return warn.withColumn("plant_no", clean_plant_no(F.col("plant_no")))


def merge_copies(rows: DataFrame, id_col: str = "id") -> DataFrame:
    """One row for all that agree in every column but the id: the lowest id, and the number of ``copies``."""
    content = [c for c in rows.columns if c != id_col]
    merged = rows.groupBy(*content).agg(F.min(id_col).alias(id_col), F.count("*").alias("copies"))
    return merged.select(*rows.columns, "copies")


def replaced_ids(rows: DataFrame, merged: DataFrame, id_col: str = "id") -> DataFrame:
    """Each id of ``rows`` that ``merge_copies`` dropped, with the id that now stands for it."""
    content = [c for c in rows.columns if c != id_col]
    kept = merged.filter(F.col("copies") > 1).select(
        F.col(id_col).alias("replaced_by"), *[F.col(c).alias(f"_{c}") for c in content])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in content])
    return rows.join(kept, same).filter(F.col(id_col) != F.col("replaced_by")).select(id_col, "replaced_by").distinct()
