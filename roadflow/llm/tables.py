"""Reading the text tables and widening their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadflow.session import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def widened(schema: StructType, fields: str) -> StructType:
    """``schema`` with more fields, given as in a CREATE TABLE statement."""
    return StructType([*schema.fields, *StructType.fromDDL(fields).fields])
