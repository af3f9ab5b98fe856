"""SQL over catalog tables and JSON document exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sql_source(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run a parameterised statement; table names go through ``IDENTIFIER(:name)``.

    Values are bound as named parameters, never formatted into the text.
    """
    return spark.sql(sql, args=params)


def read_documents(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A collection export (JSON lines) as typed rows, or as ``(doc)`` variants without a schema.

    With a schema, absent fields read as NULL; without one each line becomes a
    variant, which keeps absent and null apart.
    """
    if schema is not None:
        return spark.read.schema(schema).json(path)
    return spark.read.text(path).select(F.try_parse_json("value").alias("doc"))
