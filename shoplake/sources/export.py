"""Writing nested documents as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_json(documents: DataFrame, path: str) -> str:
    """Write one JSON object per row to a new folder, keeping null fields and
    empty arrays and maps (Spark drops null fields by default)."""
    documents.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def read_documents(spark: SparkSession, path: str, key: str = "id") -> DataFrame:
    """Read exported JSON lines back as (key, document text)."""
    text = spark.read.text(path)
    return text.select(F.get_json_object("value", f"$.{key}").cast("bigint").alias(key),
                       F.col("value").alias("document"))
