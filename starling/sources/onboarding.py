"""The onboarding log: products shown to new users (prompts) and their typed answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PROMPT_SCHEMA = StructType(
    [
        StructField("prompt_id", LongType(), True),
        StructField("id", StringType(), True),
        StructField("asins", StringType(), True),
        StructField("name", StringType(), True),
        StructField("position", IntegerType(), True),
        StructField("shown_at", TimestampType(), True),
    ]
)

ANSWER_SCHEMA = StructType(
    [
        StructField("answer_id", LongType(), True),
        StructField("prompt_id", LongType(), True),
        StructField("id", StringType(), True),
        StructField("asins", StringType(), True),
        StructField("answer", StringType(), True),
        StructField("answered_at", TimestampType(), True),
    ]
)


def read_prompts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROMPT_SCHEMA).parquet(path)


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ANSWER_SCHEMA).parquet(path)
