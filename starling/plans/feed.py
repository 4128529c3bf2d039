"""Locating the input tables in a data folder.

A data folder holds the review feed as ``reviews.parquet`` or, where there is
none, as ``reviews.csv`` (with its header), and ``prompts.parquet``
and ``answers.parquet`` (the onboarding log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.plans import tables
from starling.sources import read_answers, read_prompts, read_reviews


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "reviews")
    fs, hpath = tables._fs(spark, path)
    if not fs.exists(hpath):
        return read_reviews(spark, f"{data_dir.rstrip('/')}/reviews.csv", fmt="csv")
    return read_reviews(spark, path)


def prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_prompts(spark, table_path(data_dir, "prompts"))


def answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_answers(spark, table_path(data_dir, "answers"))
