"""Shared parameters of the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from linkstats.sources.tables import Tables
from linkstats.sources.workspace import fresh_dir

DEFAULT_STEPS = ("country", "category", "age")


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def out_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, label)
