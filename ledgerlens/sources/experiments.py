"""Experiment registry, unit observations, interim looks and design grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas


def read_experiments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.EXPERIMENTS).parquet(path)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.OBSERVATIONS).parquet(path)


def read_looks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LOOKS).parquet(path)


def read_design_grid(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.DESIGN_GRID).parquet(path)
