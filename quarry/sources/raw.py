"""Readers for the raw exports, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.schemas import RAW_SCHEMAS


def raw_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One raw table as stored under ``data_dir``, read with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(data_dir, table))


class RawTables:
    """The raw exports under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, table)

    @property
    def users(self) -> DataFrame:
        return self["portal_users"]

    @property
    def learners(self) -> DataFrame:
        return self["learner_profiles"]

    @property
    def applications(self) -> DataFrame:
        return self["applications"]

    @property
    def opportunities(self) -> DataFrame:
        return self["opportunities"]

    @property
    def cohorts(self) -> DataFrame:
        return self["cohorts"]

    @property
    def campaigns(self) -> DataFrame:
        return self["ad_campaigns"]

    @property
    def profile_updates(self) -> DataFrame:
        return self["profile_updates"]
