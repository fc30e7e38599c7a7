"""Table access with declared schemas."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jobforge import schema as S
from jobforge.config import configure


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(S.TABLE_SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))


class Tables:
    """The input tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def captures(self) -> DataFrame:
        return self._read("captures")

    @cached_property
    def search_pages(self) -> DataFrame:
        return self._read("search_pages")

    @cached_property
    def detail_pages(self) -> DataFrame:
        return self._read("detail_pages")

    @cached_property
    def skill_files(self) -> DataFrame:
        return self._read("skill_files")

    @cached_property
    def search_terms(self) -> DataFrame:
        return self._read("search_terms")

    @cached_property
    def jobs(self) -> DataFrame:
        return self._read("jobs")

    @cached_property
    def jobs_archive(self) -> DataFrame:
        """Postings of earlier years, with their description."""
        return self._read("jobs_archive")

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")
