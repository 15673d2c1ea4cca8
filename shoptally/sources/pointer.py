"""A pointer to folders, which readers follow and a writer moves in one step.

Each move writes a new version as a single file. A reader takes the newest version, so it sees all
folders of one move or all of the next, and a writer that stops half way has moved
nothing. There is one writer at a time. Older versions and the folders that they name stay
for readers still using them; removing them is the retention policy's job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Pointer:
    """Names and the folders that they stand for, kept under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("name string, place string, version long").parquet(self.folder)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def newest(self) -> tuple[int, dict[str, str]]:
        """The number of the last move and the folders since, by name; -1 and none before the first."""
        versions = self._versions()
        newest = versions.agg(F.max("version")).first()[0] if versions is not None else None
        if newest is None:
            return -1, {}
        return newest, {r["name"]: r["place"] for r in versions.where(F.col("version") == newest).collect()}

    def read(self) -> dict[str, str]:
        """The folders as of the last move, by name; none before the first."""
        return self.newest()[1]

    def move(self, places: Mapping[str, str], newest: tuple[int, dict[str, str]] | None = None) -> None:
        """Let these names stand for these folders from now on. Other names keep theirs.

        A writer that has just read ``newest`` may hand it in.
        """
        version, before = newest or self.newest()
        rows = list((before | dict(places)).items())
        made = self.spark.createDataFrame(rows, "name string, place string").coalesce(1)
        made.write.parquet(f"{self.folder}/version={version + 1}")
