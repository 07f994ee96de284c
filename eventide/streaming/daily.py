"""Tables kept by day, so that merging new rows rewrites only the days they fall on.

A version of such a table is a small index with one row per day: the name of
the version whose folder holds the day's rows. Merging writes the changed days
into a folder of their own, and then an index that points there for these days
and to earlier folders for all others. Nothing written before is touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import DAY_MS, floor_ms
from eventide.streaming.state import latest_version_path, partition_values

DAY = "day_ms"


class DailyTable:
    """Rows with the columns ``ddl``, kept by the UTC day of their ``time`` column (epoch ms; null: day 0)."""

    def __init__(self, spark: SparkSession, root: str, ddl: str, time: str = "window_start_ms"):
        self.spark, self.root, self.ddl, self.time = spark, root, ddl, time

    @property
    def index_dir(self) -> str:
        return f"{self.root}/index"

    def latest(self, before: int | None = None) -> str | None:
        """Name of the newest version (below ``before`` when given)."""
        path = latest_version_path(self.spark, self.index_dir, before)
        return path.rsplit("/", 1)[1] if path else None

    def _index(self, version: str | None) -> dict[int, str]:
        if version is None:
            return {}
        # One row per day of data.
        return {r[DAY]: r["version"] for r in self.spark.read.parquet(f"{self.index_dir}/{version}").collect()}

    def read(self, version: str | None, wanted: Callable[[int], bool] = lambda day: True) -> DataFrame:
        """The rows of a version (none for ``None``), only from the days that are ``wanted``."""
        return self._read(self._index(version), wanted)

    def _read(self, index: dict[int, str], wanted: Callable[[int], bool]) -> DataFrame:
        paths = [f"{self.root}/days/{holder}/{DAY}={day}" for day, holder in sorted(index.items()) if wanted(day)]
        if not paths:
            return self.spark.createDataFrame([], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(*paths)

    def merge(
        self, previous: str | None, version: str, new: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Write ``version``: ``previous`` with ``combine(old rows, new rows)`` for each day that ``new`` has.

        Returns the rows of those days.
        """
        index, folder = self._index(previous), f"{self.root}/days/{version}"
        day = F.coalesce(floor_ms(self.time, DAY_MS), F.lit(0)).alias(DAY)
        old = self.read(None)
        if index:
            new = new.persist()
            touched = {r[DAY] for r in new.select(day).distinct().collect()}
            old = self._read(index, touched.__contains__)
        # Few files a day, yet no day's rows all in one task if they are many.
        combine(old, new).withColumn(DAY, day).hint("rebalance", DAY).write.partitionBy(DAY).parquet(folder)
        if index:
            new.unpersist()
        changed = partition_values(self.spark, folder, DAY)
        index |= dict.fromkeys(changed, version)
        rows = self.spark.createDataFrame(sorted(index.items()), f"{DAY} long, version string")
        rows.coalesce(1).write.parquet(f"{self.index_dir}/{version}")
        return self._read(index, changed.__contains__)
