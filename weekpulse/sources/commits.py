"""Datasets that are replaced together, so that readers never see a mix of old and new ones.

Every replacement writes its datasets to new folders and then one small record
that names them.  Readers follow the latest complete record.  If a job stops
before its record is written, the datasets are unchanged, and running it again
is all it takes.  Earlier folders stay for readers that still use them.

There may be many readers but only one writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weekpulse.sources.zones import has_committed_data, list_folders

RECORDS = "commits"


@dataclass(frozen=True)
class Commits:
    root: str

    def _record(self, number: int) -> str:
        return f"{self.root.rstrip('/')}/{RECORDS}/{number:010d}"

    def _numbers(self, spark: SparkSession) -> list[int]:
        return sorted((int(n) for n in list_folders(spark, f"{self.root.rstrip('/')}/{RECORDS}") if n.isdigit()), reverse=True)

    def current(self, spark: SparkSession) -> dict[str, str]:
        """The path of every dataset in the latest complete record; nothing before the first."""
        for number in self._numbers(spark):
            if has_committed_data(spark, self._record(number)):
                rows = spark.read.schema("dataset string, folder string").json(self._record(number)).collect()
                return {r.dataset: f"{self.root.rstrip('/')}/{r.folder}" for r in rows}
        return {}

    def read(self, spark: SparkSession, dataset: str) -> DataFrame:
        return spark.read.parquet(self.current(spark)[dataset])

    def replace(self, spark: SparkSession, datasets: dict[str, DataFrame]) -> dict[str, str]:
        """Write the given datasets and let readers see them all at once; others stay as they are.

        The new rows may be computed from the current ones.  Returns the paths of all datasets.
        """
        root = f"{self.root.rstrip('/')}/"
        paths = self.current(spark)
        for name, rows in datasets.items():
            paths[name] = f"{root}{name}-{uuid.uuid4().hex}"
            rows.write.parquet(paths[name])
        record = [(name, path.removeprefix(root)) for name, path in sorted(paths.items())]
        number = max(self._numbers(spark), default=0) + 1
        spark.createDataFrame(record, "dataset string, folder string").coalesce(1).write.json(self._record(number))
        return paths
