"""Jobs on members' data across datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekpulse.operators import erasure
from weekpulse.sources.commits import Commits
from weekpulse.sources.tables import REVIEW, REVIEWER, TIP
from weekpulse.sources.zones import stored


def erase_members(spark: SparkSession, datasets: Commits, request: DataFrame) -> DataFrame:
    """Erase the members whose ``user_id`` is in ``request`` from reviewers, reviews and tips.

    Their rows go, and so do their ids in other members' friends lists.  The
    three datasets are replaced together: readers see all of them before the
    erasure or all after it, a run that stopped changed nothing, and erasing
    again finds nothing to do.  Returns ``dataset, rows_removed, rows_changed,
    rows_kept``.
    """
    gone = stored(request.select("user_id").where("user_id IS NOT NULL").distinct(), "erasure-request")
    before = {name: datasets.read(spark, name) for name in (REVIEWER, REVIEW, TIP)}
    kept = {name: erasure.without_members(rows, gone) for name, rows in before.items()}
    mentions = stored(erasure.erased_mentions(kept[REVIEWER], gone), "erased-mentions")
    changed = kept[REVIEWER].join(mentions, "user_id", "left_semi").count()
    datasets.replace(spark, kept | {REVIEWER: erasure.without_mentions(kept[REVIEWER], mentions)})
    report = []
    for name, rows in before.items():
        after = datasets.read(spark, name).count()
        report.append((name, rows.count() - after, changed if name == REVIEWER else 0, after))
    return spark.createDataFrame(report, "dataset string, rows_removed long, rows_changed long, rows_kept long")
