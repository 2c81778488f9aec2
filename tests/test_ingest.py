"""Raw lines, landing, cleaning, the tip union and archive expansion."""

from __future__ import annotations

import io
import os
import tarfile

import duckdb
import pytest
from weekpulse.plans import sql_parts as Q


def _independent_archive_lines(folder):
    """Expand with tarfile's own stream reader, as a check of the library's reader."""
    con = duckdb.connect()
    rows = con.execute(f"SELECT archive_id, content FROM read_parquet('{folder}/landing_archive.parquet')").fetchall()
    out, bad = [], set()
    for archive_id, content in rows:
        try:
            found = []
            with tarfile.open(fileobj=io.BytesIO(bytes(content)), mode="r|") as tar:
                for info in tar:
                    if info.isfile():
                        data = tar.extractfile(info).read()
                        if len(data) != info.size:
                            raise tarfile.ReadError("short member")
                        text = data.decode("utf-8", errors="replace")
                        parts = text.split("\n")
                        if text.endswith("\n"):
                            parts.pop()
                        if text == "":
                            parts = []
                        found += [(archive_id, info.name, i + 1, p) for i, p in enumerate(parts)]
            if not bytes(content).rstrip(b"\0") or len(content) % 512:
                raise tarfile.ReadError("not block aligned")
            out += found
        except (tarfile.TarError, EOFError, OSError):
            bad.add(archive_id)
    return out, bad


def _made_up_tar(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tar:
        info = tarfile.TarInfo("dataset")
        info.type = tarfile.DIRTYPE
        tar.addfile(info)
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_read_parts_merges_columns_by_name(spark, tmp_path):
    from weekpulse.sources.tables import read_parts

    # Made-up deliveries with different column sets.
    spark.createDataFrame([("u1", "t1")], "user_id string, text string").write.parquet(str(tmp_path / "a" / "part1"))
    spark.createDataFrame([("u2", "t2", 3), ("u2", "t2", 3)], "user_id string, text string, compliment_count long").write.parquet(str(tmp_path / "a" / "part2"))
    rows = read_parts(spark, str(tmp_path / "a" / "part*")).collect()
    assert sorted((r.user_id, r.compliment_count) for r in rows) == [("u1", None), ("u2", 3), ("u2", 3)]
    with pytest.raises(Exception):
        read_parts(spark, str(tmp_path / "nothing-*")).collect()


def test_read_fact_from_parquet(spark, medium, tmp_path):
    from weekpulse.plans.activity import run_weekly_activity
    from weekpulse.sources.serving import read_fact
    from weekpulse.sources.tables import Tables

    path = run_weekly_activity(spark, Tables(spark, medium), str(tmp_path)).fact
    fact = read_fact(spark, parquet_path=path, persist=True)
    assert fact.count() == spark.read.parquet(path).count()
    fact.unpersist()
    with pytest.raises(ValueError):
        read_fact(spark)
