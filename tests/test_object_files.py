"""Files written through Spark appear all at once or not at all."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.session import new_work_dir
from tessera.sinks.object_files import write_files


def contents(folder: str) -> dict[str, bytes]:
    root = Path(folder.removeprefix("file:"))
    return {str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()}


def test_files_are_committed_together(spark):
    work = new_work_dir(spark, "objects")
    rows = spark.range(50).repartition(5).selectExpr("concat('a', id % 3, '/c/', id) path", "cast(repeat('x', cast(id as int)) as binary) data")
    write_files(rows, f"{work}/out")
    wanted = {f"a{i % 3}/c/{i}": b"x" * i for i in range(50)}
    assert contents(f"{work}/out") == wanted
    more = spark.createDataFrame([("a1/c/4", b"new"), ("b", b"")], "path string, data binary")
    write_files(more, f"{work}/out")
    assert contents(work) == {f"out/{k}": v for k, v in (wanted | {"a1/c/4": b"new", "b": b""}).items()}


def test_a_failed_write_leaves_nothing(spark):
    work = new_work_dir(spark, "objects")
    bad = F.when(F.col("id") == 17, F.raise_error(F.lit("no more rows"))).otherwise(F.lit("x")).cast("binary")
    rows = spark.range(20).repartition(4).select(F.concat(F.lit("f/"), F.col("id")).alias("path"), bad.alias("data"))
    with pytest.raises(Exception, match="no more rows"):
        write_files(rows, f"{work}/out")
    assert contents(work) == {}


def test_many_small_files_are_listed_in_few_tasks(spark, tmp_path):
    from tessera.sources.zarr_files import _files, _listed
    for i in range(400):
        (tmp_path / str(i)).write_bytes(b"x")
    usual = spark.conf.get("spark.sql.files.openCostInBytes")
    rows = _listed(_files(spark, str(tmp_path), "*", "length"))
    assert rows.count() == 400
    assert rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == usual
