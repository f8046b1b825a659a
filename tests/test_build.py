"""Writers replace what an earlier run made from other input."""

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from harmonia.plans import build, tables
from harmonia.sources.catalogue import Catalogue


def test_second_build_replaces_the_tables_of_the_first(spark, tmp_path):
    out = str(tmp_path / "tables")
    for name in ("sf0.001", "odd"):
        counts = {r.table_name: r.row_count for r in build.build_knowledge_tables(spark, data_dir(name), out).collect()}
        assert len(counts) == 22
        for table in ("release_group_artist", "link_artist_artist", "recording_group_recording"):
            own, written = getattr(tables, table)(spark, data_dir(name)), spark.read.parquet(f"{out}/{table}")
            assert counts[table] == own.count()
            assert written.exceptAll(own).isEmpty()


def test_one_file_with_another_schema_fails(spark, tmp_path):
    area, folder = Catalogue(spark, data_dir("sf0.001")).area, str(tmp_path / "area.parquet")
    area.coalesce(1).write.parquet(folder)
    build.validate_schema(spark, folder, "area")
    area.withColumn("id", F.col("id").cast("string")).coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(ValueError, match="differ in schema"):
        build.validate_schema(spark, folder, "area")


def test_group_tables_read_together_stay_of_one_version(spark, tmp_path):
    cat, target = Catalogue(spark, data_dir("sf0.001")), str(tmp_path / "groups")
    first = build.publish_recording_groups(spark, cat, target)
    held = build.read_recording_groups(spark, target)
    second = build.publish_recording_groups(spark, cat.with_tables(recording=cat.recording.filter("id % 2 = 0")), target)
    for tables_read, version in ((held, first), (build.read_recording_groups(spark, target), second)):
        assert set(tables_read) == set(build.GROUP_TABLES)
        assert all(version in file for frame in tables_read.values() for file in frame.inputFiles())
    assert held["recording_group_recording"].count() > build.read_recording_groups(spark, target)["recording_group_recording"].count()
