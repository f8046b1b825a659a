"""Ids keep their text when they are packed."""

from pyspark.sql import functions as F

from harmonia.functions.text import packed_id, unpacked_id


def test_ids_come_back_as_they_were(spark):
    usual = "0f8fad5b-d9cb-469f-a165-70867728950e"
    ids = [usual, usual.upper(), usual + "\n", usual.replace("-", ""), "", " ", "sixteen letters.", "w-gid", "Ω", None]
    rows = spark.createDataFrame([(i,) for i in ids], "gid string").select("gid", packed_id(F.col("gid")).alias("packed"))
    found = rows.select("gid", unpacked_id(F.col("packed")).alias("again"), F.length("packed").alias("size")).collect()
    assert [r.again for r in found] == ids
    assert [r.gid for r in found if r.size == 16] == [usual]
