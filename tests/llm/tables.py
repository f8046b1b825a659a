"""Small tables that the tests build."""

from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple], extra: str = ""):
    """Documents of (doc_id, text, lang, source); ``extra`` names one more column, filled with nulls."""
    full = [(i, t, lang, s, None if t is None else len(t)) for i, t, lang, s in rows]
    frame = spark.createDataFrame(full, SCHEMA)
    return frame.selectExpr("*", f"cast(null as string) as {extra}") if extra else frame


def as_tables(frame, folder, name: str = "documents") -> str:
    """Write a frame as one table of a new folder and return the folder."""
    frame.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
