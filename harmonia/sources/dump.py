r"""Tab-separated catalogue dumps: one line per row, no header.

Format: fields separated by TAB; NULL written as ``\N``; inside text a
backslash, TAB, line feed and carriage return are written as ``\\``,
``\t``, ``\n`` and ``\r``; timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in
UTC; booleans as ``t`` and ``f``. Since no raw TAB or line break occurs
inside a field, every physical line is one row and the files split freely
across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.functions.text import unescape_backslashes

NULL_MARKER = r"\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DUMP_ESCAPES = {"t": "\t", "n": "\n", "r": "\r"}


def _escape_text(c: Column) -> Column:
    out = F.regexp_replace(c, r"\\", r"\\\\")
    out = F.regexp_replace(out, "\t", r"\\t")
    out = F.regexp_replace(out, "\n", r"\\n")
    return F.regexp_replace(out, "\r", r"\\r")


def _render(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        text = _escape_text(c)
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("t")).otherwise(F.lit("f"))
    elif isinstance(dtype, T.TimestampType):
        seconds = (F.unix_micros(c).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        text = F.date_format(epoch + F.make_dt_interval(secs=seconds), TIMESTAMP_FORMAT)
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit(NULL_MARKER)).otherwise(text)


def to_dump_lines(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Render rows as dump lines (column ``value``)."""
    return df.select(F.concat_ws("\t", *[_render(F.col(f.name), f.dataType) for f in schema.fields])
                     .alias("value"))


def write_dump(df: DataFrame, schema: T.StructType, path: str) -> None:
    to_dump_lines(df, schema).write.mode("overwrite").text(path)


def _parse(field: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        value = unescape_backslashes(field, DUMP_ESCAPES)
    elif isinstance(dtype, T.BooleanType):
        value = F.when(field == "t", F.lit(True)).when(field == "f", F.lit(False)).otherwise(
            F.raise_error(F.concat(F.lit("bad boolean: "), field)).cast("boolean"))
    elif isinstance(dtype, T.TimestampType):
        value = F.to_timestamp(F.concat(field, F.lit("+00:00")), f"{TIMESTAMP_FORMAT}xxx")
    else:
        value = field.cast(dtype)
    return F.when(field == NULL_MARKER, F.lit(None).cast(dtype)).otherwise(value)


def parse_dump_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse dump lines into rows of ``schema``; a line with the wrong number
    of fields fails the job."""
    n = len(schema.fields)
    parts = F.split(F.col("value"), "\t", -1)
    checked = lines.select(
        F.when(F.size(parts) == n, parts).otherwise(
            F.raise_error(F.concat(F.lit(f"expected {n} fields: "), F.col("value"))).cast("array<string>")
        ).alias("f"))
    return checked.select(*[_parse(F.col("f")[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def read_dump(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return parse_dump_lines(spark.read.text(path), schema)
