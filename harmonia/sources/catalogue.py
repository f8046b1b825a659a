"""Declared schemas of the raw catalogue export and helpers to read it.

The catalogue is one Parquet file (or folder) per table under one directory.
Every reader here takes that directory as an argument; nothing is hard-wired.
Only the columns a job needs are selected, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, B, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared column names and types of the twelve catalogue tables.
CATALOGUE_SCHEMAS: dict[str, T.StructType] = {
    "area": _schema(("id", L), ("gid", S), ("name", S), ("area_type", S)),
    "relation_type": _schema(
        ("id", I), ("entity_type0", S), ("entity_type1", S), ("name", S),
        ("reverse_phrase", S), ("long_phrase", S),
    ),
    "artist": _schema(
        ("id", L), ("gid", S), ("name", S), ("sort_name", S), ("area", L),
        ("artist_type", I), ("updated_at", TS),
    ),
    "artist_credit_name": _schema(
        ("artist_credit", L), ("position", I), ("artist", L), ("credited_as", S), ("join_phrase", S),
    ),
    "recording": _schema(
        ("id", L), ("gid", S), ("name", S), ("artist_credit", L), ("length_ms", I),
        ("is_video", B), ("updated_at", TS),
    ),
    "composition": _schema(("id", L), ("gid", S), ("name", S), ("work_type", S), ("language", S)),
    "release_group": _schema(("id", L), ("gid", S), ("name", S), ("artist_credit", L), ("primary_type", S)),
    "release": _schema(
        ("id", L), ("gid", S), ("name", S), ("release_group", L), ("status", S), ("country", L),
    ),
    "track": _schema(
        ("id", L), ("recording", L), ("release", L), ("medium_position", I), ("position", I),
        ("name", S), ("length_ms", I),
    ),
    "establishment": _schema(
        ("id", L), ("gid", S), ("kind", S), ("name", S), ("area", L), ("label_code", I),
        ("establishment_type", S),
    ),
    "relationship": _schema(
        ("id", L), ("link_type", I), ("entity0", L), ("entity1", L), ("attribute", S), ("edited_at", TS),
    ),
    "alias": _schema(
        ("id", L), ("entity_type", S), ("entity", L), ("name", S), ("locale", S), ("is_primary", B),
    ),
}

CATALOGUE_TABLES = tuple(CATALOGUE_SCHEMAS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one catalogue table with its declared schema.

    Passing the schema avoids a footer scan for schema inference; column
    selection by the caller is pushed into the Parquet reader.
    """
    return spark.read.schema(CATALOGUE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Catalogue:
    """Lazy accessor for the catalogue tables of one directory.

    ``cat.recording`` returns the DataFrame of ``recording.parquet``; nothing
    is read until an action runs.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name in CATALOGUE_SCHEMAS:
            if name in self.overrides:
                return self.overrides[name]
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)

    def with_tables(self, **frames: DataFrame) -> "Catalogue":
        """A catalogue where the given tables are replaced by DataFrames."""
        return Catalogue(self.spark, self.tables_dir, {**self.overrides, **frames})
