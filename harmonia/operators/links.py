"""Typed links and their roll-up to group level.

A typed link is a ``relationship`` row whose ``link_type`` names a
``relation_type`` row with the wanted pair of entity kinds. Group-level link
tables map each end of such links to the entity the knowledge base keeps
(a recording to its recording groups, a release to its release group) and
keep one row per (left, right, link_type).

Every link table is described by a :class:`LinkTable` spec: its columns and
one :class:`LinkSource` per kind pair that feeds it. One generic function
builds any of them, so the sixteen tables share one code path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_COLUMNS = ("link_type", "link_label", "reverse_link")


def link_vocabulary(relation_type: DataFrame) -> DataFrame:
    """Relation types with the names used in link tables.

    The vocabulary is a small dimension table; Spark broadcasts it when its
    size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
    back to a shuffle join otherwise.
    """
    return relation_type.select(
        F.col("id").alias("link_type"),
        "entity_type0",
        "entity_type1",
        F.col("name").alias("link_label"),
        F.col("reverse_phrase").alias("reverse_link"),
    )


def typed_links(relationship: DataFrame, relation_type: DataFrame, kind0: str, kind1: str) -> DataFrame:
    """All relationship rows of types linking ``kind0`` to ``kind1``.

    Repeated rows are kept. Returns entity0, entity1, link_type, link_label,
    reverse_link. The kind filter applies to the vocabulary, so the large
    relationship scan reads only five columns and joins on ``link_type``.
    """
    vocab = link_vocabulary(relation_type).filter(
        (F.col("entity_type0") == kind0) & (F.col("entity_type1") == kind1)
    ).drop("entity_type0", "entity_type1")
    rel = relationship.select("link_type", "entity0", "entity1")
    return rel.join(vocab, "link_type").select("entity0", "entity1", *LINK_COLUMNS)


# ---------------------------------------------------------------------------
# End mappings: how an end of a typed link becomes a column of a link table.


@dataclass(frozen=True)
class EndMap:
    """Maps an entity id column to zero or more output values.

    ``kind`` is one of: ``"id"`` (the value as it is), ``"recording"`` (groups
    of a recording), ``"work"`` (groups holding that work id),
    ``"release_group"`` (gid of the release group with that id) and
    ``"release"`` (gid of the release group of that release).
    """

    kind: str


AS_IS = EndMap("id")
BY_RECORDING = EndMap("recording")
BY_WORK = EndMap("work")
BY_RELEASE_GROUP = EndMap("release_group")
BY_RELEASE = EndMap("release")


@dataclass(frozen=True)
class LinkSource:
    kind0: str
    kind1: str
    left: str  # "entity0" or "entity1": which end becomes the left column
    left_map: EndMap
    right_map: EndMap


@dataclass(frozen=True)
class LinkTable:
    name: str
    left_col: str
    right_col: str
    left_class: str
    right_class: str
    sources: tuple[LinkSource, ...]
    drop_self: bool = False


def _src(kind0, kind1, left_map=AS_IS, right_map=AS_IS, swapped=False):
    return LinkSource(kind0, kind1, "entity1" if swapped else "entity0", left_map, right_map)


# The sixteen group-level link tables. A swapped source takes its left column
# from entity1 and its right column from entity0.
LINK_TABLES: tuple[LinkTable, ...] = (
    LinkTable("artist_recording_group", "artist_id", "recording_group", "Artist", "RecordingGroup", (
        _src("artist", "recording", right_map=BY_RECORDING),
        _src("artist", "work", right_map=BY_WORK),
    )),
    LinkTable("artist_release_group", "artist_id", "release_group", "Artist", "ReleaseGroup", (
        _src("artist", "release_group", right_map=BY_RELEASE_GROUP),
        _src("artist", "release", right_map=BY_RELEASE),
    )),
    LinkTable("artist_place", "artist_id", "place_id", "Artist", "Place", (_src("artist", "place"),)),
    LinkTable("recording_group_recording_group", "recording_group", "recording_group2",
              "RecordingGroup", "RecordingGroup", (
                  _src("recording", "recording", BY_RECORDING, BY_RECORDING, swapped=True),
                  # work links compare entity0 with recording ids: the default table definition
                  _src("work", "work", BY_WORK, BY_RECORDING, swapped=True),
              ), drop_self=True),
    LinkTable("release_group_release_group", "release_group", "release_group2",
              "ReleaseGroup", "ReleaseGroup", (
                  _src("release", "release", BY_RELEASE, BY_RELEASE, swapped=True),
              ), drop_self=True),
    LinkTable("artist_artist", "artist", "artist2", "Artist", "Artist", (_src("artist", "artist"),)),
    LinkTable("area_recording_group", "area_id", "recording_group", "Area", "RecordingGroup", (
        _src("area", "recording", right_map=BY_RECORDING),
        _src("area", "work", right_map=BY_WORK),
    )),
    # area-release links compare the release id with release group ids: the default table definition
    LinkTable("area_release_group", "area_id", "release_group", "Area", "ReleaseGroup", (
        _src("area", "release", right_map=BY_RELEASE_GROUP),
    )),
    LinkTable("area_area", "area_id", "area_id2", "Area", "Area", (_src("area", "area"),)),
    LinkTable("place_recording_group", "place_id", "recording_group", "Place", "RecordingGroup", (
        _src("place", "recording", right_map=BY_RECORDING),
        _src("place", "work", right_map=BY_WORK),
    )),
    LinkTable("place_release_group", "place_id", "release_group", "Place", "ReleaseGroup", (
        _src("place", "release", right_map=BY_RELEASE),
    )),
    LinkTable("place_place", "place_id", "place_id2", "Place", "Place", (_src("place", "place"),)),
    LinkTable("label_label", "label_id", "label_id2", "Label", "Label", (_src("label", "label"),)),
    LinkTable("label_recording_group", "label_id", "recording_group", "Label", "RecordingGroup", (
        _src("label", "recording", right_map=BY_RECORDING),
        _src("label", "work", right_map=BY_WORK),
    )),
    LinkTable("label_release_group", "label_id", "release_group", "Label", "ReleaseGroup", (
        _src("label", "release", right_map=BY_RELEASE),
    )),
    LinkTable("artist_label", "artist_id", "label_id", "Artist", "Label", (_src("artist", "label"),)),
)

LINK_TABLES_BY_NAME = {t.name: t for t in LINK_TABLES}

# Variants that reach the release group through the release, and lift work
# links by work id on both ends.
REPAIRED_LINK_TABLES = {
    "area_release_group_by_release": LinkTable(
        "area_release_group", "area_id", "release_group", "Area", "ReleaseGroup",
        (_src("area", "release", right_map=BY_RELEASE),)),
    "recording_group_by_work": LinkTable(
        "recording_group_recording_group", "recording_group", "recording_group2",
        "RecordingGroup", "RecordingGroup",
        (_src("work", "work", BY_WORK, BY_WORK, swapped=True),), drop_self=True),
}


class EndMaps:
    """Lookup frames that map link ends, built once and shared by all tables.

    ``recording_groups`` is the recording-group membership
    (recording_id, recording_group, work_id).
    """

    def __init__(self, recording_groups: DataFrame | None, release: DataFrame | None,
                 release_group: DataFrame | None):
        self.recording_groups = recording_groups
        self.release = release
        self.release_group = release_group

    def frame(self, end: EndMap) -> DataFrame | None:
        """(key, value) frame for an end mapping, or None for identity."""
        if end.kind == "id":
            return None
        if end.kind == "recording":
            return self.recording_groups.select(F.col("recording_id").alias("key"),
                                                F.col("recording_group").cast("string").alias("value"))
        if end.kind == "work":
            # a work has a row per recording; one per group keeps links from multiplying
            return self.recording_groups.filter(F.col("work_id").isNotNull()).select(
                F.col("work_id").alias("key"), F.col("recording_group").cast("string").alias("value")).distinct()
        if end.kind == "release_group":
            return self.release_group.select(F.col("id").alias("key"), F.col("gid").alias("value"))
        if end.kind == "release":
            rg = self.release_group.select(F.col("id").alias("rg_id"), F.col("gid").alias("value"))
            return (self.release.select(F.col("id").alias("key"), F.col("release_group").alias("rg_id"))
                    .join(rg, "rg_id").select("key", "value"))
        raise ValueError(end.kind)


def _map_end(links: DataFrame, column: str, end: EndMap, maps: EndMaps, out: str) -> DataFrame:
    lookup = maps.frame(end)
    if lookup is None:
        return links.withColumnRenamed(column, out)
    lookup = lookup.withColumnRenamed("key", column).withColumnRenamed("value", out)
    return links.join(lookup, column).drop(column)


def roll_up_source(typed: DataFrame, source: LinkSource, table: LinkTable, maps: EndMaps) -> DataFrame:
    """Rows of one source of a link table, before deduplication."""
    right = "entity1" if source.left == "entity0" else "entity0"
    df = typed.select(F.col(source.left).alias("_l"), F.col(right).alias("_r"), *LINK_COLUMNS)
    df = _map_end(df, "_l", source.left_map, maps, table.left_col)
    df = _map_end(df, "_r", source.right_map, maps, table.right_col)
    return df.select(table.left_col, table.right_col, *LINK_COLUMNS)


def link_table(relationship: DataFrame, relation_type: DataFrame, table: LinkTable, maps: EndMaps) -> DataFrame:
    """Build one deduplicated group-level link table.

    All sources are unioned first and deduplicated once on
    (left, right, link_type); label and phrase depend on link_type alone, so
    any surviving row is the same. The dedup is a hash aggregate with a
    map-side partial step, so repeated links collapse before the shuffle.
    """
    parts = [
        roll_up_source(typed_links(relationship, relation_type, s.kind0, s.kind1), s, table, maps)
        for s in table.sources
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    if table.drop_self:
        rows = rows.filter(F.col(table.left_col) != F.col(table.right_col))
    return rows.dropDuplicates([table.left_col, table.right_col, "link_type"])


# ---------------------------------------------------------------------------
# All link tables in one pass


def _end_lookup(maps: EndMaps) -> DataFrame:
    """(map_kind, key, value) for every non-identity end mapping, in one frame."""
    parts = []
    for kind in ("recording", "work", "release_group", "release"):
        frame = maps.frame(EndMap(kind))
        if frame is not None:
            parts.append(frame.select(F.lit(kind).alias("map_kind"), "key", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lookup_end(rows: DataFrame, key: str, map_col: str, lookup: DataFrame, out: str) -> DataFrame:
    lk = lookup.select(F.col("map_kind").alias(map_col), F.col("key").alias(key), F.col("value").alias(out))
    return rows.join(lk, [map_col, key])


def _keep_end(rows: DataFrame, key: str, out: str) -> DataFrame:
    return rows.withColumn(out, F.col(key).cast("string"))


def link_source_spec(spark, tables: tuple[LinkTable, ...] = LINK_TABLES) -> DataFrame:
    """One row per (table, source): a constant frame of fixed size."""
    rows = [(t.name, s.kind0, s.kind1, s.left == "entity1", s.left_map.kind, s.right_map.kind, t.drop_self,
             t.left_class, t.right_class)
            for t in tables for s in t.sources]
    return spark.createDataFrame(rows, "link_table string, entity_type0 string, entity_type1 string, "
                                       "swapped boolean, left_map string, right_map string, drop_self boolean, "
                                       "left_class string, right_class string")


def fused_link_rows(relationship: DataFrame, relation_type: DataFrame, maps: EndMaps,
                    tables: tuple[LinkTable, ...] = LINK_TABLES) -> DataFrame:
    """Rows of all given link tables from one plan over the relationships.

    Columns: link_table, left, right (as strings), link_type, link_label,
    reverse_link, left_class, right_class; deduplicated per table on
    (left, right, link_type).

    The relationship scan joins the vocabulary and a small constant spec of
    table sources, then every end is mapped by one join against a single
    lookup frame of all end mappings, instead of one join chain per table.
    The spec has one row per source, so broadcasting it is bounded.

    Rows are split by whether each end is kept as it is (artist, area,
    place, label ids) or mapped, one branch per combination the specs use
    (three for the sixteen tables). Kept ends bypass the lookup join, so
    their rows are never shuffled for it; the price is one read of the
    three-column relationship scan per branch, which costs far less than
    shuffling rows that need no lookup.
    """
    spec = link_source_spec(relationship.sparkSession, tables)
    vocab = link_vocabulary(relation_type)
    typed = (relationship.select("link_type", "entity0", "entity1").join(vocab, "link_type")
             .join(F.broadcast(spec), ["entity_type0", "entity_type1"]))
    typed = typed.select(
        "link_table", "left_map", "right_map", "drop_self", "left_class", "right_class", *LINK_COLUMNS,
        F.when(F.col("swapped"), F.col("entity1")).otherwise(F.col("entity0")).alias("lk"),
        F.when(F.col("swapped"), F.col("entity0")).otherwise(F.col("entity1")).alias("rk"),
    )
    lookup = _end_lookup(maps)
    # One branch per combination of kept and mapped ends that the specs use;
    # every row takes exactly the lookup joins its ends need.
    combos = sorted({(s.left_map.kind == "id", s.right_map.kind == "id") for t in tables for s in t.sources})
    branches = []
    for left_kept, right_kept in combos:
        part = typed.filter((F.col("left_map") == "id") == F.lit(left_kept))
        part = part.filter((F.col("right_map") == "id") == F.lit(right_kept))
        part = _keep_end(part, "lk", "left") if left_kept else _lookup_end(part, "lk", "left_map", lookup, "left")
        part = _keep_end(part, "rk", "right") if right_kept else _lookup_end(part, "rk", "right_map", lookup, "right")
        branches.append(part.select("link_table", "left", "right", *LINK_COLUMNS, "drop_self",
                                    "left_class", "right_class"))
    rows = branches[0]
    for b in branches[1:]:
        rows = rows.unionByName(b)
    rows = rows.filter(~F.col("drop_self") | (F.col("left") != F.col("right")))
    return rows.dropDuplicates(["link_table", "left", "right", "link_type"]).select(
        "link_table", "left", "right", *LINK_COLUMNS, "left_class", "right_class")


def _end_type(table: LinkTable, side: str) -> str:
    """Type of a link table column: ids mapped as they are stay bigint, mapped ends are strings."""
    kinds = {(s.left_map if side == "left" else s.right_map).kind for s in table.sources}
    return "bigint" if kinds == {"id"} else "string"


def link_table_from_fused(fused: DataFrame, table: LinkTable) -> DataFrame:
    """One link table cut from fused link rows, with its own column names and types.

    A filter on ``link_table`` prunes to that table's partition when the
    fused rows were written partitioned by ``link_table``.
    """
    rows = fused.filter(F.col("link_table") == table.name)
    return rows.select(
        F.col("left").cast(_end_type(table, "left")).alias(table.left_col),
        F.col("right").cast(_end_type(table, "right")).alias(table.right_col),
        *LINK_COLUMNS,
    )
