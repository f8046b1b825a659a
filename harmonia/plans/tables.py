"""Jobs over the derived tables, each a function of (spark, tables_dir).

``tables_dir`` is the folder holding one Parquet file per catalogue table.
Each job returns a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.operators import grouping
from harmonia.plans.knowledge import KnowledgeBase


def recording_work_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work each recording is linked to: the seeds of recording grouping."""
    return KnowledgeBase(spark, tables_dir).seeds


def credit_title_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings grouped by credited artist and case-folded title."""
    return grouping.credit_title_groups(KnowledgeBase(spark, tables_dir).credits)


def recording_group_recording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording group membership (recording_id, recording_group, work_id)."""
    return KnowledgeBase(spark, tables_dir).membership


def recording_group_recording_repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership keeping the work id of every work-based group."""
    return KnowledgeBase(spark, tables_dir).grouping.membership_repaired


def recording_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per recording group with its display name."""
    return KnowledgeBase(spark, tables_dir).recording_groups


def recording_group_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited artists of each recording group, repeats kept."""
    return KnowledgeBase(spark, tables_dir).recording_group_artist


def ambiguous_credit_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit groups whose members ended in two or more recording groups."""
    kb = KnowledgeBase(spark, tables_dir)
    return grouping.ambiguous_credit_groups(kb.grouping.members, kb.membership)


def release_group_recording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings on each release group, one row per track."""
    return KnowledgeBase(spark, tables_dir).release_group_recording


def release_group_recording_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording groups contained in each release group."""
    return KnowledgeBase(spark, tables_dir).release_group_recording_group


def release_group_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited artists of each release group, repeats kept."""
    return KnowledgeBase(spark, tables_dir).release_group_artist


def _link(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return KnowledgeBase(spark, tables_dir).link_table(name)

    job.__name__ = f"link_{name}"
    job.__doc__ = f"Group-level typed links of table {name}, one row per (left, right, link_type)."
    return job


link_artist_recording_group = _link("artist_recording_group")
link_artist_release_group = _link("artist_release_group")
link_artist_place = _link("artist_place")
link_recording_group_recording_group = _link("recording_group_recording_group")
link_release_group_release_group = _link("release_group_release_group")
link_artist_artist = _link("artist_artist")
link_area_recording_group = _link("area_recording_group")
link_area_release_group = _link("area_release_group")
link_area_area = _link("area_area")
link_place_recording_group = _link("place_recording_group")
link_place_release_group = _link("place_release_group")
link_place_place = _link("place_place")
link_label_label = _link("label_label")
link_label_recording_group = _link("label_recording_group")
link_label_release_group = _link("label_release_group")
link_artist_label = _link("artist_label")


def link_area_release_group_by_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area to release group links reached through the release."""
    return KnowledgeBase(spark, tables_dir).repaired_link_table("area_release_group_by_release")


def link_recording_group_by_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording group links lifted from work links by work id on both ends."""
    return KnowledgeBase(spark, tables_dir).repaired_link_table("recording_group_by_work")


def link_type_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use of each relation type: rows, distinct ids, distinct pairs, self links."""
    kb = KnowledgeBase(spark, tables_dir)
    rel = kb.cat.relationship.select("id", "link_type", "entity0", "entity1")
    usage = rel.groupBy("link_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.countDistinct("entity0", "entity1").alias("distinct_pairs"),
        F.countDistinct(F.when(F.col("entity0") == F.col("entity1"), F.col("id"))).alias("self_links"),
    )
    vocab = kb.cat.relation_type.select(F.col("id").alias("link_type"), "name", "entity_type0", "entity_type1")
    return vocab.join(usage, "link_type", "left").select(
        "link_type", "name", "entity_type0", "entity_type1",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "distinct_ids", "distinct_pairs", "self_links")],
    )
