"""The derived tables of the knowledge base, built lazily from one catalogue.

:class:`KnowledgeBase` wires the operators together: recording groups,
release-group roll-ups and the sixteen typed link tables. Each property is
built on first use and reused by later ones, so a job that needs several
tables runs the grouping once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from harmonia.operators import links, rollup
from harmonia.sources.catalogue import Catalogue


class KnowledgeBase:
    def __init__(self, spark: SparkSession, tables_dir: str, catalogue: Catalogue | None = None):
        self.spark = spark
        self.cat = catalogue or Catalogue(spark, tables_dir)

    # -- grouping ---------------------------------------------------------
    @cached_property
    def seeds(self) -> DataFrame:
        return grouping.recording_work_seeds(self.cat.relationship, self.cat.relation_type, self.cat.composition)

    @cached_property
    def credits(self) -> DataFrame:
        return grouping.credit_rows(self.cat.recording, self.cat.artist_credit_name)

    @cached_property
    def grouping(self) -> grouping.Grouping:
        return grouping.group_recordings(self.seeds, self.credits)

    written_membership: DataFrame | None = None
    written_groups: DataFrame | None = None

    def use_written_groups(self, membership: DataFrame, groups: DataFrame) -> None:
        """Read membership and groups from written tables from now on, which
        cuts the lineage of every later job at the written files."""
        self.written_membership = membership
        self.written_groups = groups

    @property
    def membership(self) -> DataFrame:
        if self.written_membership is not None:
            return self.written_membership
        return self.grouping.membership

    @property
    def recording_groups(self) -> DataFrame:
        if self.written_groups is not None:
            return self.written_groups
        return self.grouping.groups

    @cached_property
    def recording_group_artist(self) -> DataFrame:
        return grouping.recording_group_artist(self.membership, self.credits)

    # -- roll-ups ---------------------------------------------------------
    @cached_property
    def release_group_recording(self) -> DataFrame:
        c = self.cat
        return rollup.release_group_recording(c.recording, c.track, c.release, c.release_group)

    @cached_property
    def release_group_recording_group(self) -> DataFrame:
        c = self.cat
        return rollup.release_group_recording_group(c.recording, c.track, c.release, c.release_group, self.membership)

    @cached_property
    def release_group_artist(self) -> DataFrame:
        return rollup.release_group_artist(self.cat.release_group, self.cat.artist_credit_name)

    # -- typed links ------------------------------------------------------
    def _end_maps(self, table: links.LinkTable, repaired: bool = False) -> links.EndMaps:
        kinds = {m.kind for s in table.sources for m in (s.left_map, s.right_map)}
        needs_groups = bool(kinds & {"recording", "work"})
        membership = None
        if needs_groups:
            membership = self.grouping.membership_repaired if repaired else self.membership
        return links.EndMaps(membership, self.cat.release, self.cat.release_group)

    def end_maps(self) -> links.EndMaps:
        """End maps that serve every link table (membership included)."""
        return links.EndMaps(self.membership, self.cat.release, self.cat.release_group)

    def link_table(self, name: str) -> DataFrame:
        """One of the sixteen link tables by name (without the ``link_`` prefix)."""
        table = links.LINK_TABLES_BY_NAME[name]
        return links.link_table(self.cat.relationship, self.cat.relation_type, table, self._end_maps(table))

    def repaired_link_table(self, name: str) -> DataFrame:
        table = links.REPAIRED_LINK_TABLES[name]
        return links.link_table(self.cat.relationship, self.cat.relation_type, table,
                                self._end_maps(table, repaired=True))

    @cached_property
    def fused_links(self) -> DataFrame:
        """Rows of all sixteen link tables in one frame (left and right as strings)."""
        return links.fused_link_rows(self.cat.relationship, self.cat.relation_type, self.end_maps())

    def link_tables(self) -> dict[str, DataFrame]:
        return {t.name: self.link_table(t.name) for t in links.LINK_TABLES}
