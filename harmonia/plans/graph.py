"""Knowledge-graph jobs: entity IRIs, triples, the N-Triples dump and
surface forms, each a function of (spark, tables_dir).

IRIs are formed under ``entity_base`` and properties under
``ontology_base``; both are keyword parameters with public defaults.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.functions.text import forward_property, inverse_property, packed_id, unpacked_id
from harmonia.operators import mapping, ntriples, surface
from harmonia.operators.link_support import TRIPLE, LinkTriples, merged_spans
from harmonia.plans.knowledge import KnowledgeBase
from harmonia.sources.catalogue import Catalogue
from harmonia.storage import saved, scratch_dir

EB = mapping.DEFAULT_ENTITY_BASE
OB = mapping.DEFAULT_ONTOLOGY_BASE


class Graph:
    """Triples of one catalogue, built from a :class:`KnowledgeBase`."""

    def __init__(self, kb: KnowledgeBase, entity_base: str = EB, ontology_base: str = OB):
        self.kb = kb
        self.ob = ontology_base
        c = kb.cat
        self.entities = mapping.Entities(c.artist, c.release_group, kb.recording_groups, c.establishment, c.area,
                                         entity_base)

    def class_types(self) -> DataFrame:
        return mapping.class_type_triples(self.entities).distinct()

    def class_labels(self) -> DataFrame:
        return mapping.class_label_triples(self.entities).distinct()

    def names(self) -> DataFrame:
        return mapping.name_literal_triples(self.entities).distinct()

    def areas(self) -> DataFrame:
        return mapping.area_triples(self.entities, self.ob).distinct()

    def makers(self) -> DataFrame:
        return self._maker_rows().distinct()

    def containment(self) -> DataFrame:
        return mapping.containment_triples(self.entities, self.kb.release_group_recording_group, self.ob)

    def artist_kinds(self) -> DataFrame:
        return mapping.artist_kind_triples(self.entities).distinct()

    def links(self, forward: bool = True, inverse: bool = True) -> DataFrame:
        return self._link_rows(forward, inverse).distinct()

    def all(self) -> DataFrame:
        """Every triple once. Parts can share triples, so they are made distinct together, in one shuffle.

        Containment, more than half of the graph, is distinct by itself, and so are types and names of
        recording groups. They stay out of that shuffle, unless a type of link has a property named like containment.
        """
        singles = self.containment().unionByName(self._group_rows())
        if self.containment_is_apart():
            return self._shared_rows().distinct().unionByName(singles)
        return self._shared_rows().unionByName(singles).distinct()

    def containment_is_apart(self) -> bool:
        """Whether no type of link has a property named like containment."""
        same_name = forward_property(F.col("name")).isin(*mapping.CONTAINMENT) | inverse_property(F.col("reverse_phrase")).isin(*mapping.CONTAINMENT)
        return self.kb.cat.relation_type.filter(same_name).isEmpty()

    def besides_containment(self) -> DataFrame:
        """All other triples, some of them several times."""
        return self._shared_rows().unionByName(self._group_rows())

    def _group_rows(self) -> DataFrame:
        groups = ("recording_group",)
        return mapping.class_type_triples(self.entities, groups).unionByName(mapping.name_literal_triples(self.entities, groups))

    def _shared_rows(self) -> DataFrame:
        kinds = tuple(kind for kind in mapping.CLASS_BY_KIND if kind != "recording_group")
        return reduce(DataFrame.unionByName, [
            mapping.class_type_triples(self.entities, kinds), mapping.class_label_triples(self.entities),
            mapping.name_literal_triples(self.entities, kinds), mapping.area_triples(self.entities, self.ob),
            self._maker_rows(), mapping.artist_kind_triples(self.entities), self._link_rows()])

    def _maker_rows(self) -> DataFrame:
        return mapping.maker_triples(self.entities, self.kb.release_group_artist, self.kb.recording_group_artist)

    def _link_rows(self, forward: bool = True, inverse: bool = True) -> DataFrame:
        """Triples of all links. Ids meet the IRIs of both ends directly, so that no names of groups are moved to find them."""
        c = self.kb.cat
        found = LinkTriples(c.relation_type, self.kb.end_maps(), self.entities, self.ob).triples(
            c.relationship.select("link_type", "entity0", "entity1"), forward=forward, inverse=inverse)
        return found.select(*mapping.triple(F.col("subject"), F.col("predicate"), F.col("object")))


def _graph(spark: SparkSession, tables_dir: str, entity_base: str = EB, ontology_base: str = OB) -> Graph:
    return Graph(KnowledgeBase(spark, tables_dir), entity_base, ontology_base)


def entity_uri_map(spark: SparkSession, tables_dir: str, entity_base: str = EB) -> DataFrame:
    """Every entity of the six classes with its IRI."""
    return _graph(spark, tables_dir, entity_base).entities.uri_map()


def class_type_triples(spark: SparkSession, tables_dir: str, entity_base: str = EB) -> DataFrame:
    """rdf:type triple of every entity."""
    return _graph(spark, tables_dir, entity_base).class_types()


def class_label_triples(spark: SparkSession, tables_dir: str, entity_base: str = EB) -> DataFrame:
    """English rdfs:label of every class that has entities."""
    return _graph(spark, tables_dir, entity_base).class_labels()


def name_literal_triples(spark: SparkSession, tables_dir: str, entity_base: str = EB) -> DataFrame:
    """rdfs:label literal with the name of every entity."""
    return _graph(spark, tables_dir, entity_base).names()


def area_triples(spark: SparkSession, tables_dir: str, entity_base: str = EB, ontology_base: str = OB) -> DataFrame:
    """Artists, places and labels linked to their area."""
    return _graph(spark, tables_dir, entity_base, ontology_base).areas()


def maker_triples(spark: SparkSession, tables_dir: str, entity_base: str = EB) -> DataFrame:
    """foaf:maker from release groups and recording groups to credited artists."""
    return _graph(spark, tables_dir, entity_base).makers()


def containment_triples(spark: SparkSession, tables_dir: str, entity_base: str = EB,
                        ontology_base: str = OB) -> DataFrame:
    """Recording groups contained in release groups, both directions."""
    return _graph(spark, tables_dir, entity_base, ontology_base).containment()


def artist_kind_triples(spark: SparkSession, tables_dir: str, entity_base: str = EB) -> DataFrame:
    """Persons and groups among artists as extra rdf:type triples."""
    return _graph(spark, tables_dir, entity_base).artist_kinds()


def link_triples(spark: SparkSession, tables_dir: str, entity_base: str = EB, ontology_base: str = OB) -> DataFrame:
    """One triple per typed group-level link, forward direction."""
    return _graph(spark, tables_dir, entity_base, ontology_base).links(forward=True, inverse=False)


def inverse_link_triples(spark: SparkSession, tables_dir: str, entity_base: str = EB,
                         ontology_base: str = OB) -> DataFrame:
    """Inverse triple per typed link whose type has a reverse phrase."""
    return _graph(spark, tables_dir, entity_base, ontology_base).links(forward=False, inverse=True)


def graph_triples(spark: SparkSession, tables_dir: str, entity_base: str = EB, ontology_base: str = OB) -> DataFrame:
    """The whole knowledge graph as a set of triples."""
    return _graph(spark, tables_dir, entity_base, ontology_base).all()


def bridge_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward and inverse property spec of every link type in the link tables."""
    return mapping.bridge_spec(KnowledgeBase(spark, tables_dir).fused_links)


def export_ntriples_lines(spark: SparkSession, tables_dir: str, entity_base: str = EB,
                          ontology_base: str = OB) -> DataFrame:
    """The graph as distinct N-Triples lines (column ``value``)."""
    return ntriples.triple_lines(graph_triples(spark, tables_dir, entity_base, ontology_base))


def export_ntriples_dump(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         entity_base: str = EB, ontology_base: str = OB) -> DataFrame:
    """Write the N-Triples dump to ``output_dir`` and return the written lines.

    Without ``output_dir`` the dump goes to a new folder under the session's
    checkpoint directory.
    """
    output_dir = output_dir or scratch_dir(spark, "ntriples")
    ntriples.write_ntriples(export_ntriples_lines(spark, tables_dir, entity_base, ontology_base), output_dir)
    return spark.read.text(output_dir)


ALBUM_PAIR = ("release_group", "recording_group")


def _in_one_state(old: DataFrame, new: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """Rows that only one of two frames has, once, with their change; all rows of a ``dealt_by`` value meet in one task."""
    both = old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    both = both.repartition(*dealt_by) if dealt_by else both
    return both.groupBy(*old.columns).agg(F.min("new").alias("new"), F.max("new").alias("last")).filter("new = last").withColumn(
        "change", F.when(F.col("new"), "added").otherwise("removed")).drop("new", "last")


def publish_graph_changes(spark: SparkSession, old: Catalogue, new: Catalogue, output_dir: str | None = None,
                          entity_base: str = EB, ontology_base: str = OB) -> DataFrame:
    """Triples that only one of two catalogue states gives, so that users can update a dump.

    Writes the N-Triples lines to ``added`` and ``removed`` under ``output_dir``
    (default: a scratch folder), replacing earlier ones, and returns the triples
    with their change. Containment, most of both graphs, is compared by the packed ids of its pairs.
    """
    before, after = (Graph(KnowledgeBase(spark, "", catalogue), entity_base, ontology_base) for catalogue in (old, new))
    if before.containment_is_apart() and after.containment_is_apart():
        pairs = _in_one_state(*[graph.kb.release_group_recording_group.filter("recording_group is not null").select(
            *[packed_id(F.col(c)).alias(c) for c in ALBUM_PAIR]) for graph in (before, after)], ALBUM_PAIR[:1])
        pairs = pairs.select("change", *[unpacked_id(F.col(c)).alias(c) for c in ALBUM_PAIR])
        contained = [mapping.containment_triples(after.entities, pairs.filter(F.col("change") == change), ontology_base).withColumn("change", F.lit(change))
                     for change in ("added", "removed")]
        changes = reduce(DataFrame.unionByName, contained, _in_one_state(before.besides_containment(), after.besides_containment()))
    else:
        changes = _in_one_state(before.all(), after.all())
    changes = saved(changes.select("change", *mapping.TRIPLE_COLUMNS), "graph-changes")
    out = (output_dir or scratch_dir(spark, "published-changes")).rstrip("/")
    for change in ("added", "removed"):
        lines = ntriples.triple_lines(changes.filter(F.col("change") == change).drop("change"))
        ntriples.write_ntriples(lines, f"{out}/{change}")
    return changes


def single_link_triples(spark: SparkSession, tables_dir: str, ontology_base: str = OB) -> LinkTriples:
    """The triples of single links, with recording groups and entities of the whole catalogue."""
    graph = _graph(spark, tables_dir, ontology_base=ontology_base)
    return LinkTriples(graph.kb.cat.relation_type, graph.kb.end_maps(), graph.entities, ontology_base)


def graph_link_history(spark: SparkSession, tables_dir: str, links: DataFrame) -> DataFrame:
    """When each typed link of the graph held: one row per triple and unbroken span.

    ``links`` says from when until when each link stood (link_type, entity0, entity1,
    valid_from, valid_to; no ``valid_to`` if it still stands). The graph as of a moment is
    every row that began by then and has no end or a later one.
    """
    spans = ("valid_from", "valid_to")
    links = links.select("link_type", "entity0", "entity1", *spans).distinct()
    return merged_spans(single_link_triples(spark, tables_dir).triples(links, spans), TRIPLE)


def limited_ntriples_dump(spark: SparkSession, tables_dir: str, per_predicate: int = 1000) -> DataFrame:
    """Bounded dump for inspection: at most ``per_predicate`` lines per predicate."""
    return ntriples.limited_ntriples(export_ntriples_lines(spark, tables_dir), per_predicate)


# ---------------------------------------------------------------------------
# Surface forms


def _with_lines(forms: DataFrame, output_dir: str | None) -> DataFrame:
    """Write one tab-separated line per entity to ``output_dir`` (default: a scratch folder); return the rows."""
    forms = saved(forms, "surface-rows")
    surface.surface_lines(forms).write.mode("overwrite").text(output_dir or scratch_dir(forms.sparkSession, "surface-lines"))
    return forms


def artist_surface_forms(spark: SparkSession, tables_dir: str, entity_base: str = EB,
                         output_dir: str | None = None) -> DataFrame:
    """Aliases and name of every artist; also written as tab-separated lines."""
    kb = KnowledgeBase(spark, tables_dir)
    return _with_lines(surface.artist_surface_forms(kb.cat.artist, kb.cat.alias, entity_base), output_dir)


def recording_group_surface_forms(spark: SparkSession, tables_dir: str, entity_base: str = EB,
                                  output_dir: str | None = None) -> DataFrame:
    """Alias and recording names of every recording group; also written as tab-separated lines."""
    kb = KnowledgeBase(spark, tables_dir)
    return _with_lines(surface.recording_group_surface_forms(kb.recording_groups, kb.membership, kb.cat.recording,
                                                 kb.cat.alias, entity_base), output_dir)


def release_group_surface_forms(spark: SparkSession, tables_dir: str, entity_base: str = EB,
                                output_dir: str | None = None) -> DataFrame:
    """Aliases and name of every release group, release aliases matched by release group id; also written as tab-separated lines."""
    kb = KnowledgeBase(spark, tables_dir)
    return _with_lines(surface.release_group_surface_forms(kb.cat.release_group, kb.cat.alias, None, entity_base), output_dir)


def release_group_surface_forms_by_release(spark: SparkSession, tables_dir: str, entity_base: str = EB) -> DataFrame:
    """Release-group surface forms with release aliases reached through the release."""
    kb = KnowledgeBase(spark, tables_dir)
    return surface.release_group_surface_forms(kb.cat.release_group, kb.cat.alias, kb.cat.release, entity_base)


def entity_surface_forms(kb: KnowledgeBase, entity_base: str = EB) -> DataFrame:
    """Surface forms of artists, recording groups and release groups with their kind."""
    c = kb.cat
    parts = [
        surface.artist_surface_forms(c.artist, c.alias, entity_base).withColumn("kind", F.lit("artist")),
        surface.recording_group_surface_forms(kb.recording_groups, kb.membership, c.recording, c.alias,
                                              entity_base).withColumn("kind", F.lit("recording_group")),
        surface.release_group_surface_forms(c.release_group, c.alias, None, entity_base)
        .withColumn("kind", F.lit("release_group")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("kind", "uri", "surfaces")


def surface_form_lines(spark: SparkSession, tables_dir: str, entity_base: str = EB,
                       output_dir: str | None = None) -> DataFrame:
    """Tab-separated surface-form lines of all entities, written as text files to ``output_dir``."""
    return surface.surface_lines(_with_lines(entity_surface_forms(KnowledgeBase(spark, tables_dir), entity_base), output_dir))


def surface_form_index(spark: SparkSession, tables_dir: str, entity_base: str = EB) -> DataFrame:
    """Case-folded surface string to entity IRI dictionary."""
    return surface.surface_index(entity_surface_forms(KnowledgeBase(spark, tables_dir), entity_base))


def surface_form_ambiguity(spark: SparkSession, tables_dir: str, entity_base: str = EB) -> DataFrame:
    """Surface strings shared by several entities."""
    return surface.surface_ambiguity(surface_form_index(spark, tables_dir, entity_base))


def label_forms_from_dump(spark: SparkSession, dump_dir: str, output_dir: str | None = None) -> DataFrame:
    """Area and place labels read back from an N-Triples dump folder, written as two outputs, one per kind."""
    forms = saved(ntriples.label_forms(spark.read.text(dump_dir)), "label-rows")
    ntriples.write_label_forms(forms, output_dir or scratch_dir(spark, "labels"))
    return forms


def extract_surface_forms(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          entity_base: str = EB, ontology_base: str = OB) -> DataFrame:
    """Write all surface forms and the area and place labels read back from the dump.

    Writes under ``output_dir``: ``ntriples/`` (the dump), ``surface_forms/``
    (one tab-separated line per entity) and ``labels/kind=area``,
    ``labels/kind=place`` (uri tab text). Returns (kind, uri, surfaces).
    """
    kb = KnowledgeBase(spark, tables_dir)
    out = (output_dir or scratch_dir(spark, "surface-forms")).rstrip("/")
    graph = Graph(kb, entity_base, ontology_base)
    ntriples.write_ntriples(ntriples.triple_lines(graph.all()), f"{out}/ntriples")
    labels = ntriples.label_forms(spark.read.text(f"{out}/ntriples"))
    ntriples.write_label_forms(labels, f"{out}/labels")
    forms = _with_lines(entity_surface_forms(kb, entity_base), f"{out}/surface_forms")
    label_rows = spark.read.text(f"{out}/labels").select(
        "kind",
        F.substring_index("value", "\t", 1).alias("uri"),
        F.array(F.expr("substring(value, length(substring_index(value, '\t', 1)) + 2)")).alias("surfaces"))
    return forms.unionByName(label_rows.select("kind", "uri", "surfaces"))


def surface_form_collisions_by_kind(spark: SparkSession, tables_dir: str, entity_base: str = EB) -> DataFrame:
    """Surface strings shared by entities of different kinds, with entities per kind."""
    return surface.surface_collisions_by_kind(surface_form_index(spark, tables_dir, entity_base))
