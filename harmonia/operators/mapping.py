"""Mapping of the knowledge-base tables to RDF triples.

Class maps and property bridges are plain spec rows (dataclasses) rather
than a mapping language: each class map says how an entity IRI is formed
and which class it has; each bridge is one projection or join.

Triples are rows (subject, predicate, object, object_kind, datatype, lang);
IRIs carry no angle brackets. The functions that make triples can give one several
times: a graph is a set, and its builder makes all of its parts distinct in one shuffle.

Typed links are mapped with a fused bridge: instead of one filtered join per
link type, the rows of all link tables come from one pass and the property
name is derived from each row's own label and reverse phrase; forward and
inverse triples come out of the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions.text import forward_property, inverse_property

# Vocabulary namespaces.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
XSD = "http://www.w3.org/2001/XMLSchema#"
FOAF = "http://xmlns.com/foaf/0.1/"
MO = "http://purl.org/ontology/mo/"
GEO = "http://www.w3.org/2003/01/geo/wgs84_pos#"

RDF_TYPE = RDF + "type"
RDFS_LABEL = RDFS + "label"
XSD_STRING = XSD + "string"

DEFAULT_ENTITY_BASE = "http://catalogue.example/"
DEFAULT_ONTOLOGY_BASE = "http://catalogue.example/ontology/"

CONTAINMENT = ("contains", "contained_in")
TRIPLE_COLUMNS = ("subject", "predicate", "object", "object_kind", "datatype", "lang")


@dataclass(frozen=True)
class ClassMap:
    kind: str            # entity kind, also the value of entity_uri_map.kind
    class_name: str      # name used by link table specs
    path: str            # IRI path segment after the entity base
    rdf_class: str       # class IRI of the type triple
    label: str           # class definition label (English)
    name_datatype: str | None  # datatype of the name literal


# The six entity classes: IRI path, RDF class, class label and name datatype.
CLASS_MAPS: tuple[ClassMap, ...] = (
    ClassMap("artist", "Artist", "artist/", MO + "MusicArtist", "Music Artist", None),
    ClassMap("release_group", "ReleaseGroup", "release-group/", MO + "SignalGroup", "Signal Group", XSD_STRING),
    ClassMap("recording_group", "RecordingGroup", "work/", MO + "MusicalWork", "MusicalWork", XSD_STRING),
    ClassMap("place", "Place", "place/", GEO + "SpatialThing", "SpatialThing", XSD_STRING),
    ClassMap("area", "Area", "area/", GEO + "SpatialThing", "SpatialThing", XSD_STRING),
    ClassMap("label", "Label", "label/", MO + "Label", "Label", XSD_STRING),
)
CLASS_BY_KIND = {c.kind: c for c in CLASS_MAPS}
CLASS_BY_NAME = {c.class_name: c for c in CLASS_MAPS}


def triple(subject: Column, predicate: Column, obj: Column, kind: str = "iri",
           datatype: str | None = None, lang: str | None = None) -> list[Column]:
    return [
        subject.alias("subject"), predicate.alias("predicate"), obj.alias("object"),
        F.lit(kind).alias("object_kind"),
        F.lit(datatype).cast("string").alias("datatype"),
        F.lit(lang).cast("string").alias("lang"),
    ]


def entity_iri(base: str, kind: str, key: Column) -> Column:
    return F.concat(F.lit(base + CLASS_BY_KIND[kind].path), key.cast("string"))


class Entities:
    """Entity frames of the six classes, with IRIs under ``entity_base``.

    Each frame has: link_key (the value link tables and roll-ups hold for the
    entity, typed as they hold it), entity_key (the text used in the IRI),
    uri and name.
    """

    def __init__(self, artist: DataFrame, release_group: DataFrame, recording_groups: DataFrame,
                 establishment: DataFrame, area: DataFrame, entity_base: str = DEFAULT_ENTITY_BASE):
        self.base = entity_base
        self.artist_rows = artist
        self.establishment_rows = establishment
        self.area_rows = area
        self._frames = {
            "artist": artist.select(F.col("id").alias("link_key"), F.col("gid").alias("entity_key"), "name"),
            "release_group": release_group.select(F.col("gid").alias("link_key"), F.col("gid").alias("entity_key"),
                                                  "name"),
            "recording_group": recording_groups.select(F.col("recording_group").alias("link_key"),
                                                       F.col("recording_group").alias("entity_key"), "name"),
            "place": self._establishments("place"),
            "label": self._establishments("label"),
            "area": area.select(F.col("id").alias("link_key"), F.col("id").cast("string").alias("entity_key"), "name"),
        }

    def _establishments(self, kind: str) -> DataFrame:
        return self.establishment_rows.filter(F.col("kind") == kind).select(
            F.col("id").alias("link_key"), F.col("id").cast("string").alias("entity_key"), "name")

    def frame(self, kind: str) -> DataFrame:
        df = self._frames[kind]
        return df.withColumn("uri", entity_iri(self.base, kind, F.col("entity_key")))

    def lookup(self, kind: str, key_name: str, uri_name: str) -> DataFrame:
        """(key, uri) lookup frame of one class, one row per distinct key."""
        return self.frame(kind).select(F.col("link_key").alias(key_name), F.col("uri").alias(uri_name)).distinct()

    def uri_map(self) -> DataFrame:
        parts = [self.frame(c.kind).select(F.lit(c.kind).alias("kind"), "entity_key", "uri") for c in CLASS_MAPS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.distinct()


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def class_type_triples(ents: Entities, kinds: tuple[str, ...] = tuple(CLASS_BY_KIND)) -> DataFrame:
    return _union([
        ents.frame(c.kind).select(*triple(F.col("uri"), F.lit(RDF_TYPE), F.lit(c.rdf_class)))
        for c in CLASS_MAPS if c.kind in kinds
    ])


def class_label_triples(ents: Entities) -> DataFrame:
    """Label of each class IRI that has at least one entity, in English."""
    parts = [
        ents.frame(c.kind).select(F.lit(c.rdf_class).alias("cls")).limit(1)
        .select(*triple(F.col("cls"), F.lit(RDFS_LABEL), F.lit(c.label), "literal", None, "en"))
        for c in CLASS_MAPS
    ]
    return _union(parts)


def name_literal_triples(ents: Entities, kinds: tuple[str, ...] = tuple(CLASS_BY_KIND)) -> DataFrame:
    return _union([
        ents.frame(c.kind).filter(F.col("name").isNotNull())
        .select(*triple(F.col("uri"), F.lit(RDFS_LABEL), F.col("name"), "literal", c.name_datatype))
        for c in CLASS_MAPS if c.kind in kinds
    ])


def area_triples(ents: Entities, ontology_base: str = DEFAULT_ONTOLOGY_BASE) -> DataFrame:
    """Artists, places and labels linked to their area when it exists."""
    areas = ents.lookup("area", "area", "area_uri")
    artist = ents.artist_rows.select(F.col("gid"), "area").join(areas, "area").select(
        *triple(entity_iri(ents.base, "artist", F.col("gid")), F.lit(FOAF + "based_near"), F.col("area_uri")))
    est = ents.establishment_rows.select("id", "kind", "area").join(areas, "area")
    place = est.filter(F.col("kind") == "place").select(
        *triple(entity_iri(ents.base, "place", F.col("id")), F.lit(ontology_base + "sm_area"), F.col("area_uri")))
    label = est.filter(F.col("kind") == "label").select(
        *triple(entity_iri(ents.base, "label", F.col("id")), F.lit(FOAF + "based_near"), F.col("area_uri")))
    return _union([artist, place, label])


def maker_triples(ents: Entities, release_group_artist: DataFrame, recording_group_artist: DataFrame) -> DataFrame:
    """Release groups and recording groups to their credited artists, once for each credit row."""
    artists = ents.lookup("artist", "artist", "artist_uri")
    rg = (release_group_artist.select("release_group", "artist")
          .join(artists, "artist")
          .select(*triple(entity_iri(ents.base, "release_group", F.col("release_group")),
                          F.lit(FOAF + "maker"), F.col("artist_uri"))))
    rec = (recording_group_artist.select("recording_group", "artist").filter("recording_group is not null")
           .join(artists, "artist")
           .select(*triple(entity_iri(ents.base, "recording_group", F.col("recording_group")),
                           F.lit(FOAF + "maker"), F.col("artist_uri"))))
    return _union([rg, rec])


def containment_triples(ents: Entities, release_group_recording_group: DataFrame,
                        ontology_base: str = DEFAULT_ONTOLOGY_BASE) -> DataFrame:
    """Both directions of each pair; distinct pairs give distinct triples."""
    album = entity_iri(ents.base, "release_group", F.col("release_group"))
    group = entity_iri(ents.base, "recording_group", F.col("recording_group"))
    contains, contained = (F.lit(ontology_base + name) for name in CONTAINMENT)
    both = F.array(F.struct(album.alias("s"), contains.alias("p"), group.alias("o")),
                   F.struct(group.alias("s"), contained.alias("p"), album.alias("o")))
    return release_group_recording_group.filter("recording_group is not null").select(F.inline(both)).select(
        *triple(F.col("s"), F.col("p"), F.col("o")))


# Artist types that give an extra rdf:type: 1 person, 2 group.
ARTIST_KIND_CLASSES = {1: MO + "SoloMusicArtist", 2: MO + "MusicGroup"}


def artist_kind_triples(ents: Entities) -> DataFrame:
    kind_class = F.when(F.col("artist_type") == 1, F.lit(ARTIST_KIND_CLASSES[1])).when(
        F.col("artist_type") == 2, F.lit(ARTIST_KIND_CLASSES[2]))
    return (ents.artist_rows.select("gid", kind_class.alias("cls")).filter(F.col("cls").isNotNull())
            .select(*triple(entity_iri(ents.base, "artist", F.col("gid")), F.lit(RDF_TYPE), F.col("cls"))))


# ---------------------------------------------------------------------------
# Typed links


def bridge_spec(fused_links: DataFrame) -> DataFrame:
    """Forward and inverse property spec of every link type found in each link table.

    ``fused_links`` are the rows of all link tables (see
    ``links.fused_link_rows``). Columns: link_table, link_type, property,
    inverse, domain, range.
    """
    types = fused_links.select("link_table", "link_type", "link_label", "reverse_link", "left_class",
                               "right_class").distinct()
    fwd = types.select("link_table", "link_type", forward_property(F.col("link_label")).alias("property"),
                       F.lit(False).alias("inverse"), F.col("left_class").alias("domain"),
                       F.col("right_class").alias("range"))
    inv = types.filter(F.col("reverse_link").isNotNull()).select(
        "link_table", "link_type", inverse_property(F.col("reverse_link")).alias("property"),
        F.lit(True).alias("inverse"), F.col("right_class").alias("domain"), F.col("left_class").alias("range"))
    return fwd.unionByName(inv)


def entity_lookup(ents: Entities) -> DataFrame:
    """(class_name, key, uri) of each row of an entity, keys as strings as link tables hold them."""
    return _union([
        ents.frame(c.kind).select(F.lit(c.class_name).alias("class_name"),
                                  F.col("link_key").cast("string").alias("key"), "uri")
        for c in CLASS_MAPS
    ])


def link_triples(ents: Entities, fused_links: DataFrame, *, forward: bool = True, inverse: bool = True,
                 ontology_base: str = DEFAULT_ONTOLOGY_BASE) -> DataFrame:
    """Triples of typed links from the rows of all link tables, in one pass.

    Both ends are resolved against one lookup of all entity IRIs keyed by
    (class, key), so an end that is not an entity of its class gives no
    triple. Forward and inverse triples come from the same rows; a property
    shared by several types or tables can give a (subject, object) several times.
    """
    lookup = entity_lookup(ents)
    rows = fused_links.select("left", "right", "link_label", "reverse_link", "left_class", "right_class")
    rows = rows.join(lookup.select(F.col("class_name").alias("left_class"), F.col("key").alias("left"),
                                   F.col("uri").alias("l_uri")), ["left_class", "left"])
    rows = rows.join(lookup.select(F.col("class_name").alias("right_class"), F.col("key").alias("right"),
                                   F.col("uri").alias("r_uri")), ["right_class", "right"])
    props = []
    if forward:
        props.append(F.struct(F.col("l_uri").alias("s"),
                              F.concat(F.lit(ontology_base), forward_property(F.col("link_label"))).alias("p"),
                              F.col("r_uri").alias("o")))
    if inverse:
        props.append(F.when(F.col("reverse_link").isNotNull(), F.struct(
            F.col("r_uri").alias("s"),
            F.concat(F.lit(ontology_base), inverse_property(F.col("reverse_link"))).alias("p"),
            F.col("l_uri").alias("o"))))
    exploded = rows.select(F.explode(F.array(*props)).alias("t")).filter(F.col("t").isNotNull())
    return exploded.select(*triple(F.col("t.s"), F.col("t.p"), F.col("t.o")))
