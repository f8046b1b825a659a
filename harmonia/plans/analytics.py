"""Reports over the catalogue and the knowledge base, each a function of
(spark, tables_dir).

Counts are pre-aggregated before wide joins (per credit, per recording) so
that a popular credit, artist or work does not multiply rows in a shuffle.
Approximate distinct counts use theta sketches, which are exact for small counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harmonia.functions.text import composed
from harmonia.operators import graphs, grouping, networks
from harmonia.operators.communities import communities
from harmonia.operators.related import related_nodes
from harmonia.plans.graph import Graph
from harmonia.plans.knowledge import KnowledgeBase
from harmonia.storage import saved

SKETCH_LG_ENTRIES = 14


def _distinct_estimate(column: str) -> Column:
    """Distinct non-null values by a theta sketch: exact up to its 16,384 entries, within about 2% beyond."""
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))  # the sketch itself would pass over empty strings
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_LG_ENTRIES)).cast("double")


def _credited_together(kb: KnowledgeBase) -> DataFrame:
    """(artist_credit, artist_a, artist_b): each pair of artists in each credit, once."""
    acn = kb.cat.artist_credit_name.select("artist_credit", "artist").distinct()
    return (acn.withColumnRenamed("artist", "artist_a")
            .join(acn.withColumnRenamed("artist", "artist_b"), "artist_credit")
            .filter(F.col("artist_a") < F.col("artist_b")))


def artist_collaborations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of artists named together in credits, with credit, recording and release-group counts.

    Pairs come from distinct (credit, artist) rows, so a credit contributes
    each pair once. The pairs are the result itself: a credit naming k
    artists yields k(k-1)/2 of them, and a credit names a handful of artists
    (one per position), so the self join on the credit id grows with the
    output, not beyond it; the join key is the credit, never an artist, so
    a catch-all artist on many credits adds no hot key. Recordings and
    release groups are counted per credit first (each belongs to exactly
    one credit), then summed over a pair's credits.
    """
    kb = KnowledgeBase(spark, tables_dir)
    pairs = _credited_together(kb)
    per_credit_rec = kb.cat.recording.groupBy("artist_credit").agg(F.countDistinct("id").alias("n_rec"))
    per_credit_rg = kb.cat.release_group.groupBy("artist_credit").agg(F.countDistinct("id").alias("n_rg"))
    joined = pairs.join(per_credit_rec, "artist_credit", "left").join(per_credit_rg, "artist_credit", "left")
    return joined.groupBy("artist_a", "artist_b").agg(
        F.countDistinct("artist_credit").alias("credits"),
        F.coalesce(F.sum("n_rec"), F.lit(0)).cast("bigint").alias("recordings"),
        F.coalesce(F.sum("n_rg"), F.lit(0)).cast("bigint").alias("release_groups"),
    )


def _recording_group_stats(kb: KnowledgeBase) -> DataFrame:
    members = kb.membership.select("recording_group", "recording_id").distinct()
    tracks_per_rec = kb.cat.track.groupBy(F.col("recording").alias("recording_id")).agg(
        F.countDistinct("id").alias("n_tracks"))
    per_group = members.join(tracks_per_rec, "recording_id", "left").groupBy("recording_group").agg(
        F.count(F.lit(1)).alias("recordings"),
        F.coalesce(F.sum("n_tracks"), F.lit(0)).alias("tracks"))
    artists = kb.recording_group_artist.groupBy("recording_group").agg(F.countDistinct("artist").alias("artists"))
    rgs = kb.release_group_recording_group.groupBy("recording_group").agg(
        F.count(F.lit(1)).alias("release_groups"))
    out = kb.recording_groups.join(per_group, "recording_group", "left").join(artists, "recording_group", "left") \
        .join(rgs, "recording_group", "left")
    return out.select("recording_group", "name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("recordings", "artists", "tracks", "release_groups")])


def recording_group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings, artists, tracks and release groups of every recording group."""
    return _recording_group_stats(KnowledgeBase(spark, tables_dir))


def _rank_top(df: DataFrame, order: list, n: int) -> DataFrame:
    # orderBy + limit runs as a map-side top-k; the window then numbers at most n rows.
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_recording_groups_by_tracks(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n recording groups on the most tracks."""
    stats = _recording_group_stats(KnowledgeBase(spark, tables_dir))
    top = _rank_top(stats, [F.col("tracks").desc(), F.col("recording_group").asc()], n)
    return top.select("rank", "recording_group", "name", "tracks")


def folded_title_heavy_hitters(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n (artist, folded title) keys with the most recordings."""
    groups = grouping.credit_title_groups(KnowledgeBase(spark, tables_dir).credits)
    top = _rank_top(groups, [F.col("recordings").desc(), F.col("artist").asc(),
                             F.col("folded_title").asc_nulls_first()], n)
    return top.select("rank", "artist", "folded_title", "recordings")


def approx_titles_per_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct recordings and approximate distinct folded titles per credited artist."""
    credits = KnowledgeBase(spark, tables_dir).credits
    return credits.groupBy("artist").agg(F.countDistinct("recording_id").alias("recordings"),
                                         _distinct_estimate("folded_title").alias("titles"))


def duplicate_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links stated more than once under different relationship ids."""
    rel = KnowledgeBase(spark, tables_dir).cat.relationship
    return rel.groupBy("link_type", "entity0", "entity1").agg(
        F.countDistinct("id").alias("ids"), F.min("id").alias("first_id"),
        F.max("edited_at").alias("last_edited"),
    ).filter(F.col("ids") >= 2)


def known_entities(kb: KnowledgeBase) -> DataFrame:
    """(kind, entity_id) of every existing entity, with relation-type kind names."""
    c = kb.cat
    parts = [
        c.area.select(F.lit("area").alias("kind"), F.col("id").alias("entity_id")),
        c.artist.select(F.lit("artist").alias("kind"), F.col("id").alias("entity_id")),
        c.recording.select(F.lit("recording").alias("kind"), F.col("id").alias("entity_id")),
        c.release.select(F.lit("release").alias("kind"), F.col("id").alias("entity_id")),
        c.release_group.select(F.lit("release_group").alias("kind"), F.col("id").alias("entity_id")),
        c.composition.select(F.lit("work").alias("kind"), F.col("id").alias("entity_id")),
        c.establishment.filter(F.col("kind").isin("place", "label")).select(
            F.col("kind"), F.col("id").alias("entity_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def relationship_ends(kb: KnowledgeBase) -> DataFrame:
    """Both ends of every relationship row with a known type: id, end_index, link_type, kind, entity_id."""
    vocab = kb.cat.relation_type.select(F.col("id").alias("link_type"), "entity_type0", "entity_type1")
    rel = kb.cat.relationship.select("id", "link_type", "entity0", "entity1").join(vocab, "link_type")
    return rel.select("id", "link_type", F.explode(F.array(
        F.struct(F.lit(0).alias("end_index"), F.col("entity_type0").alias("kind"), F.col("entity0").alias("entity_id")),
        F.struct(F.lit(1).alias("end_index"), F.col("entity_type1").alias("kind"), F.col("entity1").alias("entity_id")),
    )).alias("e")).select("id", "e.end_index", "link_type", "e.kind", "e.entity_id")


def dangling_relationship_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relationship ends that point to no entity of their kind."""
    kb = KnowledgeBase(spark, tables_dir)
    ends = relationship_ends(kb)
    return (ends.join(known_entities(kb), ["kind", "entity_id"], "left_anti")
            .dropDuplicates(["id", "end_index"])
            .select("id", F.col("end_index").cast("int"), "link_type", "kind", "entity_id"))


def entity_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In- and out-degree of every IRI of the graph; each triple counts for both of its ends in one pass."""
    is_iri = F.col("object_kind") == "iri"
    names = ("out_links", "out_literals", "in_links")

    def end(iri: str, **counts: F.Column | int) -> F.Column:
        return F.struct(F.col(iri).alias("iri"), *[F.lit(counts.get(c, 0)).cast("bigint").alias(c) for c in names])

    subject = end("subject", out_links=is_iri, out_literals=~is_iri)
    ends = F.when(is_iri, F.array(subject, end("object", in_links=1))).otherwise(F.array(subject))
    return Graph(KnowledgeBase(spark, tables_dir)).all().select(F.inline(ends)).groupBy("iri").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in names])


def _object_key() -> F.Column:
    return F.struct("object", "object_kind", "datatype", "lang")


def predicate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples, distinct subjects and distinct objects per predicate.

    Subjects and objects are counted apart, each by grouping on them first, so that no row is
    multiplied and a frequent predicate is spread over tasks. Both start from one shuffle of the graph.
    """
    t = Graph(KnowledgeBase(spark, tables_dir)).all()
    subjects = t.groupBy("predicate", "subject").count().groupBy("predicate").agg(
        F.sum("count").alias("triples"), F.count(F.lit(1)).alias("subjects"))
    objects = t.select("predicate", _object_key().alias("key")).distinct().groupBy("predicate").agg(
        F.count("key").alias("objects"))
    return subjects.join(objects, "predicate")


def approx_predicate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact triples, approximate distinct subjects and objects per predicate."""
    t = Graph(KnowledgeBase(spark, tables_dir)).all().withColumn(
        "object_hash", F.xxhash64("object", "object_kind", "datatype", "lang"))
    return t.groupBy("predicate").agg(F.count(F.lit(1)).alias("triples"), _distinct_estimate("subject").alias("subjects"),
                                      _distinct_estimate("object_hash").alias("objects"))


def area_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transitive closure of area-to-area links with the fewest edges."""
    links = KnowledgeBase(spark, tables_dir).link_table("area_area")
    closure = graphs.transitive_closure(links.select(F.col("area_id").alias("src"), F.col("area_id2").alias("dst")))
    return closure.select(F.col("src").alias("area_id"), F.col("dst").alias("ancestor"),
                          F.col("depth").cast("int"))


def artists_by_area_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists of each area alone, and together with all areas below it.

    Artists are counted per area before the hierarchy is joined, so a popular
    area brings one row for each area above it, not one for each artist.
    """
    cat = KnowledgeBase(spark, tables_dir).cat
    direct = cat.artist.filter(F.col("area").isNotNull()).groupBy(F.col("area").alias("area_id")).agg(
        F.count("*").alias("direct_artists"))
    below = (area_ancestors(spark, tables_dir).filter(F.col("area_id") != F.col("ancestor"))  # areas on a cycle reach themselves
             .join(direct, "area_id").groupBy(F.col("ancestor").alias("area_id")).agg(F.sum("direct_artists").alias("below")))
    own = F.coalesce("direct_artists", F.lit(0))
    return (cat.area.select(F.col("id").alias("area_id"), "name").join(direct, "area_id", "left").join(below, "area_id", "left")
            .select("area_id", "name", own.alias("direct_artists"), (own + F.coalesce("below", F.lit(0))).alias("artists")))


def artist_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of artists joined by artist-to-artist links."""
    kb = KnowledgeBase(spark, tables_dir)
    ids = kb.cat.artist.select(F.col("id").alias("v"))
    links = kb.link_table("artist_artist").select(F.col("artist").alias("a"), F.col("artist2").alias("b"))
    links = (links.join(ids.withColumnRenamed("v", "a"), "a", "left_semi")
             .join(ids.withColumnRenamed("v", "b"), "b", "left_semi"))
    comps = graphs.connected_components(ids, links)
    return comps.select(F.col("vertex").alias("artist"), "component")


def artist_collaboration_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partners, triangles and core number of every artist credited with others."""
    pairs = _credited_together(KnowledgeBase(spark, tables_dir)).select(F.col("artist_a").alias("a"), F.col("artist_b").alias("b"))
    pairs = saved(pairs.distinct(), "artist-pairs")
    return networks.core_numbers(pairs).join(networks.triangles(pairs), "node", "left").select(
        F.col("node").alias("artist"), "partners", F.coalesce("triangles", F.lit(0)).alias("triangles"), F.col("core").cast("int").alias("core"))


def artist_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of artists who appear together in credits, each named after its smallest artist id."""
    together = _credited_together(KnowledgeBase(spark, tables_dir))
    pairs = together.groupBy(F.col("artist_a").alias("a"), F.col("artist_b").alias("b")).agg(F.count("*").alias("weight"))
    return communities(pairs).select(F.col("node").alias("artist"), "community")


# Link tables whose two ends are of one kind, so that links can run in circles.
SAME_KIND_TABLES = ("area_area", "artist_artist", "label_label", "place_place", "recording_group_recording_group", "release_group_release_group")


def relation_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities that links of one type lead back to themselves, such as an area that is part of itself through others."""
    rows = KnowledgeBase(spark, tables_dir).fused_links.filter(F.col("link_table").isin(*SAME_KIND_TABLES))
    rows = saved(rows.select("link_table", "link_type", "left", "right"), "same-kind-links")

    def node(name: str) -> F.Column:
        return F.concat_ws(" ", "link_table", F.col("link_type").cast("string"), name)

    found = networks.cycles(rows.select(node("left").alias("src"), node("right").alias("dst")))
    ends = rows.select("link_table", "link_type", F.explode(F.array("left", "right")).alias("end")).distinct().withColumn("node", node("end"))
    return found.join(ends, "node").select("link_table", "link_type", F.col("end").alias("node"),
                                           F.substring_index("cycle", " ", -1).alias("cycle"), "nodes")


def rank_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every entity by the links between entities (PageRank)."""
    graph = Graph(KnowledgeBase(spark, tables_dir))
    entities = saved(graph.entities.uri_map().select("uri", "kind").distinct(), "entities")
    links = graph.all().filter("object_kind = 'iri'").select(F.col("subject").alias("src"), F.col("object").alias("dst"))
    ranks = graphs.page_rank(entities.select(F.col("uri").alias("node")), links)
    return entities.join(ranks, F.col("uri") == F.col("node")).select("uri", "kind", "rank")


def related_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten entities most closely related to each entity, for "see also" lists."""
    graph = Graph(KnowledgeBase(spark, tables_dir))
    uris = graph.entities.uri_map().select("uri").distinct()
    links = graph.all().filter("object_kind = 'iri'").select(F.col("subject").alias("src"), F.col("object").alias("dst")).distinct()
    links = links.join(uris.withColumnRenamed("uri", "src"), "src", "left_semi").join(
        uris.withColumnRenamed("uri", "dst"), "dst", "left_semi")
    return related_nodes(links).withColumnRenamed("node", "uri")


def recording_group_merge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording groups of one artist whose titles differ only in white space or Unicode normal form.

    Each distinct title is normalised once. Whether an artist has several
    titles and groups under one key shows in their smallest and largest value, so
    no group is gathered for it.
    """
    kb = KnowledgeBase(spark, tables_dir)
    credits = kb.credits.filter("folded_title is not null").distinct()
    keys = credits.select("folded_title").distinct().withColumn(
        "match_key", composed(F.regexp_replace("folded_title", r"\p{IsWhite_Space}+", "")))
    members = kb.membership.select("recording_id", "recording_group").distinct()
    rows = saved(credits.join(members, "recording_id").groupBy("artist", "folded_title", "recording_group")
                 .agg(F.count("*").alias("recordings")).join(keys, "folded_title"), "title-groups")
    apart = rows.groupBy("artist", "match_key").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("folded_title", "recording_group")
                                                      for f in (F.min, F.max)])
    apart = apart.filter("min_folded_title != max_folded_title and min_recording_group != max_recording_group")
    return rows.join(apart, ["artist", "match_key"], "left_semi").select(
        "artist", "match_key", "folded_title", "recording_group", "recordings")


def artist_discography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release groups of each artist, credited or linked by a typed relation."""
    kb = KnowledgeBase(spark, tables_dir)
    credited = kb.release_group_artist.select("artist", "release_group").distinct().withColumn(
        "credited", F.lit(True))
    linked = kb.link_table("artist_release_group").groupBy(
        F.col("artist_id").alias("artist"), "release_group").agg(F.countDistinct("link_type").alias("link_types"))
    return credited.join(linked, ["artist", "release_group"], "full").select(
        "artist", "release_group", F.coalesce("credited", F.lit(False)).alias("credited"),
        F.coalesce("link_types", F.lit(0)).cast("bigint").alias("link_types"))


def work_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings, recording groups and artists carrying each seeded work."""
    kb = KnowledgeBase(spark, tables_dir)
    seeds = kb.seeds.select("work_id", "recording_id").distinct()
    recs = seeds.groupBy("work_id").agg(F.count(F.lit(1)).alias("recordings"))
    groups = (seeds.join(kb.membership.select("recording_id", "recording_group"), "recording_id")
              .groupBy("work_id").agg(F.countDistinct("recording_group").alias("groups")))
    artists = (seeds.join(kb.credits.select("recording_id", "artist").distinct(), "recording_id")
               .groupBy("work_id").agg(F.countDistinct("artist").alias("artists")))
    names = kb.cat.composition.select(F.col("id").alias("work_id"), "name")
    return (recs.join(names, "work_id").join(groups, "work_id", "left").join(artists, "work_id", "left")
            .select("work_id", "name", "recordings",
                    F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"),
                    F.coalesce("artists", F.lit(0)).cast("bigint").alias("artists")))



def alias_locale_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aliases per entity type and locale, and the share of entities they cover.

    Only aliases of existing entities count. aliases = alias rows, names =
    distinct (entity, name) pairs (repeated names under new ids count once),
    entities = distinct entities with such an alias, primary_aliases = rows
    marked primary, share = entities / all entities of that type. A null
    locale is its own row. Counts are partial aggregates, so a locale that
    holds most aliases does not gather its rows in one task.
    """
    c = KnowledgeBase(spark, tables_dir).cat
    existing = (c.artist.select(F.lit("artist").alias("entity_type"), F.col("id").alias("entity"))
                .unionByName(c.recording.select(F.lit("recording").alias("entity_type"), F.col("id").alias("entity")))
                .unionByName(c.release.select(F.lit("release").alias("entity_type"), F.col("id").alias("entity"))))
    totals = existing.groupBy("entity_type").agg(F.count(F.lit(1)).alias("total"))
    aliases = c.alias.select("entity_type", "entity", "name", "locale", "is_primary").join(
        existing, ["entity_type", "entity"], "left_semi")
    per_locale = aliases.groupBy("entity_type", "locale").agg(
        F.count(F.lit(1)).alias("aliases"),
        F.countDistinct("entity", "name").alias("names"),
        F.countDistinct("entity").alias("entities"),
        F.count_if(F.col("is_primary")).alias("primary_aliases"),
    )
    return per_locale.join(totals, "entity_type").select(
        "entity_type", "locale", "aliases", "names", "entities", "primary_aliases",
        (F.col("entities") / F.col("total")).alias("share"))


def recording_group_length_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length spread of the recordings in each recording group, to spot groups merging different songs.

    One row per recording group: recordings = distinct member recordings,
    timed = those with a length; shortest, median and longest length in ms
    over timed members, and spread = longest / shortest (null without a
    positive shortest length). The lower median comes from the number of
    members per group and length, so a very large group is counted before
    it meets in one task.
    """
    kb = KnowledgeBase(spark, tables_dir)
    members = kb.membership.select("recording_group", "recording_id").distinct()
    lengths = kb.cat.recording.select(F.col("id").alias("recording_id"), "length_ms")
    per_group = members.join(lengths, "recording_id").groupBy("recording_group").agg(
        F.count(F.lit(1)).alias("recordings"),
        F.count("length_ms").alias("timed"),
        F.min("length_ms").alias("shortest_ms"),
        F.max("length_ms").alias("longest_ms"),
    )
    by_length = Window.partitionBy("recording_group").orderBy("length_ms")
    of_length = members.join(lengths, "recording_id").filter("length_ms is not null").groupBy(
        "recording_group", "length_ms").count()
    medians = (of_length.withColumn("up_to", F.sum("count").over(by_length))
               .withColumn("all", F.sum("count").over(Window.partitionBy("recording_group")))
               .filter(2 * F.col("up_to") >= F.col("all"))
               .groupBy("recording_group").agg(F.min("length_ms").alias("median_ms")))
    out = kb.recording_groups.join(per_group, "recording_group", "left").join(medians, "recording_group", "left")
    return out.select(
        "recording_group", "name",
        F.coalesce("recordings", F.lit(0)).cast("bigint").alias("recordings"),
        F.coalesce("timed", F.lit(0)).cast("bigint").alias("timed"),
        "shortest_ms", "median_ms", "longest_ms",
        F.when(F.col("shortest_ms") > 0, F.col("longest_ms") / F.col("shortest_ms")).alias("spread"),
    )


def label_release_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release groups each label reaches through typed links, per link type.

    From the label to release group link table: one row per (label, link
    type) with the number of distinct release groups; labels are existing
    establishments of kind label, named.
    """
    kb = KnowledgeBase(spark, tables_dir)
    links = kb.link_table("label_release_group")
    counts = links.groupBy("label_id", "link_type", "link_label").agg(
        F.countDistinct("release_group").alias("release_groups"))
    labels = kb.cat.establishment.filter(F.col("kind") == "label").select(
        F.col("id").alias("label_id"), F.col("name").alias("label_name"))
    return counts.join(labels, "label_id").select(
        "label_id", "label_name", "link_type", "link_label", "release_groups")


RELEASE_GROUP_LINK_KINDS = ("artist", "label", "place", "area", "release_group")


def release_group_link_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed links of each release group, counted by the kind of entity at the other end.

    Counts rows of the group-level link tables that hold the release group:
    artist, label, place and area links (the release group is their right
    end) and release group links (either end). One row per release group;
    total_links sums the kinds. The counts are one conditional aggregate
    over the fused link rows, so every link table is read in the same plan
    and a release group with very many links is counted by partial sums.
    """
    kb = KnowledgeBase(spark, tables_dir)
    fused = kb.fused_links
    one_end = fused.filter(F.col("link_table").isin(
        "artist_release_group", "label_release_group", "place_release_group", "area_release_group")).select(
        F.col("right").alias("release_group"),
        F.regexp_replace("link_table", "_release_group$", "").alias("kind"))
    between = fused.filter(F.col("link_table") == "release_group_release_group").select(
        F.explode(F.array("left", "right")).alias("release_group"), F.lit("release_group").alias("kind"))
    counts = one_end.unionByName(between).groupBy("release_group").agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}_links") for k in RELEASE_GROUP_LINK_KINDS],
        F.count(F.lit(1)).alias("total_links"))
    rg = kb.cat.release_group.select(F.col("gid").alias("release_group"), "name")
    cols = [f"{k}_links" for k in RELEASE_GROUP_LINK_KINDS] + ["total_links"]
    return rg.join(counts, "release_group", "left").select(
        "release_group", "name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
