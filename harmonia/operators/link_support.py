"""Which triples each single link supports, and when.

Link tables keep one row per pair, whoever states it. To update a graph or to tell its
past, the triples of every link are needed by themselves: a triple holds as
long as at least one link supports it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmonia.functions.text import forward_property, inverse_property, packed_id, unpacked_id
from harmonia.operators.links import LINK_TABLES, EndMap, EndMaps, link_source_spec, link_vocabulary
from harmonia.operators.mapping import CLASS_BY_NAME, DEFAULT_ONTOLOGY_BASE, Entities
from harmonia.storage import saved

TRIPLE = ("subject", "predicate", "object")


class LinkTriples:
    """Turns links (link_type, entity0, entity1, ...) into triples, with lookups written once.

    It holds no state and removes no repeats, so it serves streams as well. Links meet the entities
    at their ends as numbers and packed ids; properties and IRIs are written out at the end.
    """

    def __init__(self, relation_type: DataFrame, maps: EndMaps, ents: Entities, ontology_base: str = DEFAULT_ONTOLOGY_BASE):
        spec = link_source_spec(relation_type.sparkSession)
        vocabulary = link_vocabulary(relation_type).join(F.broadcast(spec), ["entity_type0", "entity_type1"])
        used = sorted({end for table in LINK_TABLES for source in table.sources
                       for end in ((source.left_map.kind, table.left_class), (source.right_map.kind, table.right_class))})
        numbers = F.create_map(*[F.lit(x) for number, end in enumerate(used) for x in (" ".join(end), number)])
        bases = F.create_map(*[F.lit(x) for name in sorted({name for _, name in used}) for x in (name, ents.base + CLASS_BY_NAME[name].path)])
        self.types = saved(vocabulary.select(
            F.monotonically_increasing_id().alias("source"), "link_type", "swapped", "drop_self",
            *[numbers[F.concat_ws(" ", f"{side}_map", f"{side}_class")].alias(f"{side}_end") for side in ("left", "right")],
            *[bases[F.col(f"{side}_class")].alias(f"{side}_base") for side in ("left", "right")],
            F.concat(F.lit(ontology_base), forward_property(F.col("link_label"))).alias("forward"),
            F.concat(F.lit(ontology_base), inverse_property(F.col("reverse_link"))).alias("inverse")), "link-types")
        ends = [self._entities(kind, name, maps, ents).withColumn("end", F.lit(number)) for number, (kind, name) in enumerate(used)]
        self.ends = saved(reduce(DataFrame.unionByName, ends).distinct(), "link-ends")

    @staticmethod
    def _entities(kind: str, class_name: str, maps: EndMaps, ents: Entities) -> DataFrame:
        """(key, id): packed ids of the entities that a number at the end of a link stands for.

        Numbers that link tables keep have to be looked up among the entities. Groups come from the catalogue itself.
        """
        lookup = maps.frame(EndMap(kind))
        if lookup is None:
            lookup = ents.frame(CLASS_BY_NAME[class_name].kind).select(F.col("link_key").alias("key"), F.col("entity_key").alias("value"))
        return lookup.filter("value is not null").select(F.col("key").cast("long").alias("key"), packed_id(F.col("value")).alias("id"))

    def triples(self, links: DataFrame, carried: tuple[str, ...] = (), forward: bool = True, inverse: bool = True) -> DataFrame:
        """(subject, predicate, object) and the carried columns; each link gives each of its triples once."""
        first, second = (F.when(F.col("swapped"), F.col(a)).otherwise(F.col(b)) for a, b in (("entity1", "entity0"), ("entity0", "entity1")))
        rows = links.join(self.types.select("source", "link_type", "swapped", "left_end", "right_end"), "link_type").select(
            *carried, "source", "left_end", "right_end", first.alias("left_key"), second.alias("right_key"))
        for side in ("left", "right"):
            keys = [f"{side}_end", f"{side}_key"]
            rows = rows.join(self.ends.select(F.col("end").alias(keys[0]), F.col("key").alias(keys[1]), F.col("id").alias(side)), keys).drop(*keys)
        rows = rows.join(self.types.select("source", "drop_self", "left_base", "right_base", "forward", "inverse"), "source")
        rows = rows.filter(~F.col("drop_self") | (F.col("left") != F.col("right")))
        left, right = (F.concat(f"{side}_base", unpacked_id(F.col(side))) for side in ("left", "right"))
        there = F.struct(left.alias("subject"), F.col("forward").alias("predicate"), right.alias("object"))
        back = F.struct(right.alias("subject"), F.col("inverse").alias("predicate"), left.alias("object"))
        wanted = [there] * forward + [F.when(F.col("inverse").isNotNull(), back)] * inverse
        return rows.select(*carried, F.inline(F.array_distinct(F.array_compact(F.array(*wanted)))))


def merged_spans(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Join spans (valid_from, valid_to) of a key that overlap or touch; no ``valid_to`` means no end.

    Spans are merged within the year of their beginning first, so that the last step
    has few rows left even for a key that a large share of all rows have.
    """
    end = F.coalesce("valid_to", F.lit("9999-12-31 00:00:00+00:00").cast("timestamp"))
    spans = rows.select(*keys, F.year("valid_from").alias("year"), "valid_from", end.alias("until"))
    for group in ((*keys, "year"), keys):
        spans = spans.groupBy(*group, "valid_from").agg(F.max("until").alias("until"))
        order = Window.partitionBy(*group).orderBy("valid_from")
        reached = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
        begins = spans.withColumn("begins", F.coalesce(F.col("valid_from") > reached, F.lit(True)).cast("int"))
        runs = begins.withColumn("run", F.sum("begins").over(order))
        spans = runs.groupBy(*group, "run").agg(F.min("valid_from").alias("valid_from"), F.max("until").alias("until")).drop("run")
    return spans.select(*keys, "valid_from", F.when(F.year("until") < 9999, F.col("until")).alias("valid_to"))
