"""A manifest of a document table: one root digest that vouches for every document.

Each document is a leaf. Runs of 16 digests are hashed into one, first within
each source and then over the sources, until a single root is left. The store
holds a record (digest, children) for every run, so it is addressed by content.
To prove that documents belong to the root, their leaves are requested by place:
requests descend from the root by the base-16 digits of the place, one join with
the store a level, and collect the siblings they pass. Leaves of one run share all
steps above it, so a level costs one row for each run on the way, not one for each leaf.

Rows are numbered by a distributed sort, so a source may hold any share of them.
Null columns have a digest of their own, rows with a null id come first in their
source, and repeated rows are leaves of their own. Other columns take no part.
An empty table has no root and no leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.storage import saved

DIGIT_BITS = 4
FANOUT = 1 << DIGIT_BITS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_PATH = "array<struct<before:string,after:string>>"


def field(value: Column) -> Column:
    """A value as its UTF-8 length, a colon and its text; ``-`` for null."""
    text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields, some of them replaced."""
    return F.sha2(F.concat(*[field(changed.get(name, F.col(name))) for name in FIELDS]), 256)


def numbered(frame: DataFrame, order: list[str], name: str) -> DataFrame:
    """The rows with their place in the given order as ``name``, from 0.

    The sorted rows are written once, numbered within their partition; the
    sizes of the partitions, one row each, then give the places.
    """
    placed = saved(frame.sort(*order).withColumn(name, F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(name, 33)  # these ids hold the partition above 33 bits for the row
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.groupBy(part.alias("part")).count().select(
        "part", (F.coalesce(F.sum("count").over(earlier), F.lit(0)) - F.shiftleft("part", 33)).alias("shift"))
    return placed.join(F.broadcast(begins), part == F.col("part")).withColumn(name, F.col(name) + F.col("shift")).drop("part", "shift")


@dataclass
class Forest:
    """Hash trees over rows (tree, place, size, digest): ``records[h]`` are the runs whose own digests stand at height h + 1."""

    records: list[DataFrame]
    roots: DataFrame  # tree, height, digest

    @classmethod
    def grown(cls, leaves: DataFrame) -> Forest:
        nodes, height, records = leaves.select("tree", "place", "size", "digest"), 0, []
        roots = [nodes.filter("size = 1").select("tree", F.lit(0).alias("height"), "digest")]
        left = leaves.agg(F.max("size")).first()[0] or 0
        while left > 1:
            run = F.array_sort(F.collect_list(F.struct("place", "digest")))
            runs = (nodes.filter("size > 1").groupBy("tree", F.shiftright("place", DIGIT_BITS).alias("place"))
                    .agg(F.ceil(F.first("size") / FANOUT).alias("size"), run["digest"].alias("children"))
                    .withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
            nodes, height, left = saved(runs, "digest-records"), height + 1, -(-left // FANOUT)
            records.append(nodes.select("digest", "children"))
            roots.append(nodes.filter("size = 1").select("tree", F.lit(height).alias("height"), "digest"))
        found = roots[0]
        for more in roots[1:]:
            found = found.unionByName(more)
        return cls(records, found)

    def descend(self, paths: DataFrame, requests: DataFrame) -> DataFrame:
        """Requests (tree, place, ...) with the digest found at their place and the path from the top to it.

        ``paths`` (tree, path) leads to the root of each tree. A step of a path
        holds the joined digests before and after the chosen one.
        """
        starts = self.roots.join(paths, "tree").withColumn("place", F.lit(0).cast("long"))
        at = ["tree", "place", "digest", "path"]
        reached = starts.filter(F.col("height") == len(self.records)).select(*at)
        for height in range(len(self.records), 0, -1):
            runs = reached.join(self.records[height - 1].dropDuplicates(["digest"]), "digest").select(
                "tree", F.col("place").alias("run"), "children", "path")
            if height > 1:
                wanted = requests.select("tree", F.shiftright("place", DIGIT_BITS * (height - 1)).alias("place")).distinct()
            else:
                wanted = requests
            digit = F.col("place").bitwiseAND(FANOUT - 1).cast("int")
            step = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                            F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("after"))
            reached = (wanted.withColumn("run", F.shiftright("place", DIGIT_BITS)).join(runs, ["tree", "run"])
                       .withColumn("digest", F.col("children")[digit]).withColumn("path", F.array_append("path", step))
                       .drop("run", "children"))
            more = starts.filter(F.col("height") == height - 1).select(*at)
            reached = reached.unionByName(more if height > 1 else requests.join(more.drop("place"), "tree"))
        return reached if self.records else requests.join(reached.drop("place"), "tree")


@dataclass
class Manifest:
    """Leaves of a document table (its own columns, tree, place), its digest trees, and the root."""

    leaves: DataFrame
    sources: Forest
    top: Forest
    root: str | None

    @classmethod
    def of(cls, leaves: DataFrame) -> Manifest:
        """Build the trees over rows of source, doc_id, leaf and any other columns."""
        rows = numbered(leaves, ["source", "doc_id", "leaf"], "row")
        sources = numbered(rows.groupBy("source").agg(F.min("row").alias("begin"), F.count("*").alias("size")), ["source"], "tree")
        sources = saved(sources.withColumnRenamed("source", "named"), "manifest-sources")
        rows = rows.join(sources, F.col("source").eqNullSafe(F.col("named"))).withColumn("place", F.col("row") - F.col("begin"))
        rows = saved(rows.drop("row", "begin", "named"), "manifest-leaves")
        forest = Forest.grown(rows.withColumnRenamed("leaf", "digest"))
        above = forest.roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                    F.lit(sources.count()).alias("size"), "digest")
        top = Forest.grown(above)
        root = top.roots.first()
        return cls(rows, forest, top, root and root["digest"])

    def proofs(self, requests: DataFrame) -> DataFrame:
        """Requested leaves with ``subroot`` and ``path``, the steps from leaf to root."""
        subtrees = self.sources.roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"))
        begin = self.top.roots.select("tree", F.array().cast(NO_PATH).alias("path"))
        tops = saved(self.top.descend(begin, subtrees).select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "path"),
                     "manifest-tops")
        found = self.sources.descend(tops.select("tree", "path"), requests)
        return found.join(tops.select("tree", "subroot"), "tree").withColumn("path", F.reverse("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def verified(docs: DataFrame, received: str) -> DataFrame:
    """The digests and proof of every document, and whether its text as received still leads to the root.

    ``received`` names a column of ``docs``. Returns doc_id, leaf, subroot, root, proof_sha256 (digest
    of all siblings from leaf to root), folded_root and verified.
    """
    changed = F.when(~F.col(received).eqNullSafe(F.col("text")), leaf_digest(text=F.col(received)))
    leaves = docs.select("source", "doc_id", leaf_digest().alias("leaf"), changed.alias("changed"))
    manifest = Manifest.of(saved(leaves, "leaf-digests"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    found = manifest.proofs(manifest.leaves).select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).cast("string").alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
