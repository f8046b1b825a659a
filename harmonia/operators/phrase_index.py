"""An inverted index with word positions, written once and read in parts, to find phrases in texts.

Texts with the same words are one text of the index, which keeps the number of
entries that carry it and the first few of them by weight. Lists are kept for
single words and for pairs of neighbouring words: a phrase is looked up by its
rarest pair, so its common words never bring their long lists into a search.

The folder of an index version holds

* ``texts``: text, hits, best (the first entries, by weight descending, then id);
* ``sizes``: bucket, term, size (the number of its places);
* ``places/bucket=N``: term, text, at; sorted, so that Parquet stores terms once
  and texts and places as small differences. A term's bucket follows from its hash, and a search
  opens only the buckets of its terms. A very common term fills several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harmonia.functions.text import words
from harmonia.storage import VersionedFolder, saved

BUCKETS = 64
KEPT = 10


def _bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


def _terms(found: Column, single: Column) -> Column:
    """(at, term) of neighbouring pairs of words, and of single words where ``single`` holds."""
    pairs = F.transform(F.slice(found, 2, F.size(found)), lambda word, at: F.struct(
        at.alias("at"), F.concat(found[at], F.lit(" "), word).alias("term")))
    alone = F.transform(found, lambda word, at: F.struct(at.alias("at"), word.alias("term")))
    return F.when(single, F.concat(alone, pairs)).otherwise(pairs)


def write_phrase_index(entries: DataFrame, folder: str) -> None:
    """Index entries (id, text, weight) in a new version of ``folder``; readers see it once it is whole.

    Null texts and texts without words are left out.
    """
    spark = entries.sparkSession
    versions = VersionedFolder(spark, folder)
    version = versions.new_version()
    rows = saved(entries.select("id", "weight", F.array_join(words(F.col("text")), " ").alias("words")).filter("words != ''"), "index-entries")
    texts = saved(rows.groupBy("words").agg(F.count("*").alias("hits")).withColumn("text", F.monotonically_increasing_id()), "index-texts")
    order = Window.partitionBy("words").orderBy(F.desc("weight"), "id")
    first = rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= KEPT)
    best = first.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("place", "id", "weight"))).alias("best"))
    texts.join(best, "words").select("text", "hits", "best").write.parquet(f"{version}/texts")
    found = texts.select("text", F.inline(_terms(F.split("words", " "), F.lit(True)))).select(_bucket(F.col("term")).alias("bucket"), "term", "text", "at")
    (found.repartitionByRange("bucket", "term", "text").sortWithinPartitions("bucket", "term", "text", "at")
     .write.option("parquet.writer.version", "v2").partitionBy("bucket").parquet(f"{version}/places"))
    spark.read.schema(found.schema).parquet(f"{version}/places").groupBy("bucket", "term").agg(F.count("*").alias("size")).write.parquet(f"{version}/sizes")
    versions.commit(version)


class PhraseIndex:
    """The newest whole version of an index folder."""

    def __init__(self, spark: SparkSession, folder: str):
        version = VersionedFolder(spark, folder).latest()
        if version is None:
            raise FileNotFoundError(f"no phrase index in {folder}")
        self.texts = spark.read.parquet(f"{version}/texts")
        self.sizes = spark.read.parquet(f"{version}/sizes")
        self.all_places = spark.read.schema("term string, text long, at int, bucket int").parquet(f"{version}/places")

    def places(self, terms: DataFrame) -> DataFrame:
        """The part of the index that holds the given terms: at most ``BUCKETS`` numbers tell which."""
        buckets = [r["bucket"] for r in terms.select("bucket").distinct().collect()]
        return self.all_places.filter(F.col("bucket").isin(buckets))

    def matches(self, phrases: DataFrame) -> DataFrame:
        """(phrase, text) for every text with the phrase's words in a row, from phrases as words joined by spaces."""
        split = F.split("phrase", " ")
        asked = phrases.filter("phrase != ''").select("phrase").distinct().select(
            "phrase", F.size(split).alias("length"), F.inline(_terms(split, F.size(split) == 1)))
        asked = asked.withColumn("bucket", _bucket(F.col("term")))
        known = asked.join(self.sizes, ["bucket", "term"])
        rarest = F.min(F.struct("size", "at", "term", "bucket"))
        anchors = known.groupBy("phrase", "length").agg(F.count("*").alias("terms"), rarest.alias("anchor"))
        whole = F.col("terms") == F.greatest(F.col("length") - 1, F.lit(1))  # a term that is nowhere rules its phrase out
        anchors = saved(anchors.filter(whole).select("phrase", "terms", "anchor.*").withColumnRenamed("at", "offset"), "phrase-anchors")
        places = self.places(anchors)
        begun = places.join(anchors, ["bucket", "term"]).select("phrase", "terms", "text", F.col("offset"), (F.col("at") - F.col("offset")).alias("begin"))
        begun = saved(begun.filter("begin >= 0"), "phrase-begins")
        others = asked.join(anchors.select("phrase", "offset"), "phrase").filter("at != offset").select("phrase", "at", "term", "bucket")
        sought = begun.filter("terms > 1").join(others, "phrase").withColumn("at", F.col("begin") + F.col("at"))
        confirmed = sought.join(self.places(others), ["bucket", "term", "text", "at"]).groupBy("phrase", "terms", "text", "begin").count()
        longer = confirmed.filter(F.col("count") == F.col("terms") - 1)
        return begun.filter("terms = 1").select("phrase", "text").unionByName(longer.select("phrase", "text")).distinct()

    def search(self, phrases: DataFrame, first: int = KEPT) -> DataFrame:
        """The first entries of each phrase: phrase, place, hits (entries found in all), id, weight."""
        if first > KEPT:
            raise ValueError(f"the index keeps {KEPT} entries of a text")
        found = saved(self.matches(phrases).join(self.texts, "text"), "phrase-hits")
        hits = found.groupBy("phrase").agg(F.sum("hits").alias("hits"))
        rows = found.select("phrase", F.explode("best").alias("entry")).select("phrase", "entry.id", "entry.weight")
        order = Window.partitionBy("phrase").orderBy(F.desc("weight"), "id")
        rows = rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= first)
        return rows.join(hits, "phrase").select("phrase", "place", "hits", "id", "weight")
