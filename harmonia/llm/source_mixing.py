"""Mix sources to target weights by repeating or thinning whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harmonia.llm.texts import unused_name
from harmonia.sources.catalogue import table_path
from harmonia.storage import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    # one plain join key for named sources and the null source
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """(source_key, source_size, target) for rows of (source, size).

    Sources take the weights in turn, by code point, null last. They share
    the total size by weight, but none gets over ``most`` times its own size;
    what it can't take is shared again by weight. The level at which this
    ends is found in one pass: a source is full when, filled up to that
    source's own limit, all sources together would hold no more than there is.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.partitionBy()
    rank = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(float(most))
    lined = sums.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
                            ).withColumn("cap", cap).withColumn("limit", F.col("cap") / F.col("weight"))
    up_to = every.orderBy("limit").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.sum("cap").over(up_to)
    open_weight = F.sum("weight").over(every) - F.sum("weight").over(up_to)
    full = lined.withColumn("total", F.sum("source_size").over(every)).withColumn(
        "full", held + F.col("limit") * open_weight <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(every)
    weight_left = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(every)
    share = F.least("cap", left * F.col("weight") / F.when(weight_left > 0, weight_left))
    return full.select(_source_key(F.col("source")).alias("source_key"), "source_size",
                       F.when(F.col("full"), F.col("cap")).otherwise(share).alias("target"))


def with_mix(docs: DataFrame, into: str = "mix", id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", seed: int = 17) -> DataFrame:
    """The documents with a struct ``into`` of size, source_size, target and copies.

    A source's repetition rate is its target over its size. Each document is
    taken floor(rate) times, and once more with a probability of the rate's
    fraction, decided by a seeded hash of its id; reruns agree. Null and
    empty texts have size 0. Rows of one id are decided alike.
    """
    checkpoint_dir(docs.sparkSession)
    targets = source_targets(docs.select(F.col(source_col).alias("source"),
                                         word_count(F.col(text_col)).alias("size"))).checkpoint()
    targets = targets.select(F.struct(*targets.columns).alias(into))
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    of = targets[into]
    rate = F.coalesce(of.target / F.when(of.source_size > 0, of.source_size), F.lit(0.0))
    chance = F.shiftrightunsigned(F.xxhash64(docs[id_col], F.lit(seed)), 11) / F.lit(float(2 ** 53))
    copies = F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")
    return docs.join(targets, _source_key(docs[source_col]) == of.source_key).select(
        *[docs[c] for c in docs.columns],
        F.struct(word_count(docs[text_col]).alias("size"), of.source_size.alias("source_size"),
                 of.target.alias("target"), copies.alias("copies")).alias(into))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents, each row repeated or left out as :func:`with_mix` decides; same columns."""
    into = unused_name(docs, "mix")
    mixed = with_mix(docs, into, id_col, text_col, source_col).filter(F.col(into).copies > 0)
    return mixed.withColumn(into, F.explode(F.sequence(F.lit(1), F.col(into).copies))).drop(into)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "source")
    return with_mix(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target",
                                 (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
