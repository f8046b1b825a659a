"""URL filter: host and path rules first, then a word model for all other addresses.

Host names such as ``cheappills`` are cut into words by the likeliest
split under a unigram model, and a naive Bayes model scores the words of host
and path. Both models are learned from the pages themselves, and both stay tables: names
meet the words they hold, and words their weights, in joins. So no word is ever left out,
however many there are, and no task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.sources.catalogue import table_path
from harmonia.storage import saved

#: (host, path prefix): verdict; a rule holds for the host's subdomains too, and the longest fitting rule wins.
RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
#: Words that mark a host as unwanted when nobody has labelled it: the usual categories of public block lists.
UNWANTED = ("adult", "ads", "bet", "bets", "casino", "gambling", "pills", "porn", "poker", "spam", "viagra", "xxx")
LONGEST_WORD = 63  # letters; no part of a host name can be longer
BATCH_PIECES = 100_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both empty if it is null or has no ``://``."""
    def part(pattern: str, group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))

    host = F.translate(part(r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, part(r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[tuple[str, str], str] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null; equal lengths go to the first by name."""
    fits = F.lit(None).cast("struct<rule string, verdict string>")
    for (domain, prefix), verdict in sorted(rules.items(), key=lambda r: (-len(r[0][0] + r[0][1]), r[0]), reverse=True):
        holds = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        fits = F.when(holds, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


class WordSplitter:
    """Splits joined words by the most probable sequence of known words."""

    def __init__(self, counts: dict[str, int], total: int | None = None):
        """``total`` is the size of the whole model, where ``counts`` holds only a part of its words."""
        total = total or sum(counts.values()) + len(counts) + 1
        self.cost = {w: -log((n + 1) / total) for w, n in counts.items()}
        self.unknown = log(total) + 1  # for each character of no known word

    def split(self, name: str) -> list[str]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            options = [(best[end - 1][0] + self.unknown, end - 1)]
            for begin in range(max(0, end - LONGEST_WORD), end):
                cost = self.cost.get(name[begin:end])
                if cost is not None:
                    options.append((best[begin][0] + cost, begin))
            best.append(min(options))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1]:end])
            end = best[end][1]
        return words[::-1]


def count_words(texts: DataFrame, text_col: str) -> DataFrame:
    """(word, n) for every word of all texts.

    Dotted names are left out, for a host's joined name is no word. Words of
    public block lists are always known, so that they are found in joined names.
    """
    running = F.regexp_replace(F.lower(F.col(text_col)), r"[\w-]+(\.[\w-]+)+", " ")
    words = texts.select(F.explode(F.split(running, r"[^\p{L}]+")).alias("word"), F.lit(1).alias("n"))
    listed = texts.sparkSession.createDataFrame([(w, 0) for w in UNWANTED], "word string, n int")
    return words.filter(F.length("word").between(2, LONGEST_WORD)).union(listed).groupBy("word").agg(
        F.greatest(F.sum("n"), F.lit(1)).alias("n"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, word): every different piece of each run of letters that could be a word."""
    keys, words = [], []
    for batch in batches:
        for key, run in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for size in range(2, min(len(run), LONGEST_WORD) + 1):
                found = {run[at:at + size] for at in range(len(run) - size + 1)}
                keys += [key] * len(found)
                words += found
                if len(keys) >= BATCH_PIECES:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(words)], ["key", "word"])
                    keys, words = [], []
    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(words, pa.string())], ["key", "word"])


def split_runs(runs: DataFrame, words: DataFrame) -> DataFrame:
    """(run, words) for distinct runs of letters, each cut into its likeliest words."""
    keyed = runs.select(F.md5(F.col("run").cast("binary")).alias("key"), "run")
    total = words.agg((F.sum("n") + F.count("*") + 1).alias("total")).first()["total"]
    known = keyed.mapInArrow(_pieces, "key string, word string").join(words, "word").groupBy("key").agg(
        F.collect_list("word").alias("known"), F.collect_list("n").alias("counts"))

    @F.arrow_udf("array<string>")
    def likeliest(names: pa.Array, known: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array([WordSplitter(dict(zip(w or (), n or ())), total).split(name) for name, w, n in
                         zip(names.to_pylist(), known.to_pylist(), counts.to_pylist())], pa.list_(pa.string()))

    return keyed.join(known, "key", "left").select("run", likeliest("run", "known", "counts").alias("words"))


def address_tokens(addresses: DataFrame, words: DataFrame) -> DataFrame:
    """(host, path, token) for each word of each address, marked with the part it comes from.

    The top-level domain says nothing and is left out. A word that an address repeats has a row each time.
    """
    name = F.when(F.col("host").contains("."), F.regexp_replace("host", r"(?s)\.[^.]*$", "")).otherwise(F.col("host"))
    name = F.when(name == "", F.col("host")).otherwise(name)

    def runs(kind: str, text: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1), lambda r: F.struct(F.lit(kind).alias("kind"), r.alias("run")))

    parts = addresses.select("host", "path", F.explode(F.concat(runs("host", name), runs("path", F.lower("path")))).alias("part"))
    parts = parts.select("host", "path", "part.*")
    cut = split_runs(parts.select("run").distinct(), words)
    return parts.join(cut, "run").select("host", "path", "kind", F.explode("words").alias("word")).select(
        "host", "path", F.concat_ws(":", "kind", "word").alias("token"))


def learn_weights(tokens: DataFrame) -> tuple[DataFrame, float]:
    """(token, weight) of a naive Bayes model over host and path words, and its prior log-odds.

    Hosts are labelled by whether they hold a word of a public block list.
    A host counts once per distinct word, however many pages it has, so a large
    site doesn't outweigh the rest. The other words of labelled hosts and their
    paths carry the model over to names that hold no listed word.

    Each class is smoothed towards the words' overall shares, so a word that is
    equally common in both, such as a language code, says nothing.
    """
    listed = F.col("token").isin([f"host:{w}" for w in UNWANTED]).cast("int")
    hosts = tokens.groupBy("host").agg(F.max(listed).alias("bad"))
    sites = hosts.agg(F.count("*").alias("all"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()
    seen = saved(tokens.select("host", "token").distinct().join(hosts, "host").groupBy("token").agg(
        F.sum(1 - F.col("bad")).alias("good"), F.sum("bad").alias("bad")), "url-words")
    good, bad = (n or 0 for n in seen.agg(F.sum("good"), F.sum("bad")).first())
    share = (F.col("good") + F.col("bad")) / F.lit(max(1, good + bad))
    weight = F.log((F.col("bad") + share) / F.lit(bad + 1)) - F.log((F.col("good") + share) / F.lit(good + 1))
    return seen.select("token", weight.alias("weight")), log((sites["bad"] + 1) / (sites["all"] - sites["bad"] + 1))


def judge(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
          rules: dict[tuple[str, str], str] = RULES) -> DataFrame:
    """(id, host, path, rule, verdict, score) for every page: a rule's verdict, else the model's.

    The score is the log-odds that an address is unwanted. Null addresses and addresses
    without ``://`` have an empty host and path, no score, and pass unless a rule says
    otherwise. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    addresses = saved(parts.select("host", "path").filter("host != ''").distinct(), "addresses")
    tokens = saved(address_tokens(addresses, saved(count_words(pages, text_col), "words")), "url-tokens")
    weights, prior = learn_weights(tokens)
    # whole billionths add up to the same sum in any order
    sums = tokens.join(weights, "token").groupBy("host", "path").agg(F.sum(F.round(F.col("weight") * 1e9).cast("long")).alias("sum"))
    judged = parts.join(sums, ["host", "path"], "left").withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    score = F.when(F.col("host") != "", F.coalesce("sum", F.lit(0)) / 1e9 + F.lit(prior))
    own = F.when(score > 0, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", own).alias("verdict"), score.alias("score"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge(spark.read.parquet(table_path(tables_dir, "pages")))
