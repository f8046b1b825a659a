"""Jobs that write: the whole knowledge-table build, the refresh of recording
groups, catalogue ingest with quarantine, and the latest-state upsert of
relationship edits.

Every writer is safe to stop and run again: tables are written with
``mode("overwrite")`` into their own folders and a finished table is marked with
the files it was made from, so a re-run on the same input skips finished tables
and any other run replaces them; all ids are deterministic, so a re-run writes
the same rows.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.operators.links import LINK_TABLES, link_table_from_fused
from harmonia.plans.analytics import known_entities
from harmonia.plans.knowledge import KnowledgeBase
from harmonia.sources.catalogue import CATALOGUE_SCHEMAS, CATALOGUE_TABLES, Catalogue, table_path
from harmonia.storage import VersionedFolder, input_stamp, path_exists, scratch_dir, touch

GROUP_TABLES = ("recording_group", "recording_group_recording", "recording_group_artist")
ROLLUP_TABLES = ("release_group_recording", "release_group_recording_group", "release_group_artist")
KNOWLEDGE_TABLES = GROUP_TABLES + ROLLUP_TABLES + tuple(f"link_{t.name}" for t in LINK_TABLES)

DONE_MARKER = "_DONE"


def _write_once(spark: SparkSession, df_factory, path: str, stamp: str, *partition_by: str) -> DataFrame:
    """Write a table unless an earlier run finished it from the same input; return it as read back."""
    if not path_exists(spark, f"{path}/{DONE_MARKER}-{stamp}"):
        df_factory().write.mode("overwrite").parquet(path, partitionBy=list(partition_by) or None)
        touch(spark, f"{path}/{DONE_MARKER}-{stamp}")
    return spark.read.parquet(path)


def write_knowledge_tables(kb: KnowledgeBase, output_dir: str) -> dict[str, DataFrame]:
    """Write the 22 derived tables, each to ``output_dir/<name>``; returns them as read back.

    The grouping tables are written first and every later table reads them
    back from the files, so the roll-ups and link tables start from short
    lineage and the grouping runs once.
    """
    spark = kb.spark
    out = output_dir.rstrip("/")
    written: dict[str, DataFrame] = {}
    stamp = input_stamp([getattr(kb.cat, name) for name in CATALOGUE_TABLES])
    written["recording_group_recording"] = _write_once(
        spark, lambda: kb.membership, f"{out}/recording_group_recording", stamp)
    written["recording_group"] = _write_once(spark, lambda: kb.recording_groups, f"{out}/recording_group", stamp)
    kb.use_written_groups(written["recording_group_recording"], written["recording_group"])
    written["recording_group_artist"] = _write_once(
        spark, lambda: kb.recording_group_artist, f"{out}/recording_group_artist", stamp)
    written["release_group_recording"] = _write_once(
        spark, lambda: kb.release_group_recording, f"{out}/release_group_recording", stamp)
    written["release_group_recording_group"] = _write_once(
        spark, lambda: kb.release_group_recording_group, f"{out}/release_group_recording_group", stamp)
    written["release_group_artist"] = _write_once(
        spark, lambda: kb.release_group_artist, f"{out}/release_group_artist", stamp)
    # All sixteen link tables come from one pass over the relationships, staged
    # partitioned by table; each table then reads only its own partition.
    fused = _write_once(spark, lambda: kb.fused_links.repartition("link_table", F.pmod(F.hash("left"), F.lit(32))),
                        f"{out}/_link_rows", stamp, "link_table")
    for t in LINK_TABLES:
        name = f"link_{t.name}"
        written[name] = _write_once(spark, lambda t=t: link_table_from_fused(fused, t), f"{out}/{name}", stamp)
    return written


def build_knowledge_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and write all 22 derived tables; return (table_name, row_count).

    Without ``output_dir`` the tables go to a new folder under the session's
    checkpoint directory.
    """
    output_dir = output_dir or scratch_dir(spark, "knowledge-tables")
    written = write_knowledge_tables(KnowledgeBase(spark, tables_dir), output_dir)
    counts = [(name, written[name].count()) for name in KNOWLEDGE_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------------------
# Refresh of recording groups


def publish_recording_groups(spark: SparkSession, catalogue: Catalogue, target_dir: str) -> str:
    """Compute recording groups of ``catalogue`` and publish them as a new version.

    The three group tables of a version are written first and the version is
    committed by one marker file afterwards, so readers of
    :func:`read_recording_groups` switch from the old tables to the new ones
    in one step. A stopped run leaves an uncommitted version that readers
    ignore.
    """
    kb = KnowledgeBase(spark, None, catalogue)
    folder = VersionedFolder(spark, target_dir)
    version = folder.new_version()
    kb.membership.write.mode("overwrite").parquet(f"{version}/recording_group_recording")
    membership = spark.read.parquet(f"{version}/recording_group_recording")
    kb.recording_groups.write.mode("overwrite").parquet(f"{version}/recording_group")
    kb.use_written_groups(membership, spark.read.parquet(f"{version}/recording_group"))
    kb.recording_group_artist.write.mode("overwrite").parquet(f"{version}/recording_group_artist")
    folder.commit(version)
    return version


def read_recording_groups(spark: SparkSession, target_dir: str) -> dict[str, DataFrame]:
    """The three group tables by name, all from the newest committed version."""
    latest = VersionedFolder(spark, target_dir).latest()
    if latest is None:
        raise FileNotFoundError(f"no committed recording groups under {target_dir}")
    return {name: spark.read.parquet(f"{latest}/{name}") for name in GROUP_TABLES}


def refresh_recording_groups(spark: SparkSession, old: Catalogue, new_rows: dict[str, DataFrame],
                             target_dir: str) -> DataFrame:
    """Build groups from ``old``, then take in ``new_rows`` (table -> added rows).

    Greedy grouping in a fixed order is not monotone: a new recording or
    link can change which group an earlier recording joins. The refresh
    therefore recomputes over all rows and publishes the result as a new
    version; ids are derived from (artist, folded title) and work gids only,
    so groups whose members did not change keep their ids.
    """
    if VersionedFolder(spark, target_dir).latest() is None:
        publish_recording_groups(spark, old, target_dir)
    merged = old.with_tables(**{name: getattr(old, name).unionByName(rows) for name, rows in new_rows.items()})
    publish_recording_groups(spark, merged, target_dir)
    return read_recording_groups(spark, target_dir)["recording_group_recording"]


# ---------------------------------------------------------------------------
# Ingest


def _same_columns(actual, declared) -> bool:
    a = [(f.name, f.dataType) for f in actual.fields]
    d = [(f.name, f.dataType) for f in declared.fields]
    return a == d


def validate_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail unless the column names and types of a table's files equal the declared schema.

    The footers of all files are read by a distributed job, which fails where
    two files give a column different types.
    """
    try:
        actual = spark.read.option("mergeSchema", True).parquet(path).schema
    except Py4JJavaError as error:
        raise ValueError(f"files of {name} differ in schema, or one can't be read") from error
    if not _same_columns(actual, CATALOGUE_SCHEMAS[name]):
        raise ValueError(f"schema of {name} differs from its declaration: {actual.simpleString()}")


def quarantine_relationships(rel: DataFrame, relation_type: DataFrame, known: DataFrame) -> DataFrame:
    """Relationship rows with a ``reason`` (null when the row is clean).

    Reasons: unknown_link_type, missing_entity0, missing_entity1,
    missing_both. Existence is tested per (kind, id) with left joins against
    one distinct frame of all entity keys.
    """
    vocab = relation_type.select(F.col("id").alias("link_type"), "entity_type0", "entity_type1",
                                 F.lit(True).alias("_known_type"))
    keys = known.distinct()
    k0 = keys.select(F.col("kind").alias("entity_type0"), F.col("entity_id").alias("entity0"),
                     F.lit(True).alias("_e0"))
    k1 = keys.select(F.col("kind").alias("entity_type1"), F.col("entity_id").alias("entity1"),
                     F.lit(True).alias("_e1"))
    df = (rel.join(vocab, "link_type", "left")
          .join(k0, ["entity_type0", "entity0"], "left")
          .join(k1, ["entity_type1", "entity1"], "left"))
    reason = (F.when(F.col("_known_type").isNull(), "unknown_link_type")
              .when(F.col("_e0").isNull() & F.col("_e1").isNull(), "missing_both")
              .when(F.col("_e0").isNull(), "missing_entity0")
              .when(F.col("_e1").isNull(), "missing_entity1"))
    return df.select(*rel.columns, reason.alias("reason"))


def ingest_catalogue(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate, deduplicate and write the catalogue; quarantine broken relationship rows.

    Writes ``output_dir/clean/<table>`` for every table and
    ``output_dir/quarantine/relationship`` (relationship columns plus
    ``reason``). Returns (table_name, rows_in, rows_out, rows_quarantined).
    """
    output_dir = (output_dir or scratch_dir(spark, "ingest")).rstrip("/")
    for name in CATALOGUE_TABLES:
        validate_schema(spark, table_path(tables_dir, name), name)
    raw = Catalogue(spark, tables_dir)
    stamp = input_stamp([getattr(raw, name) for name in CATALOGUE_TABLES])
    clean_cat = Catalogue(spark, None)
    stats = []
    for name in CATALOGUE_TABLES:
        if name == "relationship":
            continue
        df = getattr(raw, name)
        rows_in = df.count()
        _write_once(spark, lambda df=df: df.distinct(), f"{output_dir}/clean/{name}", stamp)
        clean = spark.read.parquet(f"{output_dir}/clean/{name}")
        clean_cat.overrides[name] = clean
        stats.append((name, rows_in, clean.count(), 0))
    rel = raw.relationship
    rows_in = rel.count()
    checked = quarantine_relationships(rel.distinct(), clean_cat.relation_type, known_entities(
        KnowledgeBase(spark, None, clean_cat)))
    _write_once(spark, lambda: checked, f"{output_dir}/checked/relationship", stamp)
    checked = spark.read.parquet(f"{output_dir}/checked/relationship")
    _write_once(spark, lambda: checked.filter(F.col("reason").isNull()).drop("reason"),
                f"{output_dir}/clean/relationship", stamp)
    _write_once(spark, lambda: checked.filter(F.col("reason").isNotNull()), f"{output_dir}/quarantine/relationship", stamp)
    n_out = spark.read.parquet(f"{output_dir}/clean/relationship").count()
    n_q = spark.read.parquet(f"{output_dir}/quarantine/relationship").count()
    stats.append(("relationship", rows_in, n_out, n_q))
    return spark.createDataFrame(stats, "table_name string, rows_in bigint, rows_out bigint, rows_quarantined bigint")


# ---------------------------------------------------------------------------
# Latest state of relationship edits

RELATIONSHIP_COLUMNS = ("id", "link_type", "entity0", "entity1", "attribute", "edited_at")


def latest_by_id(rows: DataFrame) -> DataFrame:
    """One row per id: the one with the greatest edited_at.

    A struct max keyed by edited_at first is a partial aggregate: each task
    keeps one row per id before the shuffle. Equal edited_at ties fall to
    the remaining columns, so the choice is deterministic.
    """
    rest = [c for c in RELATIONSHIP_COLUMNS if c not in ("id", "edited_at")]
    best = rows.groupBy("id").agg(F.max(F.struct("edited_at", *rest)).alias("m"))
    return best.select("id", *[F.col(f"m.{c}").alias(c) for c in rest], F.col("m.edited_at").alias("edited_at")) \
        .select(*RELATIONSHIP_COLUMNS)


def upsert_latest(spark: SparkSession, target_dir: str, updates: DataFrame) -> str:
    """Merge ``updates`` into the latest-state table under ``target_dir``.

    The new state is written as a new committed version; replaying the same
    batch yields the same state, so replays leave the table unchanged.
    """
    folder = VersionedFolder(spark, target_dir)
    current = folder.latest()
    rows = updates.select(*RELATIONSHIP_COLUMNS)
    if current is not None:
        rows = spark.read.parquet(current).select(*RELATIONSHIP_COLUMNS).unionByName(rows)
    version = folder.new_version()
    latest_by_id(rows).write.mode("overwrite").parquet(version)
    folder.commit(version)
    return version


def relationship_latest_state(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Upsert all relationship rows into a latest-state table and return it."""
    target_dir = target_dir or scratch_dir(spark, "relationship-state")
    version = upsert_latest(spark, target_dir, Catalogue(spark, tables_dir).relationship)
    return spark.read.parquet(version)


# ---------------------------------------------------------------------------
# Tab-separated dumps


def export_catalogue_dump(spark: SparkSession, tables_dir: str, dump_dir: str) -> None:
    """Write every catalogue table as tab-separated text under ``dump_dir/<table>``."""
    from harmonia.sources.dump import write_dump

    cat = Catalogue(spark, tables_dir)
    for name in CATALOGUE_TABLES:
        write_dump(getattr(cat, name), CATALOGUE_SCHEMAS[name], f"{dump_dir.rstrip('/')}/{name}")


def load_catalogue_dump(spark: SparkSession, dump_dir: str, output_dir: str,
                        reference_dir: str | None = None) -> DataFrame:
    """Read a tab-separated dump with the declared schemas and write it as Parquet.

    Returns (table_name, rows, matches): rows read per table and, when a
    ``reference_dir`` of Parquet tables is given, whether the loaded table
    equals the reference as a multiset of rows (else null).
    """
    from harmonia.sources.dump import read_dump

    out = output_dir.rstrip("/")
    stamp = input_stamp([spark.read.text(f"{dump_dir.rstrip('/')}/{name}") for name in CATALOGUE_TABLES])
    stats = []
    for name in CATALOGUE_TABLES:
        _write_once(spark, lambda name=name: read_dump(spark, f"{dump_dir.rstrip('/')}/{name}",
                                                       CATALOGUE_SCHEMAS[name]), f"{out}/{name}", stamp)
        loaded = spark.read.parquet(f"{out}/{name}")
        matches = None
        if reference_dir is not None:
            ref = getattr(Catalogue(spark, reference_dir), name)
            matches = loaded.exceptAll(ref).isEmpty() and ref.exceptAll(loaded).isEmpty()
        stats.append((name, loaded.count(), matches))
    return spark.createDataFrame(stats, "table_name string, rows bigint, matches boolean")
