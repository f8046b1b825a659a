"""Group-level link tables maintained from relationship rows read as a stream.

The stream maps its relationship rows to the sixteen link tables with the
same plan as the batch build, joined to static recording groups and
catalogue tables. Its final deduplication on (link_table, left, right,
link_type) is a stateful streaming step: the keys already emitted live in
the RocksDB state store (local disk, snapshotted to the checkpoint
location), so a micro-batch costs the size of its own rows, not of the
history, and every key is emitted once:

* each batch writes only new keys, to its own ``batch=<id>`` folder with
  overwrite, partitioned by ``link_table``; the target holds every link
  table deduplicated;
* a batch replayed after a restart starts from the state of the batch
  before it, emits the same keys and replaces its own folder, so together
  with the stream checkpoint no row is lost or repeated.

Late rows need no special care: links have no event-time window, and a late
row simply adds its key when it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harmonia.operators.links import EndMaps, fused_link_rows
from harmonia.sources.catalogue import CATALOGUE_SCHEMAS
from harmonia.storage import path_exists
from harmonia.streaming.edits import ROCKSDB_PROVIDER

TARGET_COLUMNS = ("link_table", "left", "right", "link_type", "link_label", "reverse_link")
TARGET_SCHEMA = "link_table string, left string, right string, link_type int, link_label string, reverse_link string"


def relationship_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Relationship rows of Parquet files arriving in ``source_dir``, in file order."""
    return (spark.readStream.schema(CATALOGUE_SCHEMAS["relationship"])
            .option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def batch_link_rows(relationship: DataFrame, relation_type: DataFrame, maps: EndMaps) -> DataFrame:
    """All sixteen link tables of a set of relationship rows, in one frame."""
    return fused_link_rows(relationship, relation_type, maps).select(*TARGET_COLUMNS)


def run_link_rollup(relationships: DataFrame, relation_type: DataFrame, maps: EndMaps, target_dir: str,
                    checkpoint_location: str, state_store_provider: str | None = ROCKSDB_PROVIDER) -> None:
    """Run the stream until all available input is processed.

    ``state_store_provider`` is set on the session before the query starts
    (pass None to keep the session's); a restarted query must use the same
    provider as the run that wrote its checkpoint.
    """
    spark = relationships.sparkSession
    if state_store_provider:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", state_store_provider)
    target = target_dir.rstrip("/")

    def write_new_keys(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("link_table").parquet(f"{target}/batch={batch_id}")

    query = (batch_link_rows(relationships, relation_type, maps).writeStream.outputMode("append")
             .foreachBatch(write_new_keys)
             .option("checkpointLocation", checkpoint_location)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_link_rollup(spark: SparkSession, target_dir: str) -> DataFrame:
    """All links written so far; none where the stream gave no links yet."""
    if not path_exists(spark, target_dir):
        return spark.createDataFrame([], TARGET_SCHEMA)
    return spark.read.schema(TARGET_SCHEMA).parquet(target_dir).select(*TARGET_COLUMNS)
