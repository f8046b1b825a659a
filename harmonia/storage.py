"""Where jobs keep intermediate state.

Iterative jobs cut their lineage with reliable ``DataFrame.checkpoint()``
into the folder named by the session's checkpoint directory, which on a
cluster is shared storage that survives the loss of an executor. Scratch
output of a job goes to a fresh sub-folder of the same place.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one only where unset.

    A local session without one gets a fresh folder in the system temporary
    directory; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    local = tempfile.mkdtemp(prefix="harmonia-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder name under the checkpoint directory for one run."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame as Parquet into a new scratch folder and return it as read from there.

    Like a reliable checkpoint, this cuts the lineage and survives lost
    executors; later steps read only the columns they need, and the planner
    knows the size. Zstandard halves ids written as hex digits, which the usual codec leaves as they are.
    """
    folder = scratch_dir(frame.sparkSession, purpose)
    frame.write.parquet(folder, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def input_stamp(frames: list[DataFrame]) -> str:
    """Digest of the files that frames read, with their sizes and times; new each time if they read none."""
    found = []
    for name in sorted({f for frame in frames for f in frame.inputFiles()}):
        fs, path = _fs_path(frames[0].sparkSession, name)
        status = fs.getFileStatus(path)
        found.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.md5("\n".join(found).encode()).hexdigest() if found else uuid.uuid4().hex


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


class VersionedFolder:
    """A folder of immutable versions ``v000001``, ``v000002``, ...

    A version is complete once its ``_COMMITTED`` marker exists; readers take
    the newest complete version, so a reader sees either the old set of
    tables or the new one, never a mix. A version that was being written when
    a job stopped has no marker and is ignored; the next run writes a new one.
    """

    MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("v") and name[1:].isdigit():
                out.append(int(name[1:]))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def latest(self) -> str | None:
        for v in reversed(self._versions()):
            if path_exists(self.spark, f"{self.path(v)}/{self.MARKER}"):
                return self.path(v)
        return None

    def new_version(self) -> str:
        versions = self._versions()
        return self.path((versions[-1] + 1) if versions else 1)

    def commit(self, version_path: str) -> None:
        touch(self.spark, f"{version_path}/{self.MARKER}")
