"""Shared storage: scratch directories, reliable checkpoints and atomic writes.

Paths may be on any Hadoop file system. As with Structured Streaming checkpoints, atomicity
relies on directory renames and assumes a single writer per output at a time.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_MANIFEST = "_manifest.json"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave the setting out.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="epitally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root for a job with no output location."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str, pattern: str = "[!_.]*") -> list[str]:
    """Return sorted subdirectory names matching a glob, or an empty list if ``path`` is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    entries = file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each file's ``path``, ``length`` and ``modificationTime`` without reading content."""
    files_df = spark.read.format("binaryFile").load(list(paths))
    return files_df.select("path", "length", "modificationTime")


def compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten."""
    return (
        list_files(spark, paths)
        .selectExpr("hex(coalesce(bit_xor(xxhash64(*)), 0))")
        .first()[0]
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_manifest(spark: SparkSession, path: str) -> dict:
    """Read the manifest that ``write_once`` stored alongside the data in ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{path}/{_MANIFEST}")
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


class WrittenFolder:
    """A handle to a directory created by this run. Data can only be deleted via such a handle."""

    def __init__(self, file_system, location):
        self._file_system = file_system
        self._location = location

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)


def write_once(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    manifest: Callable[[str], dict] | None = None,
) -> WrittenFolder | None:
    """Atomically write ``rows`` as Parquet to ``path``, or return ``None`` if it already exists.

    Data is written to a hidden sibling staging directory that is renamed on completion, so
    ``path`` is either absent or complete and retries never duplicate output. If given,
    ``manifest`` is called with the staging path and its result is committed with the data.
    """
    spark = rows.sparkSession
    file_system, target_dir = _resolve_hadoop_path(spark, path)
    if file_system.exists(target_dir):
        return None
    staging_path = f"{target_dir.getParent().toString()}/_staging-{uuid.uuid4().hex}"
    _, staging_dir = _resolve_hadoop_path(spark, staging_path)
    try:
        rows.write.parquet(staging_path, partitionBy=partition_by)
        if manifest:
            manifest_bytes = json.dumps(manifest(staging_path)).encode()
            with closing(
                file_system.create(staging_dir.suffix(f"/{_MANIFEST}"))
            ) as stream:
                stream.write(manifest_bytes)
        if file_system.exists(target_dir) or not file_system.rename(
            staging_dir, target_dir
        ):
            raise OSError(f"could not publish {path}; is another job writing there?")
    except Exception:
        WrittenFolder(file_system, staging_dir).remove()
        raise
    return WrittenFolder(file_system, target_dir)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
