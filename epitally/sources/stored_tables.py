"""Append-only and versioned Parquet tables with exactly-once commits.

Each commit is one directory, written by ``write_once`` and named after a tag such as a micro-batch
ID or delivery name. Repeating a tag is a no-op, and incomplete writes are invisible to readers. A
commit may record a ``source`` fingerprint; reusing its tag with different input is then an error.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.expressions import named_columns
from epitally.session import cached
from epitally.sources.storage import (
    WrittenFolder,
    list_folder,
    read_manifest,
    get_total_bytes,
    write_once,
)

_VERSION_GLOB = "[0-9]" * 10 + "-*"

# Layer count bounds for compaction. Between them, compact once the deltas reach the base's size.
_FEWEST_LAYERS, _MOST_LAYERS = 8, 512

# Maps each partition directory ("" if unpartitioned) to the versions that contain its rows.
_Layers = dict[str, list[str]]


class AppendOnlyTable:
    """An append-only table of batches, stored in a directory that any Parquet reader can read."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame, tag: str, source: str | None = None) -> None:
        """Append ``df`` unless a batch with this tag already exists."""
        batch_path = f"{self.path}/batch={_validate_tag(tag)}"
        if write_once(df, batch_path, None, lambda _: {"source": source}) is None:
            _require_matching_source(self.spark, batch_path, source)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        paths = [self.path] if list_folder(self.spark, self.path) else []
        return self.spark.read.schema(self.schema).parquet(*paths).drop("batch")


class VersionedTable:
    """A table that is updated by writing new versions alongside the existing ones.

    If ``partition`` is set to a non-null, low-cardinality integer SQL expression (e.g. a month),
    each version contains only the changed partitions. Every version's manifest lists all the
    directories that make up the table, so readers need only the latest manifest.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self._written: dict[str, WrittenFolder] = {}

    def tags(self) -> list[str]:
        """Return the tags of the stored versions, oldest first."""
        return list(self._versions())

    def has(self, tag: str, source: str | None = None) -> bool:
        """Return whether a version has this tag; raise if its source fingerprint differs."""
        if version := self._versions().get(tag):
            _require_matching_source(self.spark, f"{self.path}/{version}", source)
        return bool(version)

    def folders(self, as_of: str | None = None) -> list[str]:
        """Return the data directories of the latest snapshot, or of the one tagged ``as_of``."""
        versions = self._versions()
        return self._paths(
            self._layers([versions[as_of]] if as_of else versions.values())
        )

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the one tagged ``as_of``; empty if no version exists."""
        return self._load(self.folders(as_of))

    def read_changed(self, tag: str) -> DataFrame:
        """Read only the rows written by the version with this tag."""
        version_prefix = f"{self.path}/{self._versions()[tag]}/"
        return self._load(
            folder for folder in self.folders(tag) if folder.startswith(version_prefix)
        )

    def write(
        self, df: DataFrame, tag: str, source: str | None = None, append: bool = False
    ) -> None:
        """Overwrite or append to the table, or the partitions in ``df``, unless ``tag`` exists."""
        if self.has(tag, source):
            return
        versions = list(self._versions().values())
        version_number = int(versions[-1].split("-")[0]) + 1 if versions else 1
        version = f"{version_number:010}-{_validate_tag(tag)}"
        layers = self._layers(versions)

        def build_manifest(staging_path: str) -> dict:
            for folder in (
                list_folder(self.spark, staging_path) if self.partition else [""]
            ):
                layers[folder] = (
                    [*layers.get(folder, []), version] if append else [version]
                )
            return {"source": source, "partition": self.partition, "layers": layers}

        if self.partition:
            # Rebalance to avoid small files and split oversized partitions across tasks.
            df = df.select("*", *named_columns(part=self.partition)).hint(
                "rebalance", "part"
            )
        folder = write_once(
            df, f"{self.path}/{version}", self.partition and "part", build_manifest
        )
        if folder is None:
            raise OSError(f"another job wrote version {version} of {self.path}")
        self._written[version] = folder

    def merge(
        self,
        changes: DataFrame,
        merge_func: Callable[[DataFrame, DataFrame], DataFrame],
        tag: str,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``merge_func(existing, changes)``."""
        with cached(changes):
            layers = self._layers(self._versions().values())
            if self.partition and layers:
                partition_values_df = changes.selectExpr(
                    f"string({self.partition})"
                ).distinct()
                affected_partitions = {
                    f"part={value}" for (value,) in partition_values_df.collect()
                }
                layers = {
                    folder: layers[folder]
                    for folder in layers.keys() & affected_partitions
                }
            self.write(merge_func(self._load(self._paths(layers)), changes), tag)

    def log(
        self,
        changes: DataFrame,
        resolve_func: Callable[[DataFrame], DataFrame],
        tag: str,
    ) -> None:
        """Append changes to a merge-on-read table whose readers apply ``resolve_func`` to all rows.

        The table is compacted once the appended deltas reach the size of the base layer, so the
        amortized cost of a batch is a small multiple of its own size, regardless of table size.
        """
        folders = self.folders()
        should_compact = len(folders) >= _MOST_LAYERS
        if _FEWEST_LAYERS <= len(folders) < _MOST_LAYERS:
            base_size, *delta_sizes = (
                get_total_bytes(self.spark, folder) for folder in folders
            )
            should_compact = sum(delta_sizes) >= base_size
        df = self.read().unionByName(changes) if should_compact else changes
        self.write(resolve_func(df), tag, append=not should_compact)

    def remove_superseded(self) -> None:
        """Delete fully superseded versions that were written by this instance.

        Data referenced by the previous version is retained for in-flight readers. Versions from
        earlier runs are never deleted. A deleted version's tag is no longer tracked.
        """
        referenced_versions = set()
        for version in list(self._versions().values())[-2:]:
            referenced_versions |= {version, *chain(*self._layers([version]).values())}
        for version in self._written.keys() - referenced_versions:
            self._written.pop(version).remove()

    def _versions(self) -> dict[str, str]:
        """Return version directory names keyed by tag, oldest first."""
        names = list_folder(self.spark, self.path, _VERSION_GLOB)
        return {name.split("-", 1)[1]: name for name in names}

    def _layers(self, versions: Iterable[str]) -> _Layers:
        """Return the layers listed in the manifest of the latest of ``versions``."""
        if not (latest_version := max(versions, default=None)):
            return {}
        manifest = read_manifest(self.spark, f"{self.path}/{latest_version}")
        if manifest["partition"] != self.partition:
            raise ValueError(f"{self.path} is not partitioned by {self.partition}")
        return manifest["layers"]

    def _paths(self, layers: _Layers) -> list[str]:
        return [
            f"{self.path}/{version}/{folder}"
            for folder in layers
            for version in layers[folder]
        ]

    def _load(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)


def _require_matching_source(
    spark: SparkSession, folder: str, source: str | None
) -> None:
    if source and read_manifest(spark, folder)["source"] not in (None, source):
        raise ValueError(
            f"{folder} was made from other input; use a new name or a new store"
        )


def _validate_tag(tag: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", tag):
        raise ValueError(
            f"a tag may hold only letters, digits, '_', '.' and '-', got {tag!r}"
        )
    return tag
