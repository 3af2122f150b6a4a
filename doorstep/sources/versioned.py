"""Versioned tables with snapshot isolation for concurrent readers.

Each update is written to a new numbered directory that becomes visible only once committed. An interrupted update
therefore leaves the table unchanged, and nothing is ever deleted or rewritten in place. Assumes a single writer.
"""

import json
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.frames import (
    cached,
    create_empty_df,
    join_null_safe,
    top_k_per_group,
    merge_schemas,
)
from doorstep.sources import files
from doorstep.sources.tables import UnfinishedTableError
from doorstep.sources.workspace import codec_for

BUCKETS = 16

_FOLDER_NAME = re.compile(r"v\d{12}-[\w-]+")
_CONTENTS_FILE = "_contents.json"
_PART = "table_part"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed version, or ``None`` if there is none."""
    version_dirs = (
        f"{path}/{name}"
        for name in reversed(files.list_names(spark, path))
        if _FOLDER_NAME.fullmatch(name)
    )
    return next(
        (
            version_dir
            for version_dir in version_dirs
            if files.is_finished(spark, version_dir)
        ),
        None,
    )


def new_version(spark: SparkSession, path: str) -> str:
    """Return a directory path for the next version, unique to this write attempt."""
    version_numbers = [
        int(name[1:13])
        for name in files.list_names(spark, path)
        if _FOLDER_NAME.fullmatch(name)
    ]
    return f"{path}/v{max(version_numbers, default=-1) + 1:012d}-{uuid.uuid4().hex[:8]}"


def key_bucket_sql(key_columns: Sequence[str], num_buckets: int = BUCKETS) -> str:
    """Return a SQL expression that hashes keys evenly into buckets."""
    return f"pmod(xxhash64({', '.join(key_columns)}), {num_buckets})"


class _VersionManifest(NamedTuple):
    """Version metadata: partition expression, schema, directories per partition (oldest first), applied update IDs."""

    part: str
    schema: dict
    folders: dict[str, list[str]]
    applied: list[int | str]


@dataclass(frozen=True)
class VersionedTable:
    """A partitioned merge-on-read Parquet table whose updates read and write only the affected partitions.

    ``part`` is the SQL partition expression, by default a hash bucket of ``key``. Its values may contain only letters,
    digits, ``-`` and ``_``. It must be determined by the key and is fixed by the first update. Updates write only the
    changed rows as deltas; a partition with ``max_changes`` deltas is compacted on its next update.

    An update may have an ID, such as a delivery number. IDs may arrive in any order, but each can be applied only once.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    part: str | None = None
    max_changes: int = 7

    def has(self, update_id: int | str | None = None) -> bool:
        """Return whether the given update is committed or, if no ID is given, whether any update is."""
        manifest = self._contents()
        return manifest is not None and (
            update_id is None or update_id in manifest.applied
        )

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values for the rows in ``df``."""
        return [
            partition
            for (partition,) in df.select(self._part(self._contents()))
            .distinct()
            .collect()
        ]

    def live_folders(self) -> dict[str, list[str]]:
        """Return each partition's live directories, oldest first. Data in any other directory may be expired."""
        dirs_by_partition = self._finished_contents().folders
        return {
            partition: [f"{self.path}/{name}" for name in dirs]
            for partition, dirs in dirs_by_partition.items()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions, or all by default. Later updates do not affect the result."""
        return self._read(self._finished_contents(), partitions)

    def put(self, df: DataFrame, update_id: int | str | None = None) -> None:
        """Atomically upsert ``df``, which must have one row per key."""
        manifest = self._contents()
        compaction_candidates = (
            {
                partition
                for partition, dirs in manifest.folders.items()
                if len(dirs) > self.max_changes
            }
            if manifest
            else set()
        )
        if not compaction_candidates:
            self._commit(df, manifest, update_id, whole=())
            return
        with cached(df):
            partitions_to_compact = compaction_candidates.intersection(
                self.parts_of(df)
            )
            self._commit(
                self._overlay(self._read(manifest, partitions_to_compact), [df]),
                manifest,
                update_id,
                partitions_to_compact,
            )

    def merge(
        self,
        df: DataFrame,
        agg_exprs: Sequence[Column],
        update_id: int | str | None = None,
    ) -> None:
        """Upsert like :meth:`put`, but aggregate new and existing rows with the same key using ``agg_exprs``."""
        if not self.has():
            self.put(df, update_id)
            return
        with cached(df):
            # parts_of fills the cache, so the planner knows df's size. If it is small, existing rows are not shuffled.
            existing_df = join_null_safe(
                self.read(self.parts_of(df)),
                df.select(*self.key),
                self.key,
                "left_semi",
            )
            self.put(
                _union(df, existing_df).groupBy(*self.key).agg(*agg_exprs), update_id
            )

    def replace_parts(
        self, df: DataFrame, update_id: int | str | None = None, rebalance: bool = True
    ) -> None:
        """Overwrite the partitions for which ``df`` has rows. A table maintained this way needs no key.

        If each task already holds rows for only a few partitions, disable ``rebalance`` to avoid a shuffle.
        """
        self._commit(df, self._contents(), update_id, whole=None, rebalance=rebalance)

    def _commit(
        self,
        df: DataFrame,
        previous_manifest: _VersionManifest | None,
        update_id: int | str | None,
        whole: Collection[str] | None,
        rebalance: bool = True,
    ) -> None:
        """Commit a version that overwrites the partitions in ``whole``, or all written partitions if it is ``None``."""
        partition_sql, schema, dirs_by_partition, applied_ids = previous_manifest or (
            self._part_sql(),
            df.schema.jsonValue(),
            {},
            [],
        )
        if update_id in applied_ids:
            raise ValueError(f"{self.path} already has the update {update_id}.")
        version_dir = new_version(self.spark, self.path)
        partitioned_df = df.withColumn(_PART, self._part(previous_manifest))
        writer = (
            partitioned_df.hint("rebalance", _PART) if rebalance else partitioned_df
        ).write.option(files.SUCCESS_MARKER, False)
        writer.parquet(version_dir, partitionBy=_PART, compression=codec_for(df))

        for name in files.list_names(self.spark, version_dir, folders_only=True):
            partition = name.removeprefix(f"{_PART}=")
            retained_dirs = (
                []
                if whole is None or partition in whole
                else dirs_by_partition.get(partition, [])
            )
            dirs_by_partition[partition] = [
                *retained_dirs,
                f"{version_dir.removeprefix(self.path + '/')}/{name}",
            ]
        schema = merge_schemas(StructType.fromJson(schema), df.schema).jsonValue()
        new_manifest = _VersionManifest(
            partition_sql,
            schema,
            dirs_by_partition,
            applied_ids if update_id is None else [*applied_ids, update_id],
        )
        files.write_text(
            self.spark,
            f"{version_dir}/{_CONTENTS_FILE}",
            json.dumps(new_manifest._asdict()),
        )
        files.mark_finished(self.spark, version_dir)

    def _contents(self) -> _VersionManifest | None:
        version_dir = latest_version(self.spark, self.path)
        return version_dir and _VersionManifest(
            **json.loads(files.read_text(self.spark, f"{version_dir}/{_CONTENTS_FILE}"))
        )

    def _finished_contents(self) -> _VersionManifest:
        if (manifest := self._contents()) is None:
            raise UnfinishedTableError(f"{self.path} has no finished version.")
        return manifest

    def _part_sql(self) -> str:
        return self.part or key_bucket_sql(self.key)

    def _part(self, manifest: _VersionManifest | None) -> Column:
        return F.expr(
            f"ifnull(string({manifest.part if manifest else self._part_sql()}), 'none')"
        )

    def _read(
        self, manifest: _VersionManifest, partitions: Collection[str] | None
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        selected_dirs = (
            manifest.folders.values()
            if partitions is None
            else (manifest.folders.get(partition, []) for partition in set(partitions))
        )
        layer_dfs = [
            self.spark.read.schema(schema).parquet(
                *(f"{self.path}/{name}" for name in layer_dirs if name)
            )
            for layer_dirs in zip_longest(*selected_dirs)
        ]
        return (
            self._overlay(layer_dfs[0], layer_dfs[1:])
            if layer_dfs
            else create_empty_df(self.spark, schema)
        )

    def _overlay(self, base_df: DataFrame, delta_dfs: Sequence[DataFrame]) -> DataFrame:
        if not delta_dfs:
            return base_df
        latest_df = delta_dfs[0]
        if len(delta_dfs) > 1:
            all_deltas_df = reduce(
                _union,
                (
                    df.withColumn("_age", F.lit(-index))
                    for index, df in enumerate(delta_dfs)
                ),
            )
            latest_df = top_k_per_group(
                all_deltas_df, self.key, ["_age"], 1, "_rank"
            ).drop("_age", "_rank")
        changed_keys_df = reduce(_union, delta_dfs).select(*self.key)
        return _union(
            join_null_safe(base_df, changed_keys_df, self.key, "left_anti"), latest_df
        )


def _union(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.unionByName(second, allowMissingColumns=True)
