"""Intermediate tables on shared cluster storage, where they survive executor loss."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from doorstep.sources import files

_log = logging.getLogger(__name__)
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, local mode falls back to a temporary directory. On a cluster this raises an
    error instead, because a temporary directory would not be shared between nodes.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="doorstep-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. An application's paths share one parent to simplify cleanup."""
    return f"{shared_folder(spark)}/doorstep-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a :func:`new_folder` path registered for cleanup by the enclosing :func:`scratch_scope`, if any."""
    path = new_folder(spark, label)
    _scoped_scratch_folders.get([]).append(path)
    return path


def codec_for(df: DataFrame) -> str | None:
    """Return zstd if there are string columns, where Snappy only compresses repeats, else ``None`` (session codec)."""
    return "zstd" if any(dtype == "string" for _, dtype in df.dtypes) else None


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Compute ``df`` once, write it to a scratch directory as Parquet and read it back.

    This truncates the lineage, keeps nondeterministic results stable across retries, and gives the planner
    accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    df.write.option(files.SUCCESS_MARKER, False).parquet(
        path, compression=codec_for(df)
    )
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint narrow iteration state. Cheaper than :func:`materialize`, but gives no accurate size statistics."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate tables and scratch directories created within the block.

    All results must be persisted elsewhere before the block exits.
    """
    scratch_dirs: list[str] = []
    token = _scoped_scratch_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path in scratch_dirs:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def result_folder(
    spark: SparkSession, output_dir: str | None, label: str, reuse: bool = False
) -> Iterator[str]:
    """Log and yield ``output_dir``, or a new directory if it is unset, within a :func:`scratch_scope`.

    ``output_dir`` must be new or empty, unless ``reuse`` is set for a job that can reuse a previous run's output.
    """
    if output_dir and not reuse and files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    result_dir = output_dir or new_folder(spark, label)
    _log.info("Storing %s in %s", label, result_dir)
    with scratch_scope(spark):
        yield result_dir
