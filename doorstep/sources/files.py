"""Folder listing and small-file I/O on any Hadoop-compatible file system available to the session."""

import gzip
import uuid
from collections.abc import Iterable
from functools import partial
from pathlib import Path
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Writer option that controls whether a successful job writes a _SUCCESS marker.
SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Writer options for jobs that write many small files to new folders. On a local or mounted disk, Hadoop would otherwise
# write a checksum file next to each one. Other file systems are not affected.
SMALL_FILE_OPTIONS = {
    SUCCESS_MARKER: False,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker, meaning the job that wrote it completed."""
    return exists(spark, f"{folder}/_SUCCESS")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker that :func:`is_finished` checks for."""
    write_text(spark, f"{folder}/_SUCCESS", "")


def list_names(
    spark: SparkSession, folder: str, folders_only: bool = False
) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    entries = file_system.listStatus(hadoop_path)
    return sorted(
        entry.getPath().getName()
        for entry in entries
        if not folders_only or entry.isDirectory()
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, returning ``None`` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_texts(df: DataFrame, folder: str, compression: str = "none") -> None:
    """Write each row's ``text`` and a newline to the file ``name`` under ``folder``, overwriting any existing file.

    On a local or mounted disk, the tasks write the files under their final names. Other storage requires Spark's
    writer, which does not support custom file names, so the files are renamed one by one after the job finishes.
    """
    spark = df.sparkSession
    repartitioned_df = df.select("name", "text").repartition(
        spark.sparkContext.defaultParallelism, "name"
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    uri = file_system.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file" and compression in ("none", "gzip"):
        write_partition = partial(_write_mounted, uri.getPath(), compression == "gzip")
        repartitioned_df.selectExpr(
            "name", "binary(ifnull(text, ''))"
        ).foreachPartition(write_partition)
    else:
        _write_and_rename(repartitioned_df, folder, compression)


def _write_mounted(
    folder: str, use_gzip: bool, rows: Iterable[tuple[str, bytes]]
) -> None:
    for name, text in rows:
        target_path = Path(f"{folder}/{name}")
        content = text + b"\n"
        target_path.parent.mkdir(parents=True, exist_ok=True)
        # Scans skip hidden files, so staging in one keeps an interrupted task from exposing a partial write.
        temp_path = target_path.with_name(f".draft-{uuid.uuid4().hex}")
        temp_path.write_bytes(
            gzip.compress(content, compresslevel=6, mtime=0) if use_gzip else content
        )
        temp_path.replace(target_path)


def _write_and_rename(df: DataFrame, folder: str, compression: str) -> None:
    spark = df.sparkSession
    staging_folder = f"{folder}/_drafts-{uuid.uuid4().hex}"
    df.write.options(**SMALL_FILE_OPTIONS).partitionBy("name").text(
        staging_folder, compression=compression
    )

    file_system, staging_path = resolve_hadoop_path(spark, staging_folder)
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    created_folders = set()
    for file_status in file_system.globStatus(
        path_class(staging_path, "name=*/part-*")
    ):
        part_path = file_status.getPath()
        name = unquote(part_path.toString().rsplit("/", 2)[1].removeprefix("name="))
        target_path = path_class(f"{folder}/{name}")
        if (parent := name.rpartition("/")[0]) not in created_folders:
            file_system.mkdirs(target_path.getParent())
            created_folders.add(parent)
        if not file_system.rename(part_path, target_path):
            copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
            copy(
                file_system,
                part_path,
                file_system,
                target_path,
                False,
                True,
                file_system.getConf(),
            )
    file_system.delete(staging_path, True)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
