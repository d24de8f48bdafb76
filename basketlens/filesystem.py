"""File-system steps through Hadoop's FileSystem API.

Spark writes a folder of part files.  Publishing one of them under a chosen
name is a rename done from the Spark driver with the cluster's own Hadoop
client, so it works on HDFS, object stores and local disks alike, and never
moves data through Python.  Only folders that the same run created are ever
deleted.
"""

from __future__ import annotations

import posixpath
import shutil
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

STAGING_PREFIX = "_staging-"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def hpath(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    return hpath(spark, path).getFileSystem(_conf(spark))


def join(*parts: str) -> str:
    return posixpath.join(*parts)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(filesystem(spark, path).exists(hpath(spark, path)))


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> list[str]:
    """Paths of all files below a folder."""
    fs = filesystem(spark, folder)
    it = fs.listFiles(hpath(spark, folder), recursive)
    out = []
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return out


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside a folder."""
    fs = filesystem(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(hpath(spark, folder))]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a file or folder, from file-system metadata only."""
    return int(filesystem(spark, path).getContentSummary(hpath(spark, path)).getLength())


def largest_file_bytes(spark: SparkSession, pattern: str) -> int:
    """Bytes of the largest file that a path or glob names, or that lies below a folder it names."""
    fs = filesystem(spark, pattern)
    sizes = [0]
    for found in fs.globStatus(hpath(spark, pattern)) or []:
        files = fs.listFiles(found.getPath(), True)
        while files.hasNext():
            sizes.append(files.next().getLen())
    return max(sizes)


def mkdirs(spark: SparkSession, folder: str) -> None:
    filesystem(spark, folder).mkdirs(hpath(spark, folder))


def _is_local_checksum_fs(spark: SparkSession, fs) -> bool:
    cls = _jvm(spark).java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem")
    return bool(cls.isInstance(fs))


def rename_replacing(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file to ``dst``, atomically replacing an older file there.

    On a local disk a POSIX rename replaces the target (checksum side files
    stay behind in staging).  Elsewhere Hadoop's FileContext rename with
    OVERWRITE does the same.
    """
    fs = filesystem(spark, dst)
    s, d = hpath(spark, src), hpath(spark, dst)
    if fs.exists(d) and fs.getFileStatus(d).isDirectory():
        raise IsADirectoryError(f"{dst} is a folder; a single file cannot replace it")
    fs.mkdirs(d.getParent())
    if _is_local_checksum_fs(spark, fs):
        if not fs.getRawFileSystem().rename(s, d):
            raise OSError(f"could not move {src} to {dst}")
        return
    jvm = _jvm(spark)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), _conf(spark))
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(s, d, opts)


def on_shared_disk(spark: SparkSession, path: str) -> bool:
    """Whether a path lies on a disk that tasks can open as plain files."""
    return _is_local_checksum_fs(spark, filesystem(spark, path))


def join_files(
    spark: SparkSession, parts: list[str], target: str, opening: bytes = b"", between: bytes = b"", closing: bytes = b""
) -> None:
    """Make one new file of several in their order; each is copied to its place by a task of its own.

    ``opening``, ``between`` and ``closing`` stand around the parts; empty parts are left out.
    Needs a shared disk. A repeated task writes the same bytes to the same place.
    """
    fs = filesystem(spark, target)
    into, places, before, end = hpath(spark, target).toUri().getPath(), [], opening, 0
    for part in parts:
        size = fs.getFileStatus(hpath(spark, part)).getLen()
        if size:
            places.append((hpath(spark, part).toUri().getPath(), end, before))
            end, before = end + len(before) + size, between
    after = closing if places else opening + closing
    if after:
        places.append((None, end, after))
    fs.getRawFileSystem().create(hpath(spark, target)).close()

    def copy(place: tuple[str | None, int, bytes]) -> None:
        source, start, mark = place
        with open(into, "r+b") as write:
            write.seek(start)
            write.write(mark)
            if source:
                with open(source, "rb") as read:
                    shutil.copyfileobj(read, write, 1024 * 1024)

    if places:
        spark.sparkContext.parallelize(places, len(places)).foreach(copy)


def rename_all(spark: SparkSession, moves: list[tuple[str, str]], threads: int = 16) -> None:
    """Publish many files at once; file-system calls run on a few threads.

    Renames are metadata operations, so with thousands of partitions the
    time goes to round trips, which overlap here.
    """
    if len(moves) <= 1:
        for src, dst in moves:
            rename_replacing(spark, src, dst)
        return
    with ThreadPoolExecutor(max_workers=min(threads, len(moves))) as pool:
        for done in [pool.submit(rename_replacing, spark, src, dst) for src, dst in moves]:
            done.result()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller created in this run, if it is there."""
    fs, folder = filesystem(spark, path), hpath(spark, path)
    if fs.exists(folder):
        fs.delete(folder, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """A fresh, uniquely named folder under ``parent``, removed afterwards.

    The folder name starts with an underscore, so readers of ``parent``
    skip it while a write is in progress.  It is removed on success and on
    error; nothing else is ever deleted.
    """
    path = join(parent, f"{STAGING_PREFIX}{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        remove_own_folder(spark, path)


def part_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files Spark wrote under a folder (``part-*``), in name order."""
    files = [f for f in list_files(spark, folder) if posixpath.basename(f).startswith("part-")]
    return sorted(files)
