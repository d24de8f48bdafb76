"""Intermediate tables, written where every executor can read them again."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from basketlens import filesystem


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session that runs in one process on one machine may leave it unset;
    it then gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="basketlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A fresh folder in the shared one, removed with all tables staged in it.

    What is needed afterwards has to be staged outside it before the block ends.
    """
    with filesystem.staging_folder(spark, shared_folder(spark)) as folder:
        yield folder


def staged(table: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `table` as Parquet into `folder`, by default the shared one, and read it back.

    The plan that follows starts from files, so a lost executor costs a reread
    and not the work before. The files stay until their folder is cleaned.
    """
    spark = table.sparkSession
    path = f"{folder or shared_folder(spark)}/basketlens-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def staged_lines(lines: DataFrame) -> str:
    """Write a table of one text column as lines into the shared folder; returns the path of their folder."""
    path = f"{shared_folder(lines.sparkSession)}/basketlens-{uuid.uuid4().hex}"
    lines.write.text(path)
    return path


def staged_in_buckets(table: DataFrame, column: str, buckets: int, folder: str | None = None) -> DataFrame:
    """Like `staged`, with the rows in files by the hash of `column` and sorted by it.

    A grouping or join by that column into as many shuffle partitions needs no
    shuffle of these rows. The catalogue only names the table while it is opened.
    """
    spark = table.sparkSession
    name = f"basketlens_{uuid.uuid4().hex}"
    path = f"{folder or shared_folder(spark)}/{name.replace('_', '-')}"
    writer = table.write.bucketBy(buckets, column).sortBy(column)
    writer.option("path", path).saveAsTable(name, format="parquet")
    opened = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return opened
