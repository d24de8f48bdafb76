"""Writers: named single files, timestamped snapshots, partitioned CSV and folders.

Named CSV and JSON files are written in parts by many tasks, which then
copy their parts into one file; this needs a disk that all tasks share.  On
other storage, and for Parquet, other encodings and compressed files, one task writes the file, which suits result-sized tables.  The plan
feeding that task stays parallel, because these sinks use
``repartition(1)`` (a shuffle into one final task) rather than
``coalesce(1)`` (which would pull the whole upstream stage into one task).
For large outputs use ``write_directory`` or ``write_partitioned_csv``,
which write many files in parallel.

Every writer stages its output in a fresh folder next to the target and
publishes it with a rename, so a reader never sees a half-written file, a
failed write leaves the previous file in place, and no staging folder
remains afterwards.  Timestamps are written in UTC.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import resolve_as_of
from basketlens import filesystem as fsys

CSV_DEFAULTS = {"timeZone": "UTC"}
JSON_DEFAULTS = {"timeZone": "UTC"}
QUALITY_REPORT_SCHEMA = """
    dataframe_name string, report_time timestamp, total_rows bigint, total_columns int, checks array<string>,
    schema_json string, column_profiles array<struct<column_name:string, data_type:string, distinct_count:bigint,
    null_count:bigint, min:double, max:double, avg:double, stddev:double>>
"""
#: A named file holds all rows, also where the session limits rows per file.
ONE_FILE = {"maxRecordsPerFile": "0"}
#: Files with these options are more than their parts in a row.
WHOLE_FILE_OPTIONS = {"encoding", "charset", "compression", "codec"}


def _counted(df: DataFrame, rows: Observation | None) -> DataFrame:
    """Let `rows` receive the number of rows written.

    It is taken in the tasks that write, whose results count once. Before a
    shuffle, rows of a task that a lost executor makes Spark repeat would count again.
    """
    return df if rows is None else df.observe(rows, F.count(F.lit(1)).alias("rows"))


def _write_in_parts(
    df: DataFrame, staging: str, fmt: str, options: Mapping[str, str], order_by: Sequence[str] | None, rows: Observation | None
) -> str:
    """Write CSV or JSON Lines by many tasks and join what they wrote; returns the joined file."""
    spark = df.sparkSession
    tables = [(_counted(df.orderBy(*order_by) if order_by else df, rows), {**options, "header": "false"})]
    if fmt == "csv" and options["header"].lower() == "true":
        tables.insert(0, (spark.createDataFrame([], df.schema), options))
    parts = []
    for i, (table, how) in enumerate(tables):
        folder = fsys.join(staging, str(i))
        table.write.format(fmt).options(**how, **ONE_FILE).save(folder)
        parts += fsys.part_files(spark, folder)
    joined = fsys.join(staging, "joined")
    fsys.join_files(spark, parts, joined)
    return joined


def _write_single(
    df: DataFrame,
    output_path: str,
    file_name: str,
    fmt: str,
    options: Mapping[str, str] | None = None,
    order_by: Sequence[str] | None = None,
    single_partition: bool = False,
    rows: Observation | None = None,
) -> str:
    spark = df.sparkSession
    target = fsys.join(output_path, file_name)
    if fmt in ("csv", "json") and not WHOLE_FILE_OPTIONS & {o.lower() for o in options} and fsys.on_shared_disk(spark, output_path):
        with fsys.staging_folder(spark, output_path) as staging:
            fsys.rename_replacing(spark, _write_in_parts(df, staging, fmt, options, order_by, rows), target)
        return target
    one = df if single_partition else df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    with fsys.staging_folder(spark, output_path) as staging:
        _counted(one, rows).write.format(fmt).options(**(options or {}), **ONE_FILE).save(staging)
        parts = fsys.part_files(spark, staging)
        if len(parts) != 1:
            raise OSError(f"expected one data file in {staging}, found {len(parts)}")
        fsys.rename_replacing(spark, parts[0], target)
    return target


def write_named_csv(
    df: DataFrame,
    output_path: str,
    file_name: str,
    delimiter: str = ",",
    header: bool = True,
    order_by: Sequence[str] | None = None,
    rows: Observation | None = None,
    **options,
) -> str:
    """Write one CSV file ``output_path/file_name``, replacing an older one.

    Spark's CSV defaults apply: text is written without leading or
    trailing white space and values holding the delimiter, quotes or line
    breaks are quoted.  Read such files back with ``multiLine``.  ``rows``
    receives the number of rows.  Returns the file's path.
    """
    opts = {**CSV_DEFAULTS, "header": str(header).lower(), "sep": delimiter, **options}
    return _write_single(df, output_path, file_name, "csv", opts, order_by, rows=rows)


def write_named_parquet(
    df: DataFrame,
    output_path: str,
    file_name: str,
    order_by: Sequence[str] | None = None,
    rows: Observation | None = None,
) -> str:
    """Write one Parquet file ``output_path/file_name``, replacing an older one."""
    return _write_single(df, output_path, file_name, "parquet", None, order_by, rows=rows)


def write_named_jsonl(
    df: DataFrame, output_path: str, file_name: str, order_by: Sequence[str] | None = None, **options
) -> str:
    """Write one JSON Lines file: one object per row, NULL fields omitted."""
    return _write_single(df, output_path, file_name, "json", {**JSON_DEFAULTS, **options}, order_by)


def snapshot_name(base_name: str, fmt: str, as_of: _dt.datetime | str | None = None) -> str:
    """``<base_name>_<yyyyMMdd_HHmmss>.<csv|parquet>``; other formats raise ValueError."""
    kind = fmt.lower()
    if kind not in ("csv", "parquet"):
        raise ValueError(f"Unsupported format: {fmt}")
    stamp = resolve_as_of(as_of).strftime("%Y%m%d_%H%M%S")
    return f"{base_name}_{stamp}.{kind}"


def write_timestamped(
    df: DataFrame,
    output_path: str,
    base_name: str,
    format: str = "csv",
    as_of: _dt.datetime | str | None = None,
    **options,
) -> str:
    """Write one CSV or Parquet file named after ``as_of`` (default now).

    The format is checked before anything is written; options reach CSV
    only.
    """
    name = snapshot_name(base_name, format, as_of)
    if format.lower() == "csv":
        return write_named_csv(df, output_path, name, **options)
    return write_named_parquet(df, output_path, name)


def write_partitioned_csv(
    df: DataFrame,
    output_path: str,
    partition_cols: Sequence[str],
    file_prefix: str,
    delimiter: str = ",",
    header: bool = True,
    rows: Observation | None = None,
    **options,
) -> str:
    """Write ``k1=v1/k2=v2/<prefix>_k1_v1_k2_v2.csv`` for each partition.

    Rows are hash-partitioned on the partition columns first, so each
    directory's rows are written by one task into one file; partition values
    only appear in the path.  Directories absent from the input are left as
    they were; present ones get their named file replaced, whatever limit of
    rows per file the session sets.  Returns ``output_path``.
    """
    spark = df.sparkSession
    cols = list(partition_cols)
    opts = {**CSV_DEFAULTS, "header": str(header).lower(), "sep": delimiter, **options}
    fsys.mkdirs(spark, output_path)
    with fsys.staging_folder(spark, output_path) as staging:
        _counted(df.repartition(*cols), rows).write.partitionBy(*cols).options(**opts, **ONE_FILE).csv(staging)
        base = fsys.hpath(spark, staging).toUri().getPath().rstrip("/")
        moves = []
        for part in fsys.part_files(spark, staging):
            folder = posixpath.dirname(fsys.hpath(spark, part).toUri().getPath())[len(base) :].strip("/")
            name = "_".join([file_prefix, *folder.replace("=", "_").split("/")])
            moves.append((part, fsys.join(output_path, folder, f"{name}.csv")))
        fsys.rename_all(spark, moves)
    return output_path


def write_directory(df: DataFrame, path: str, format: str = "parquet", **options) -> str:
    """Replace the folder ``path`` with the table, written in parallel.

    Any number of part files; CSV gets a header.  This is the sink for
    large outputs.
    """
    kind = format.lower()
    opts = dict(options)
    if kind == "csv":
        opts = {**CSV_DEFAULTS, "header": "true", **opts}
    df.write.mode("overwrite").format(kind).options(**opts).save(path)
    return path


def write_named_json(df: DataFrame, output_path: str, file_name: str, keep_nulls: bool = True, **options) -> str:
    """Write one JSON file that holds one array with an object per row, replacing an older file.

    Every column is in every object, NULL as ``null`` (omitted with ``keep_nulls=False``).
    """
    spark = df.sparkSession
    opts = {**JSON_DEFAULTS, "ignoreNullFields": str(not keep_nulls).lower(), **options}
    records = df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), opts).alias("value"))
    if not fsys.on_shared_disk(spark, output_path):
        return _write_single(_array_lines(records), output_path, file_name, "text", single_partition=True)
    # Every record but the first of a part gets a leading comma; those between the parts come with the joining.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    lines = records.select(F.concat(F.when(place > 0, ",").otherwise(""), "value").alias("value"))
    target = fsys.join(output_path, file_name)
    with fsys.staging_folder(spark, output_path) as staging:
        folder, joined = fsys.join(staging, "records"), fsys.join(staging, "joined")
        lines.write.options(**ONE_FILE).text(folder)
        fsys.join_files(spark, fsys.part_files(spark, folder), joined, b"[\n", b",", b"]\n")
        fsys.rename_replacing(spark, joined, target)
    return target


def _array_lines(records: DataFrame) -> DataFrame:
    """The lines of a JSON array in one ordered partition: "[" first, the records with commas, "]" last."""
    brackets = records.sparkSession.createDataFrame([(0, "["), (2, "]")], "_part int, value string")
    numbered = brackets.unionByName(records.withColumn("_part", F.lit(1))).withColumn(
        "_line", F.row_number().over(Window.orderBy("_part"))
    )
    comma = F.when((F.col("_part") == 1) & (F.col("_line") > 2), ",").otherwise("")
    return numbered.select(F.concat(comma, "value").alias("value"))


def export_table(df: DataFrame, output_path: str, name: str, format: str = "json", keep_nulls: bool = True) -> str:
    """Export as ``<name>_export.json`` (one JSON array) or ``<name>_export.csv``.

    JSON keeps every column in every object, NULL as ``null`` (omitted with
    ``keep_nulls=False``), dates as ``yyyy-MM-dd``.
    """
    kind = format.lower()
    if kind == "csv":
        return write_named_csv(df, output_path, f"{name}_export.csv")
    if kind != "json":
        raise ValueError(f"Unsupported format: {format}")
    return write_named_json(df, output_path, f"{name}_export.json", keep_nulls)


def write_quality_report(report: DataFrame, output_path: str, folder: str = "quality_reports") -> str:
    """Save a quality report as JSON under ``output_path/folder``, replacing it."""
    path = fsys.join(output_path, folder)
    report.write.mode("overwrite").options(**JSON_DEFAULTS).json(path)
    return path


def read_quality_report(spark: SparkSession, path: str) -> DataFrame:
    """A saved quality report with the types it was written with."""
    return spark.read.schema(QUALITY_REPORT_SCHEMA).options(**JSON_DEFAULTS).json(path)
