"""Typed scans and writes of the chat tables and logs.

Tables live as ``<root>/<name>.parquet`` (a file or a folder of parts), or
as JSON lines when ``fmt="json"``.  Streaming reads use the same schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.sources.schemas import TABLES


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "json": ".jsonl"}.get(fmt, "")
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan one table or log with its declared schema (never inferred)."""
    schema = TABLES[name]
    path = table_path(root, name, fmt)
    if streaming:
        reader = spark.readStream.schema(schema).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if is_directory(spark, path):
            return reader.load(path)
        # A table kept as one file: stream the folder, picking that file only.
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).load(root)
    return spark.read.schema(schema).format(fmt).load(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder of parts that the caller wrote earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (works on any Hadoop file system)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def distinct_log(log: DataFrame) -> DataFrame:
    """A log with its late exact repeats removed (rows equal in ``seq`` are copies)."""
    return log.dropDuplicates(["seq"])


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet",
                partition_by: list[str] | None = None, compression: str | None = None) -> str:
    """Write a table and return its path."""
    writer = df.write.mode(mode).format(fmt)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, cutting its lineage at a stored table."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
