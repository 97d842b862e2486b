"""Stream sources over stored tables and upserts that can be repeated."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from courtline.session import materialize
from courtline.sources.versions import read_rows, replace_groups


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: a folder of files, or one file.

    New files dropped into the folder arrive as new micro-batches; progress
    lives in the query's checkpoint, so a restart neither loses nor repeats
    files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path.replace("file:", "", 1)
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0


def upsert_groups(path: str, updates: DataFrame, keys: list[str], group: list[str],
                  schema: T.StructType) -> None:
    """Put ``updates`` in the place of the stored rows with the same ``keys``.

    ``group`` names those of the keys, or columns that follow from them, by which
    the table is stored. Only the groups that the updates touch are written again,
    and all of them come into force at once. A batch that is repeated after a stop
    leaves the same table.
    """
    updates = materialize(updates.select(*schema.fieldNames()), "updates")
    touched = updates.select(*group).distinct()
    stored = read_rows(updates.sparkSession, path, schema, group).join(touched, group, "left_semi")
    merged = stored.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    replace_groups(path, merged, touched, group)


def run_available(query) -> None:
    """Wait for an availableNow query to drain its source, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
