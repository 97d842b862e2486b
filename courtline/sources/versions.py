"""Tables whose groups of rows are replaced one by one, under readers' eyes.

Each change writes the new rows of the changed groups to a folder of its own,
and then a new list that tells for every group which folder holds it. Readers
follow the newest complete list. So they see the state before a change or after
it, groups can become empty, and a change that stops half-way leaves no trace.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def newest_list(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the newest complete list below ``path``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/groups")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
    for name in sorted(names, reverse=True):
        folder = f"{path}/groups/{name}"
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")):
            return int(name.split("-")[0]), folder
    return 0, None


def read_groups(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest list: the key columns, what was stored with them, and ``folder``."""
    folder = newest_list(spark, path)[1]
    return spark.read.parquet(folder) if folder else None


def replace_groups(path: str, rows: DataFrame, groups: DataFrame, keys: list[str]) -> str:
    """Make the groups listed in ``groups`` hold exactly ``rows``; other groups stay.

    The rows are stored by their last key, so that readers of one group skip the others.
    Returns the folder that holds these rows and no others.
    """
    spark, name = rows.sparkSession, uuid.uuid4().hex
    folder = f"{path}/rows/folder={name}"
    rows.write.partitionBy(keys[-1]).parquet(folder)
    listed, old = groups.withColumn("folder", F.lit(name)), read_groups(spark, path)
    if old is not None:
        listed = listed.unionByName(old.join(groups, keys, "left_anti"))
    number = newest_list(spark, path)[0] + 1
    listed.write.parquet(f"{path}/groups/{number:09d}-{name}")
    return folder


def read_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """All rows of the table as of now."""
    groups = read_groups(spark, path)
    if groups is None:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("folder", T.StringType())])
    return (spark.read.schema(stored).parquet(f"{path}/rows")
            .join(groups.select(*keys, "folder"), [*keys, "folder"], "left_semi")
            .select(*schema.fieldNames()))
