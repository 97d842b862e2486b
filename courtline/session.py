"""Session construction and the shared work folder for checkpoints and tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution re-plans joins from
# runtime sizes (broadcast only when a side is measured small, split skewed
# partitions otherwise), and UTC keeps scrape timestamps stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "courtline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and every executor can reach.

    This is ``spark.checkpoint.dir``. Where that is unset, a folder inside the
    session's warehouse takes its place, which Spark already needs to share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the shared folder."""
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)
    return path


def materialize(df: DataFrame, name: str = "rows", partition_by: list[str] | None = None
                ) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it from there.

    For a result that several branches of one plan read: the upstream shuffles
    run once, readers prune columns, and the lineage of later stages stops at
    the written files, so a lost executor costs a re-read. Two tables stored
    this way also join safely on hot keys, because adaptive execution splits
    the large partitions of a join only when both sides come straight from a
    shuffle of stored rows.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.partitionBy(partition_by or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
