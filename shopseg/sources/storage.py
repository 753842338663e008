"""Where stage tables live, and how they are written and recognised as complete.

Stage tables go to a shared folder that every executor can reach. The cluster names
it in ``spark.checkpoint.dir``; a local session without that setting gets a fresh
scratch folder of its own. A stage write counts as finished only when Spark's output
committer has written its ``_SUCCESS`` marker: an overwrite removes the old files and
the marker first, so a write that stopped part-way is never mistaken for a done one.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written stage tables."""
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set: name a folder on shared storage for stage tables"
        )
    base = tempfile.mkdtemp(prefix="shopseg-")
    spark.conf.set(CHECKPOINT_DIR_KEY, base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for one job over one input, so that a rerun finds its earlier stages."""
    from shopseg import __version__

    digest = hashlib.sha1("\x1f".join((__version__, *keys)).encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/shopseg/{job}/{digest}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def input_files(spark: SparkSession, folder: str) -> list[str]:
    """Name, size and time of every file below ``folder`` (or of the file of that name)."""
    fs, hpath = _hadoop_fs(spark, folder)
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return sorted(found)


def input_state(spark: SparkSession, folder: str) -> str:
    """A digest of ``input_files``.

    Stage tables are kept in a folder named after it, so that tables computed from other
    inputs are never taken for current ones.
    """
    return hashlib.sha1("\n".join(input_files(spark, folder)).encode("utf-8")).hexdigest()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder. Callers pass only folders that they made themselves in this run."""
    fs, hpath = _hadoop_fs(spark, path)
    fs.delete(hpath, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds a finished write."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spreads a frame over the cluster when it arrives in fewer partitions than there
    are task slots (a single large input file, say), so that the write and every later
    scan of the written table run in parallel. Inputs that are already split are left
    alone, so at scale this adds no shuffle."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def write_stage(df: DataFrame, path: str, parallel: bool = False) -> DataFrame:
    """Replaces a stage table and returns it read back from storage.

    Reading back cuts the lineage: later stages start from files, so a lost executor
    recomputes at most the current stage. ``parallel`` spreads a large stage first.
    """
    write_parquet(spread(df) if parallel else df, path, "overwrite")
    return df.sparkSession.read.parquet(path)


def reuse_or_write(spark: SparkSession, path: str, build) -> DataFrame:
    """Returns the finished stage table at ``path``, or builds, writes and returns it."""
    if is_complete(spark, path):
        return spark.read.parquet(path)
    return write_stage(build(), path)
