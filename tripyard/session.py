"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import contextlib
import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side table may have to be broadcast to every task.
# Side tables here are file listings, schema groups and day lists; 2 million
# compact rows stay well below Spark's broadcast limits.
BROADCAST_MAX_ROWS = 2_000_000
# The JVM never compiles methods with more bytecode than this.
COMPILED_METHOD_BYTES = 8000


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables, streaming checkpoints and intermediate results are written below
    it, so that every executor sees them and they survive a lost executor.
    Only a local session without the setting gets a private folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tripyard-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/tripyard/{label}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it is proven small; else leave it to AQE.

    The row count is one cheap action on a side table.  Beyond the bound the
    join stays a shuffle join, which adaptive execution may still turn into a
    broadcast at run time if the real size allows.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Run a block with a session setting, then put the old one back."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def write_wide_rows(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows with many parsed columns to a work folder.

    Spark fuses such a projection into one method that the JVM only
    interprets, so stages with too large a method run without that fusion here.
    """
    with setting(df.sparkSession, "spark.sql.codegen.hugeMethodLimit", str(COMPILED_METHOD_BYTES)):
        df.write.mode(mode).option("compression", "zstd").parquet(path)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (Hadoop file system of the path)."""
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p))


def modified_time(spark: SparkSession, path: str) -> dt.datetime:
    """When a file was last changed, in UTC without a zone."""
    fs, p = _filesystem(spark, path)
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=fs.getFileStatus(p).getModificationTime())


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file, replacing its content."""
    fs, p = _filesystem(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_note(spark: SparkSession, path: str) -> str:
    """The content of a file written by ``write_note`` (empty if it is missing)."""
    fs, p = _filesystem(spark, path)
    if not fs.exists(p):
        return ""
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that this session made."""
    fs, p = _filesystem(spark, path)
    fs.delete(p, True)


def move_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file in one step; fails if the target exists."""
    fs, p = _filesystem(spark, source)
    to = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(to) or not fs.rename(p, to):
        raise FileExistsError(f"{target} was written by someone else")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files in ``path`` (none if it is missing)."""
    fs, p = _filesystem(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of ``path`` (none if it is missing)."""
    fs, p = _filesystem(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
    )
