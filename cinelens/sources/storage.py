"""Where jobs write their tables, and how a table is replaced atomically.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is a shared file system every executor can reach.  When the
setting is absent and Spark runs in local mode, a fresh local folder is taken;
on a cluster an absent setting is an error, because a machine-local folder
would not survive the loss of an executor.

A published table is a folder of immutable versions plus numbered
``_CURRENT-<n>`` pointer files; the highest names the live version.  A new
version is fully written (Spark's commit protocol makes the folder appear only
when all tasks succeeded) before its pointer file is created with a
file-system rename, so readers see the old or the new table, never a
half-written one, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinelens-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job``; a new unique one unless ``run_id`` is given."""
    return f"{checkpoint_root(spark)}/cinelens/{job}/{run_id or uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath, jvm


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically: write a temporary sibling, then rename it into place.

    The target must not exist yet; nothing is overwritten or deleted.
    """
    fs, hpath, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, hpath):
        raise RuntimeError(f"could not create {path}: it exists already")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def _pointer_numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    fs, _, jvm = _fs(spark, folder)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}-*"))
    numbers = []
    for status in found or []:
        suffix = status.getPath().getName()[len(name) + 1:]
        if suffix.isdigit():
            numbers.append(int(suffix))
    return sorted(numbers)


def write_pointer(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Record a new value of the pointer ``name`` in ``folder`` as the next numbered file.

    Readers take the highest number, so switching to the new value is the
    atomic creation of one file; earlier values stay as they were.
    """
    numbers = _pointer_numbers(spark, folder, name)
    following = (numbers[-1] + 1) if numbers else 0
    write_text_file(spark, f"{folder}/{name}-{following:012d}", text)


def read_pointer(spark: SparkSession, folder: str, name: str) -> str | None:
    """The latest value of the pointer ``name`` in ``folder``, or None."""
    numbers = _pointer_numbers(spark, folder, name)
    if not numbers:
        return None
    return read_text_file(spark, f"{folder}/{name}-{numbers[-1]:012d}")


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None, label: str = "") -> str:
    """Write ``df`` as a new version of ``table_dir`` and make it current; returns its path.

    ``label`` starts the version's name, so a resumed job can tell whether its version is live.
    """
    spark = df.sparkSession
    version = f"v-{label}{uuid.uuid4().hex}"
    path = f"{table_dir}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_pointer(spark, table_dir, "_CURRENT", version)
    return path


def current(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the live version of ``table_dir``, or None if nothing was published."""
    version = read_pointer(spark, table_dir, "_CURRENT")
    return f"{table_dir}/{version.strip()}" if version else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = current(spark, table_dir)
    return spark.read.parquet(path) if path else None
