"""Small file-system operations through the Hadoop FileSystem API of the session.

These touch metadata only (listings, renames, timestamps, one header line); data
always moves through Spark readers and writers.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Metadata calls to object stores are latency-bound; a month can hold thousands
# of files, so per-file calls run on a small thread pool.
METADATA_THREADS = 32


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[str]:
    """Data files under ``path``, skipping hidden names, sorted by path."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    stack = [p]
    while stack:
        for status in fs.listStatus(stack.pop()):
            name = status.getPath().getName()
            if _hidden(name):
                continue
            if status.isDirectory():
                if recursive:
                    stack.append(status.getPath())
            else:
                out.append(status.getPath().toString())
    return sorted(out)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Immediate sub-folders of ``path`` (hidden ones included), sorted."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, without its line break; None for an empty file.

    Compressed files (``.gz``, ``.bz2``, ...) are decompressed by the codec their
    name implies, as Spark's readers do.
    """
    jvm = spark.sparkContext._jvm
    p, fs = _path(spark, path)
    raw = fs.open(p)
    try:
        codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration())
        codec = codecs.getCodec(p)
        stream = codec.createInputStream(raw) if codec is not None else raw
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        raw.close()


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    p, fs = _path(spark, path)
    fs.create(p).close()


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, creating the parent folder of ``dst``."""
    s, fs = _path(spark, src)
    d, _ = _path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    p, fs = _path(spark, path)
    fs.setTimes(p, int(millis), -1)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    p, fs = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def first_lines(spark: SparkSession, paths: list[str]) -> list[str | None]:
    """First line of each file, read concurrently; same order as ``paths``."""
    if len(paths) <= 1:
        return [first_line(spark, p) for p in paths]
    with ThreadPoolExecutor(max_workers=min(METADATA_THREADS, len(paths))) as pool:
        return list(pool.map(lambda p: first_line(spark, p), paths))


def move_all(spark: SparkSession, pairs: list[tuple[str, str]]) -> None:
    """Rename many (src, dst) pairs concurrently."""
    if not pairs:
        return
    with ThreadPoolExecutor(max_workers=min(METADATA_THREADS, len(pairs))) as pool:
        list(pool.map(lambda sd: move(spark, sd[0], sd[1]), pairs))
