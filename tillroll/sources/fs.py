"""Path operations through the session's Hadoop file system, so they work
the same on a local folder, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme included)."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString())


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(path, is_directory) of the entries directly below ``path``."""
    fs, p = _fs_path(spark, path)
    return [(str(s.getPath().toString()), bool(s.isDirectory())) for s in fs.listStatus(p)]


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, creating ``dst``'s parent folder."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def touch(spark: SparkSession, path: str, mtime_ms: int | None = None) -> None:
    """Create an empty file (and set its modification time)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()
    if mtime_ms is not None:
        fs.setTimes(p, int(mtime_ms), -1)


def set_mtime(spark: SparkSession, path: str, mtime_ms: int) -> None:
    fs, p = _fs_path(spark, path)
    fs.setTimes(p, int(mtime_ms), -1)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file in one call (replacing it)."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def replace_content(spark: SparkSession, src: str, dst: str) -> None:
    """Give the file ``dst`` the content of ``src``, keeping its modification time."""
    fs, s = _fs_path(spark, src)
    target, d = _fs_path(spark, dst)
    modified = target.getFileStatus(d).getModificationTime()
    copy = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy
    if not copy(fs, s, target, d, False, True, spark.sparkContext._jsc.hadoopConfiguration()):
        raise OSError(f"could not replace {dst}")
    target.setTimes(d, modified, -1)
