"""Small file-system calls made from the Spark driver.

These go through the Hadoop ``FileSystem`` of the running session, so they
work on any URI the cluster can read (``hdfs://``, object stores, ``file:``).
Only metadata operations live here; data is always written by Spark tasks.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class OutputExistsError(FileExistsError):
    """An output folder that must be new already exists."""

    def __init__(self, path: str):
        super().__init__(f"[PATH_ALREADY_EXISTS] Path {path} already exists.")
        self.path = path


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def qualify(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified URI of its file system."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; false if ``dst`` exists, which then stays as it is."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        context.rename(hadoop.Path(qualify(spark, src)), hadoop.Path(qualify(spark, dst)), options)
    except Exception as err:
        if "FileAlreadyExists" in str(err) or exists(spark, dst):
            return False
        raise
    return True


def matched(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Folders and files that ``path``, which may be a glob, names."""
    fs, p = _fs_and_path(spark, path)
    found = fs.globStatus(p) or []
    named = [(bool(status.isDirectory()), str(status.getPath().toString())) for status in found]
    return [name for is_dir, name in named if is_dir], [name for is_dir, name in named if not is_dir]


def literal(path: str) -> str:
    """A glob that matches only ``path``, whatever characters its names hold."""
    return re.sub(r"([\\*?{}\[\]])", r"\\\1", path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete the folder ``path``, which the calling job created earlier in the same run.

    Only for a job's own intermediate folders; never for a path that came
    from a caller, a setting or the data.
    """
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def create_new(spark: SparkSession, path: str, text: str = "") -> bool:
    """Create ``path`` holding ``text`` unless it exists; true if this call made it.

    The text is written under a hidden name first, so ``path`` never holds
    part of it, wherever a writer stops.
    """
    parent, name = parent_and_name(path)
    fs, draft = _fs_and_path(spark, f"{parent}/_{name}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if rename(spark, str(draft.toString()), path):
        return True
    fs.delete(draft, False)
    return False


def read_small_text(spark: SparkSession, path: str) -> str:
    """The whole content of a small text file (markers, manifests)."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` (empty if missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(p))


def parent_and_name(path: str) -> tuple[str, str]:
    trimmed = path.rstrip("/")
    cut = trimmed.rfind("/")
    return trimmed[:cut], trimmed[cut + 1:]
