"""Small file-system operations through Hadoop's FileSystem (works on HDFS / object
stores as well as local disks): existence checks, commit markers and renames."""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    f, p = _fs(spark, path)
    return bool(f.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or replace a small file in one step: it is written under a temporary name and
    then renamed, so a reader never finds it empty or half written."""
    f, p = _fs(spark, path)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    temporary = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_{uuid.uuid4().hex}.tmp")
    out = f.create(temporary, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(f.getUri(), conf)
    files.rename(f.makeQualified(temporary), f.makeQualified(p), options)


def create_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file unless it exists, and say whether this call did.

    Of several writers that try at once, exactly one succeeds, and readers never see the file half written: it is
    written under a temporary name, which the store then changes only if the final name is free.
    """
    f, p = _fs(spark, path)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    temporary = f"{path}.{uuid.uuid4().hex}.tmp"
    write_marker(spark, temporary, text)
    try:
        if f.getUri().getScheme() == "file":  # a local rename replaces what is there, a link doesn't
            at = lambda name: jvm.java.io.File(f.makeQualified(jvm.org.apache.hadoop.fs.Path(name)).toUri()).toPath()
            jvm.java.nio.file.Files.createLink(at(path), at(temporary))
        else:
            no_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(f.getUri(), conf)
            files.rename(f.makeQualified(jvm.org.apache.hadoop.fs.Path(temporary)), f.makeQualified(p), no_options)
        return True
    except Py4JJavaError as err:
        if "FileAlreadyExistsException" in str(err.java_exception.getClass()):
            return False
        raise
    finally:
        f.delete(jvm.org.apache.hadoop.fs.Path(temporary), False)


def rename(spark: SparkSession, path: str, to: str) -> None:
    f, p = _fs(spark, path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(to)
    f.mkdirs(target.getParent())
    f.rename(p, target)


def is_folder(spark: SparkSession, path: str) -> bool:
    f, p = _fs(spark, path)
    return bool(f.exists(p) and f.getFileStatus(p).isDirectory())


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    f, p = _fs(spark, path)
    stream = f.open(p)
    jvm = spark.sparkContext._jvm
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(text)


def list_names(spark: SparkSession, path: str) -> list[str]:
    if not exists(spark, path):
        return []
    f, p = _fs(spark, path)
    return sorted(str(s.getPath().getName()) for s in f.listStatus(p))


def date_in_order(spark: SparkSession, folders: list[str]) -> None:
    """Date the files in ``folders`` one second apart, folder by folder, the last ones now."""
    found = []
    for folder in folders:
        f, p = _fs(spark, folder)
        found += sorted((s.getPath() for s in f.listStatus(p) if not s.getPath().getName().startswith(("_", "."))), key=str)
    now = int(time.time())
    for i, path in enumerate(reversed(found)):
        f.setTimes(path, (now - i) * 1000, -1)


def move_files(spark: SparkSession, src_dir: str, dst_dir: str, prefix: str) -> None:
    """Move the data files of a finished write into ``dst_dir``, renaming each with
    ``prefix`` (a rename is atomic per file on HDFS and local disks), then drop the
    emptied staging folder, which this run created."""
    f, src = _fs(spark, src_dir)
    jvm = spark.sparkContext._jvm
    for status in f.listStatus(src):
        name = str(status.getPath().getName())
        if name.startswith("_") or name.startswith("."):
            continue
        f.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(f"{dst_dir.rstrip('/')}/{prefix}{name}"))
    f.delete(src, True)
