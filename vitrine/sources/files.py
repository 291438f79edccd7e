"""File-system helpers that work on any Hadoop file system the session can reach."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession

from vitrine.session import local_path


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path in it, for tasks that write single files.

    Names are taken as they are, with spaces and per cent signs. A scheme that
    cannot be reached from Python raises.
    """
    scheme, found, rest = path.partition("://")
    if not found or scheme == "file":
        return fs.LocalFileSystem(), local_path(path)
    authority, _, name = rest.partition("/")
    system, base = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return system, f"{base.rstrip('/')}/{name}"


def file_exists(system: fs.FileSystem, path: str) -> bool:
    return system.get_file_info(path).type != fs.FileType.NotFound


def _fs(spark: SparkSession, path: str, raw: bool = False):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = hpath.getFileSystem(conf)
    if raw and fs.getClass().getName().endswith("LocalFileSystem") and hasattr(fs, "getRawFileSystem"):
        # the local file system keeps a hidden checksum file beside each file;
        # the raw one moves and writes exactly the named file
        fs = fs.getRawFileSystem()
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile()]


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Bytes of every data file under ``folder``, sub-folders included, without hidden ones."""
    fs, p = _fs(spark, folder)
    found, listed = {}, fs.listFiles(p, True)
    while listed.hasNext():
        status = listed.next()
        path = str(status.getPath().toString())
        if not any(part[:1] in "._" for part in path[len(str(fs.makeQualified(p).toString())):].split("/") if part):
            found[path] = int(status.getLen())
    return found


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def rename(spark: SparkSession, src: str, dst: str, replace: bool = True) -> None:
    """Move ``src`` to ``dst`` in one step; an existing file ``dst`` is overwritten when ``replace``."""
    fs, s = _fs(spark, src, raw=True)
    _, d = _fs(spark, dst)
    if fs.exists(d) and not replace:
        raise FileExistsError(dst)
    if replace and fs.getClass().getName().endswith("RawLocalFileSystem"):
        # a local rename replaces an existing file in one step
        if not fs.rename(s, d):
            raise OSError(f"could not move {src} to {dst}")
        return
    if replace:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(s.toUri(), conf)
        overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        ctx.rename(s, d, _rename_options(jvm, overwrite))
        return
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def _rename_options(jvm, option):
    arr = jvm.java.lang.reflect.Array.newInstance(option.getClass(), 1)
    arr[0] = option
    return arr


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path, raw=True)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
