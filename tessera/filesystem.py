"""Files on shared storage (hdfs, s3a, gs, abfs, file, ...), which need not be mounted anywhere.

On the driver, paths are resolved by Hadoop's FileSystem API; these helpers move small
files only: package archives and lookup indexes.  In tasks, Arrow's file systems read and
write whole objects by the same paths.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    _, fs, target = _open(spark, path)
    return fs.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    _, fs, target = _open(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    _, fs, target = _open(spark, path)
    fs.mkdirs(target)


def write_bytes(spark: SparkSession, path: str, blocks) -> None:
    """Write an iterable of byte blocks as one file, replacing a file of that name."""
    _, fs, target = _open(spark, path)
    out = fs.create(target, True)
    try:
        for block in blocks:
            out.write(bytearray(block))
    finally:
        out.close()


# --------------------------------------------------------------------------- in tasks

def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


@lru_cache(maxsize=16)
def _remote(base: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(base)


def _resolve(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a path, and the path within it."""
    path = local_path(path)
    if "://" not in path:
        return arrow_fs.LocalFileSystem(), path
    scheme, _, rest = path.partition("://")
    host, _, below = rest.partition("/")
    system, root = _remote(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{host}/")
    return system, f"{root.rstrip('/')}/{below}"


def path_exists(path: str) -> bool:
    system, place = _resolve(path)
    return system.get_file_info(place).type != arrow_fs.FileType.NotFound


def write_file(path: str, data: bytes | memoryview) -> None:
    """Write an object under a unique temporary name, then move it into place."""
    system, place = _resolve(path)
    new = f"{place}.tmp-{uuid.uuid4().hex}"
    try:
        try:
            out = system.open_output_stream(new, compression=None)
        except FileNotFoundError:  # the first file of its folder
            system.create_dir(place.rpartition("/")[0], recursive=True)
            out = system.open_output_stream(new, compression=None)
        with out:
            out.write(data)
        system.move(new, place)
    except BaseException:
        if system.get_file_info(new).type != arrow_fs.FileType.NotFound:
            system.delete_file(new)
        raise


def read_file(path: str) -> bytes | None:
    """The bytes of an object; None if there is none."""
    system, place = _resolve(path)
    if system.get_file_info(place).type != arrow_fs.FileType.File:
        return None
    with system.open_input_stream(place) as source:
        return source.read()


def read_range(path: str, start: int, size: int) -> bytes:
    """Some bytes of an object, counted from its end if ``start`` is negative; fewer where it ends."""
    system, place = _resolve(path)
    with system.open_input_file(place) as source:
        return source.read_at(size, start if start >= 0 else max(0, source.size() + start))


def move(path: str, target: str) -> None:
    system, place = _resolve(path)
    goal = _resolve(target)[1]
    system.create_dir(goal.rpartition("/")[0], recursive=True)
    system.move(place, goal)


def merge(folder: str, target: str) -> None:
    """Move a folder's contents into another one: whole subfolders where the target has none yet."""
    system, place = _resolve(folder)
    if not path_exists(target) or system.get_file_info(place).type == arrow_fs.FileType.File:
        move(folder, target)
        return
    for entry in system.get_file_info(arrow_fs.FileSelector(place)):
        merge(f"{folder}/{entry.base_name}", f"{target}/{entry.base_name}")
    system.delete_dir(place)


def remove_folder(path: str) -> None:
    """Remove a folder that the caller has made in this run; nothing if it isn't there."""
    system, place = _resolve(path)
    if system.get_file_info(place).type == arrow_fs.FileType.Directory:
        system.delete_dir(place)
