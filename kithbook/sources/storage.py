"""File operations that use the Hadoop FileSystem API to support any storage Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Recursively list the files Spark reads from a path, with size and modification time."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    files = {}
    for status in fs.listStatus(hadoop_path):
        entry = status.getPath().toString()
        if entry.rpartition("/")[2].startswith(("_", ".")):
            continue
        if status.isDirectory():
            files |= list_data_files(spark, entry)
        else:
            files[entry] = f"{status.getLen()} bytes at {status.getModificationTime()}"
    return files


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder. Fails if the target already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, target = _get_filesystem_and_path(spark, new_path)
    if fs.exists(target):
        raise FileExistsError(new_path)
    if not fs.rename(hadoop_path, target):
        raise OSError(f"could not rename {path} to {new_path}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Callers must only pass folders they created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_on_exit(spark: SparkSession, path: str) -> None:
    """Like :func:`remove`, but deferred until the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
