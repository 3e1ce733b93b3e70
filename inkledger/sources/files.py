"""Helpers for directory listings and small marker files on the session's configured Hadoop file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_path(spark, location)
    return file_system.isFile(path)


def make_directory(spark: SparkSession, location: str) -> None:
    file_system, path = resolve_path(spark, location)
    file_system.mkdirs(path)


def qualified(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent locations compare equal."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def data_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each file name in ``folder`` to its size in bytes, excluding the hidden and marker files Spark ignores."""
    file_system, path = resolve_path(spark, folder)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in file_system.listStatus(path)
    }
    return {
        name: sizes[name] for name in sorted(sizes) if not name.startswith(("_", "."))
    }


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the partition values of the ``column=value`` directories in ``folder``."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    ]


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
    file_system, path = resolve_path(spark, f"{folder}/{name}")
    _, temp_path = resolve_path(spark, f"{folder}/.{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{folder}/{name} was written by another run")
