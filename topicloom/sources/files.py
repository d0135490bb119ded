"""File system utilities for any storage reachable through the session's Hadoop configuration."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

_WRITE_BUFFER_BYTES = 2**20


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory is empty. The directory must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return not fs.listStatusIterator(hadoop_path).hasNext()


def list_partition_numbers(spark: SparkSession, folder: str, label: str) -> list[int]:
    """Return the values of the ``<label>=<number>`` partition directories in ascending order."""
    name_parts = (name.partition("=") for name in list_names(spark, folder))
    return sorted(int(number) for prefix, _, number in name_parts if prefix == label)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def write_file(spark: SparkSession, path: str, lines: Iterable[str] = ()) -> None:
    """Write a new UTF-8 file without starting a Spark job. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        buffer = bytearray()
        for line in lines:
            buffer += f"{line}\n".encode()
            if len(buffer) >= _WRITE_BUFFER_BYTES:
                stream.write(buffer)
                buffer.clear()
        stream.write(buffer)
    finally:
        stream.close()
