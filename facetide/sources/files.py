"""File and directory operations on any file system accessible to the Spark session."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory, including its parents, if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory, in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, defaulting to the session's scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def set_modification_time(spark: SparkSession, path: str, epoch_seconds: int) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_seconds * 1_000, -1)


def new_backup_folder(spark: SparkSession, table: str) -> str:
    """Create a backup directory under ``<table>-replaced`` for data removed from the table. Jobs never clean it up."""
    folder = f"{table.rstrip('/')}-replaced/{uuid4().hex}"
    make_folder(spark, folder)
    return folder


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small UTF-8 file if it does not exist, and return whether this call created it."""

    def write(staging_path: str) -> None:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    return write_atomically(spark, path, write)


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], bool | None]
) -> bool:
    """Create ``path`` atomically, and return whether this call created it.

    ``write`` writes to a sibling staging path, hidden from readers by its leading underscore. That path is then
    renamed, unless ``write`` returns False. An existing path is left unchanged, so retries are idempotent.
    Like Spark's own streaming checkpoints, this requires a file system with atomic renames.
    """
    if exists(spark, path):
        return False
    staging = ManagedPath(
        spark, _get_fs_and_path(spark, path)[1].getParent().toString() or ".", "_draft"
    )
    try:
        if write(staging.path) is False or exists(spark, path):
            return False
        rename(spark, staging.path, path)
        return True
    finally:
        staging.remove()


class ManagedPath:
    """A uniquely named file or directory. A running job only ever deletes paths that it created this way."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _get_fs_and_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)
