"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve ``path`` to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and folders that match a glob pattern, sorted by path."""
    fs, glob_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(glob_path) or []]


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the sorted paths that match a glob pattern, relative to ``folder``."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(glob_path) or [])
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]


def move_once(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, unless an earlier attempt or another process has already done so."""
    fs, dest_path = _resolve_hadoop_path(spark, destination)
    if fs.exists(dest_path):
        return
    fs.mkdirs(dest_path.getParent())
    cause = None
    try:
        if fs.rename(_resolve_hadoop_path(spark, source)[1], dest_path):
            return
    except Py4JJavaError as error:
        cause = error
    if not fs.exists(dest_path):
        raise OSError(f"could not move {source} to {destination}") from cause


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_text_if_intact(spark: SparkSession, path: str) -> str | None:
    """Like ``read_text``, but return None for a missing or unreadable (e.g. mid-rewrite) file."""
    try:
        return read_text(spark, path) if exists(spark, path) else None
    except Py4JJavaError:
        return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small UTF-8 file, overwriting any existing contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically so that readers never see a partial write."""
    if exists(spark, path):
        raise FileExistsError(path)
    write_text(spark, f"{path}.draft", text)
    move_once(spark, f"{path}.draft", path)


class TemporaryFolder:
    """A temporary folder created by this run. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._target = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._target):
            raise FileExistsError(path)
        self._system.mkdirs(self._target)
        self._system.deleteOnExit(self._target)

    def keep(self) -> None:
        """Prevent the folder from being deleted on application exit."""
        self._system.cancelDeleteOnExit(self._target)

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._system.delete(self._target, True)
        self._system.cancelDeleteOnExit(self._target)
