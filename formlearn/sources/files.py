"""Filesystem-agnostic I/O for small files: markers, model settings and reports."""

from contextlib import closing
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, name: str):
    """Look up a JVM class by qualified name, which is much faster than traversing each package."""
    return getattr(spark._jvm, name)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a fully qualified Hadoop path.

    Python workers have no JVM access. PyArrow supports shared mounts, HDFS, S3, GCS and Azure.
    """
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if needed and return its fully qualified path, including the scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the paths as one string to limit Py4J calls; a long-running stream has many markers.
    statuses = fs.listStatus(hadoop_path)
    java_paths = get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    paths = (
        get_java_class(spark, "scala.Predef")
        .genericWrapArray(java_paths)
        .mkString("\n")
        .splitlines()
    )
    return sorted(path.rpartition("/")[2] for path in paths)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file, creating parent directories. Fail if the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
