"""File system operations missing from the DataFrame API. They work on any storage that Spark can read."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Resolve a relative path against the working directory. Absolute paths are returned unchanged."""
    fs, jvm_path = hadoop_path(spark, path)
    return path if jvm_path.isAbsolute() else fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    entries = fs.listStatus(jvm_path) if fs.exists(jvm_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def data_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the sizes of a directory's top-level, non-hidden files by name, or an empty dict if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    entries = fs.listStatus(jvm_path) if fs.exists(jvm_path) else []
    sizes = {
        entry.getPath().getName(): entry.getLen() for entry in entries if entry.isFile()
    }
    return {
        name: size for name, size in sizes.items() if not name.startswith(("_", "."))
    }


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getContentSummary(jvm_path).getLength()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
