"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    if not statuses:
        return []
    # Fetch all paths as one string, "{parent/a,parent/b}", because each JVM call is slow.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    parent = paths[0].toString().rpartition("/")[0]
    return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. An existing target is never overwritten."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by renaming a temporary file. Fails if ``path`` exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically; see :func:`create_file`."""
    create_file(spark, path, text.encode())


class CreatedFileTracker:
    """Track the paths a writer creates during this run so that it can only delete its own."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def new_folder(self, parent: str, prefix: str) -> str:
        """Generate and track a unique folder path under ``parent``."""
        path = f"{parent}/{prefix}-{uuid4().hex}"
        self._paths.add(path)
        return path

    def create_text(self, path: str, text: str) -> None:
        """Create a small file atomically and track its path."""
        create_text(self._spark, path, text)
        self._paths.add(path)

    def discard(self, path: str) -> None:
        """Delete ``path`` if this tracker created it; otherwise do nothing."""
        if path in self._paths:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)
