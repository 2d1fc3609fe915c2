"""Distinguish missing or corrupt table files from cluster failures."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Spark, Hadoop and Delta Lake errors that indicate missing or corrupt data files or commit records.
_CORRUPTION_ERROR_MARKERS = (
    "FAILED_READ_FILE",
    "PATH_NOT_FOUND",
    "MALFORMED_RECORD_IN_PARSING",
    "ChecksumException",
    "DELTA_LOG_FILE_NOT_FOUND",
    "DELTA_MISSING_PART_FILES",
    "DELTA_STATE_RECOVER_ERROR",
    "DELTA_TRUNCATED_TRANSACTION_LOG",
    "DELTA_VERSIONS_NOT_CONTIGUOUS",
)


class CorruptTableError(Exception):
    """Raised when a table exists but its files cannot be read."""


@contextmanager
def detect_corruption(path: str) -> Iterator[None]:
    """Raise :class:`CorruptTableError` on a missing or corrupt file. Other errors propagate."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        for marker in _CORRUPTION_ERROR_MARKERS:
            if marker in str(error):
                raise CorruptTableError(f"{path} cannot be read ({marker})") from error
        raise
