"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Spark writes this marker to the output directory on commit. The option enables it on clusters that turn it off.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join(directory: str, *parts: str) -> str:
    """Join path components onto ``directory``, which may be a URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def get_uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, URI-encoded path without the scheme or host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file or a committed Spark output directory."""
    return exists(spark, join(path, SUCCESS_MARKER)) or is_file(spark, path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the direct children of ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def compute_fingerprint(spark: SparkSession, *paths: str, salt: str = "") -> str:
    """Return a short hash of the paths' names, file counts, sizes and modification times to detect input changes."""
    digest = hashlib.sha256(salt.encode())
    for path in paths:
        fs, hadoop_path = _resolve(spark, path)
        summary = fs.getContentSummary(hadoop_path)
        mtime = fs.getFileStatus(hadoop_path).getModificationTime()
        digest.update(
            f"{path} {summary.getFileCount()} {summary.getLength()} {mtime}\n".encode()
        )
    return digest.hexdigest()[:16]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.rename(hadoop_path, _resolve(spark, new_path)[1]):
        raise OSError(f"Cannot rename {path} to {new_path}.")


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for scratch directories created by the current run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    write_bytes(spark, path, text.encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()
