"""File and directory operations for any file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import DataFrameWriter, SparkSession

# Maps Hadoop's ``fs.s3a.`` endpoint and credential settings to Arrow option names.
S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}

# Directories created by this process. Only these are ever deleted.
_created_paths: set[str] = set()


class Folder:
    """A directory accessed via the Hadoop FileSystem API. Names and patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def find(self, pattern: str) -> list[str]:
        """Return sorted names matching a glob, or an empty list if the directory is missing."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        if not (
            statuses := self._system.globStatus(
                self._hadoop_path(f"{escaped_path}/{pattern}")
            )
        ):
            return []
        # Join the paths in the JVM, as one Py4J call per path takes far longer than the listing.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        root = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
        return sorted(f",{joined_paths[1:-1]}".split(f",{root}/")[1:])

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._system.exists(self._resolve(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._system.getFileStatus(self._hadoop_path(self.path)).isFile()

    def size_bytes(self) -> int:
        """Return the total size in bytes of the directory or file at this path."""
        return self._system.getContentSummary(self._hadoop_path(self.path)).getLength()

    def write(self, name: str, content: bytes = b"") -> None:
        """Atomically create a small file, and fail if it exists."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_name = f"_draft-{uuid.uuid4().hex}" if content else name
        with closing(self._system.create(self._resolve(temp_name), False)) as file:
            file.write(content)
        if temp_name != name:
            self.move(temp_name, f"{self.path}/{name}")

    def touch(self, name: str) -> None:
        """Create an empty file, and fail if it exists."""
        self.write(name)

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._resolve(name))) as file:
            return file.readAllBytes().decode()

    def first_value(self, name: str, default: str) -> str:
        """Return the file's contents, first creating it with ``default`` if it does not exist."""
        if not self.exists(name):
            self.write(name, default.encode())
        return self.read(name)

    def move(self, name: str, new_path: str) -> None:
        """Move a file within the file system, creating parent directories as needed."""
        target = self._hadoop_path(new_path)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._resolve(name), target):
            raise OSError(f"could not move {self.path}/{name} to {new_path}")

    def create_from(self, writer: DataFrameWriter, compression: str = "snappy") -> None:
        """Create the directory by writing Parquet to it, and fail if it exists."""
        writer.parquet(self.path, mode="errorifexists", compression=compression)
        _created_paths.add(self.path)

    def remove_if_made_here(self) -> int:
        """Delete the directory if this process created it via `create_from`; return bytes freed."""
        if self.path not in _created_paths:
            return 0
        size = self.size_bytes()
        self._system.delete(self._hadoop_path(self.path), True)
        _created_paths.discard(self.path)
        return size

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def resolve_arrow_path(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Resolve ``path`` to an Arrow file system and path, using Spark's endpoint and credentials."""
    if s3_match := re.fullmatch(r"s3a?://(([^/]+).*?)/*", path):
        return S3FileSystem(**s3_options(spark, bucket=s3_match[2])), s3_match[1]
    return FileSystem.from_uri(Folder(spark, path).uri)


def s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Convert ``fs.s3a.`` settings to Arrow options. Per-bucket settings override global ones."""
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def get_setting(name: str) -> str | None:
        return hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}") or hadoop_conf.get(
            f"fs.s3a.{name}"
        )

    options = {
        option: value
        for name, option in S3_OPTIONS.items()
        if (value := get_setting(name))
    }
    return options | {
        "scheme": (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        )
    }
