"""Directory operations using the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the Spark session. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_hadoop(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def arrow_uri(self) -> str:
        """The URI for accessing this directory with ``pyarrow.fs`` on executors."""
        return re.sub(
            r"^s3a:",
            "s3:",
            self._files.makeQualified(self._location).toUri().toASCIIString(),
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    @property
    def depth(self) -> int:
        """The number of segments in the directory's absolute path."""
        return self._files.makeQualified(self._location).depth()

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._files.exists(self._inside(name))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in self._matches(pattern)
        ]

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._matches(pattern))

    def any_file(self, name: str) -> str | None:
        """Return the relative path of one data file in a subdirectory, if any, without a full listing."""
        entries = self._files.listStatusIterator(self._inside(name))
        while entries.hasNext():
            file_name = entries.next().getPath().getName()
            if not file_name.startswith(("_", ".")):
                return f"{name}/{file_name}"
        return None

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._files.open(self._inside(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        with closing(self._files.create(self._inside(name), True)) as stream:
            stream.write(text.encode())

    def move(self, name: str, target: str) -> None:
        """Move a file or subdirectory within the same file system. The target must not exist."""
        destination = self._to_hadoop(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._inside(name), destination):
            raise OSError(f"could not move {self.path}/{name} to {target}")

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Create a unique temporary subdirectory and delete it on exit, unless the block raises an exception."""
        name = uuid.uuid4().hex
        self._files.mkdirs(self._inside(name))
        yield f"{self.path}/{name}"
        self._files.delete(self._inside(f"{name}/_SUCCESS"), False)
        self._files.delete(self._inside(name), True)

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return (
            self._files.globStatus(self._to_hadoop(f"{escaped_path}/{pattern}")) or []
        )

    def _inside(self, name: str):
        return self._to_hadoop(f"{self.path}/{name}")
