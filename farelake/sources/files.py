"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

from farelake.workspace import unique_name

LISTING_COLUMNS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}
"""The schema of Spark's ``binaryFile`` source, which only opens files when ``content`` is selected."""

_EXTRA_LEVELS = 3


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A file system location such as ``s3a://bucket/lake``. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        self._file_system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return (
            self._file_system.makeQualified(self._at("")).toUri().getPath().rstrip("/")
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._file_system.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._file_system.isFile(self._at(name))

    def create(self) -> None:
        self._file_system.mkdirs(self._at(""))

    def children(self, name: str = "") -> list[str]:
        """List the names of a directory's immediate children, excluding those that Spark treats as hidden."""
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._at(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def with_hidden_folders(self) -> str:
        """Return a glob that lets a recursive Spark reader find all files, even in hidden directories like ``_late``.

        Spark skips directories starting with ``_`` or ``.`` unless a glob matches them explicitly. This glob matches
        them at every existing depth, plus three more levels for directories created while a stream is running.
        """
        root = escape_glob(self.uri().rstrip("/"))
        if self.is_file() or not self.exists():
            return root
        depth = 0
        while len(
            self._file_system.globStatus(self._hadoop_path(root + "/*" * (depth + 1)))
        ):
            depth += 1
        return f"{root}/{{,{','.join('*/' * level + '[_.]*' for level in range(depth + _EXTRA_LEVELS))}}}"

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._file_system.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def copy(self, name: str, new_name: str) -> None:
        """Copy a small file or directory. The destination must not exist."""
        fs = self._file_system
        if self.exists(new_name) or not self._copy(
            fs, self._at(name), fs, self._at(new_name), False, fs.getConf()
        ):
            raise OSError(f"could not copy {name} to {new_name} in {self.path}")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        target = self._at(new_name)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._at(name), target
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")


class ScratchFolder(Folder):
    """A uniquely named temporary directory that Spark's readers skip. This library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = unique_name("_scratch")
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def discard(self) -> None:
        self._file_system.delete(self._at(""), True)
