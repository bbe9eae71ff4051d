"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from contextlib import ExitStack
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store path, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI of this path."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """The sorted names of the folder's entries; none if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def leaves(self) -> list[str]:
        """List full paths of files and empty folders at or under this path, even hidden ones."""
        file_system, pattern = self._resolve()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        scala = self.spark._jvm.scala
        leaves: set[str] = set()
        # Fetch each directory level as one string, since a Py4J call per entry would be slow.
        while statuses := file_system.globStatus(pattern):
            jvm_paths = scala.Predef.genericWrapArray(
                hadoop.FileUtil.stat2Paths(statuses)
            )
            level_paths = jvm_paths.mkString("\0").split("\0")
            leaves = leaves - {path.rpartition("/")[0] for path in level_paths} | set(
                level_paths
            )
            pattern = hadoop.Path(pattern, "*")
        return sorted(leaves)

    def new_draft(self) -> "Folder":
        """Return a unique staging path in this folder, ignored by Spark readers until committed."""
        return self / "_drafts" / uuid4().hex

    def commit_as(self, target: "Folder") -> None:
        """Commit this staging folder by renaming it to `target`, which must not already exist."""
        file_system, source = self._resolve()
        _, destination = target._resolve()
        if file_system.exists(destination):
            raise FileExistsError(f"another job has already written {target.path}")
        if not file_system.rename(source, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def new_temporary(
        self, prefix: str, exit_stack: ExitStack | None = None
    ) -> "Folder":
        """Create a unique subfolder, deleted when `exit_stack` closes or the application exits."""
        child = self / f"{prefix}-{uuid4().hex}"
        file_system, path = child._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        if exit_stack is not None:
            exit_stack.callback(file_system.cancelDeleteOnExit, path)
            exit_stack.callback(file_system.delete, path, True)
        return child

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, which must not already exist."""
        file_system, path = (self / name)._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
