"""File system utilities for any storage that Spark supports."""

import uuid
from posixpath import dirname, join

from pyspark.sql import SparkSession

# Run ID that prefixes the name of every file or directory this process is allowed to delete.
_THIS_RUN = uuid.uuid4().hex[:16]

# Suffix for replaced files that this process does not own and must not delete.
REPLACED_SUFFIX = ".replaced"


def make_run_scoped_name(label: str) -> str:
    """Prefix ``label`` with the run ID to mark a file or directory as owned by this run."""
    return f"{_THIS_RUN}-{label}"


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def address(self) -> str:
        """Return the directory's fully qualified URI."""
        return self._files.makeQualified(self._root).toUri().toString()

    def is_mounted(self) -> bool:
        """Return whether the directory is on a local or mounted file system (``file`` scheme)."""
        return self._files.getUri().getScheme() == "file"

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._path(name))

    def create(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._path(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._path(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def data_files(self, name: str = "") -> list[str]:
        """Recursively list non-hidden files in a subdirectory, as paths relative to it."""
        paths = []
        for status in (
            self._files.listStatus(self._path(name)) if self.exists(name) else []
        ):
            child = status.getPath().getName()
            if child.startswith(("_", ".")):
                continue
            if status.isFile():
                paths.append(child)
            else:
                paths += [
                    f"{child}/{file}" for file in self.data_files(join(name, child))
                ]
        return paths

    def rename(self, source: str, target: str) -> None:
        """Rename without overwriting, creating the target's parent directories if needed."""
        target_path = self._path(target)
        if self._files.exists(target_path):
            raise FileExistsError(target_path.toString())
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._path(source), target_path):
            raise OSError(
                f"Could not rename {source} to {target} in {self._root.toString()}"
            )

    def delete_own(self, name: str) -> None:
        """Delete a path only if this run named it with :func:`make_run_scoped_name`."""
        if name.rpartition("/")[2].startswith(_THIS_RUN):
            self._files.delete(self._path(name), True)

    def retire(self, name: str, archive_dir: str) -> None:
        """Delete a file or directory if this run owns it; otherwise move it to ``archive_dir``.

        Archived data files get an extra suffix because readers using a glob such as
        ``**/*.parquet`` also scan hidden directories.
        """
        self.delete_own(name)
        if not self.exists(name):
            return
        if self._files.getFileStatus(self._path(name)).isFile():
            self.rename(name, f"{archive_dir}/{name}{REPLACED_SUFFIX}")
        else:
            for file in self.data_files(name):
                if not file.endswith(REPLACED_SUFFIX):
                    self.rename(f"{name}/{file}", f"{name}/{file}{REPLACED_SUFFIX}")
            self.rename(name, f"{archive_dir}/{name}")

    def read_text(self, name: str) -> str:
        """Read an entire small file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = join(dirname(name), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, name)

    def _path(self, name: str):
        return self._hadoop_path(self._root, name) if name else self._root
