"""Listing, renaming and JSON metadata I/O on any file system that Spark is configured for."""

import json
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_RENAME_THREADS = 16


def glob_escape(text: str) -> str:
    """Escape glob metacharacters so that the text is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


def _get_staging_path(directory: str) -> str:
    return posixpath.join(
        posixpath.dirname(directory), "_next", posixpath.basename(directory)
    )


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API, supporting any URI scheme that Spark can read."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop_class("Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._claimed: set[str] = set()

    def _hadoop_class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def spells_any_name(self, directory: str) -> bool:
        """Return whether non-ASCII file names can be written under ``directory``.

        On a local disk, a JVM started without a UTF-8 locale replaces non-ASCII characters with '?'.
        """
        is_local = self.qualified(directory).startswith("file:")
        return (
            not is_local
            or self._gateway.jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
        )

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths of the matching files and directories."""
        fs, hadoop_path = self._open(pattern)
        matches = self._hadoop_class("FileUtil").stat2Paths(fs.globStatus(hadoop_path))
        if not matches:
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per path.
        return sorted(
            getattr(self._gateway.jvm, "scala.Predef")
            .genericWrapArray(matches)
            .mkString("\0")
            .split("\0")
        )

    def move(self, source: str, target: str) -> None:
        """Rename atomically, creating missing parent directories and overwriting any file at the target."""
        fs, target_path = self._open(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path):
            rename_enum = self._hadoop_class("Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop_class("FileContext").getFileContext(
                fs.getUri(), self._conf
            )
            context.rename(self._path(source), target_path, options)
        elif not fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}.")

    def move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Run ``(source, target)`` renames concurrently, since they are I/O-bound."""
        with ThreadPoolExecutor(_RENAME_THREADS) as pool:
            list(pool.map(lambda move: self.move(*move), moves))

    def vacate(self, path: str) -> str:
        """Back up any existing output at ``path`` and return the path, ready for a new write.

        Existing output is moved to a sibling ``_replaced`` directory, which Spark's readers ignore,
        so a mistyped output path cannot cause data loss.
        """
        if self.exists(path):
            parent, _, name = self.qualified(path).rpartition("/")
            self.move(path, f"{parent}/_replaced/{name}-{uuid.uuid4().hex}")
        return path

    def publish(self, source_dir: str, target_dir: str) -> None:
        """Replace ``target_dir`` with ``source_dir`` so that ``published`` always resolves to a complete directory.

        The rename to the staging path is the commit point. File systems cannot swap two directories atomically,
        so readers use the staging path until the new directory has been moved into place.
        """
        staging_path = self.vacate(_get_staging_path(self._moved_up(target_dir)))
        self.move(source_dir, staging_path)
        self.vacate(target_dir)
        self._moved_up(target_dir)

    def _moved_up(self, directory: str) -> str:
        if (current_path := self.published(directory)) != directory:
            self.move(current_path, directory)
        return directory

    def published(self, directory: str) -> str:
        """Return the path to read: ``directory`` itself, or its staging path if ``publish`` was interrupted."""
        staging_path = _get_staging_path(directory)
        return (
            staging_path
            if not self.exists(directory) and self.exists(staging_path)
            else directory
        )

    def claim(self, directory: str) -> str:
        """Create a directory that must not already exist, and track it so that ``release`` can delete it."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self.make_folder(directory)
        self._claimed.add(directory)
        return directory

    def release(self, directory: str) -> None:
        """Delete a directory that this instance created with ``claim``. Any other path is rejected."""
        if directory not in self._claimed:
            raise PermissionError(f"{directory} was not created by this run.")
        self._claimed.remove(directory)
        fs, hadoop_path = self._open(directory)
        fs.delete(hadoop_path, True)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a new hidden staging directory under ``parent`` and delete it on exit."""
        staging_dir = self.claim(f"{parent}/_staging-{uuid.uuid4().hex}")
        try:
            yield staging_dir
        finally:
            self.release(staging_dir)

    def write_json(self, path: str, value: object) -> None:
        """Write a small JSON file atomically, so that readers never see a partial write."""
        parent, _, name = path.rpartition("/")
        temp_path = f"{parent}/_{name}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._open(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(value, indent=2).encode())
        self.move(temp_path, path)

    def read_json(self, path: str):
        fs, hadoop_path = self._open(path)
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())
