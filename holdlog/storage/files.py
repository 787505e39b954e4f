"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Paths created by this process. Nothing outside them is ever deleted.
_own_paths: set[str] = set()


class Folder:
    """A folder identified by a path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._root = self._hadoop.Path(path)
        self._fs = self._root.getFileSystem(self._conf)

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Fetch all paths as a single string, since one JVM call per entry would be much slower.
        paths = self._hadoop.FileUtil.stat2Paths(self._fs.listStatus(self._root))
        joined = (
            getattr(self._spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def modified_at(self, name: str) -> float | None:
        """Return an entry's modification time in epoch seconds, or None if it does not exist."""
        entry = self._entry(name)
        return (
            self._fs.getFileStatus(entry).getModificationTime() / 1000
            if self._fs.exists(entry)
            else None
        )

    def touch(self, name: str) -> None:
        """Create an empty file; fail if it already exists."""
        self.write(name, b"")

    def write(self, name: str, content: bytes) -> None:
        """Create a small file; fail if it already exists."""
        with closing(self._fs.create(self._entry(name), False)) as file:
            file.write(content)

    def read(self, name: str, max_bytes: int = 2**30) -> bytes:
        with closing(self._fs.open(self._entry(name))) as file:
            return bytes(file.readNBytes(max_bytes))

    def publish(self, staged_name: str, name: str) -> None:
        """Rename `staged_name` to `name`, overwriting it, so that readers never see a partial file."""
        self._rename(staged_name, name, "OVERWRITE")

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry; fail if the destination already exists."""
        self._rename(name, new_name, "NONE")

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name that this process owns and may later delete."""
        return self.as_own(f"{prefix}{uuid.uuid4().hex[:12]}")

    def as_own(self, name: str) -> str:
        """Register the entry `name` as owned by this process; fail if it already exists."""
        if self.modified_at(name) is not None:
            raise FileExistsError(f"{self.path}/{name} is there already")
        _own_paths.add(f"{self.path}/{name}")
        return name

    def remove_own(self, name: str) -> bool:
        """Delete an entry if this process owns it or its top-level subfolder. Return whether it was deleted."""
        path = f"{self.path}/{name}"
        if _own_paths.isdisjoint(
            [path, f"{self.path}/{name.partition('/')[0]}"]
        ) or ".." in name.split("/"):
            return False
        self._fs.delete(self._entry(name), True)
        _own_paths.discard(path)
        return True

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield the name of a hidden temporary subfolder that is deleted on exit."""
        name = self.new_name("_scratch-")
        try:
            yield name
        finally:
            self.remove_own(name)

    def _rename(self, name: str, new_name: str, mode: str) -> None:
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = getattr(rename_enum, mode)
        context = self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        context.rename(self._entry(name), self._entry(new_name), options)

    def _entry(self, name: str) -> JavaObject:
        return self._fs.makeQualified(self._hadoop.Path(self._root, name))
