"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import time
import uuid
from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import SparkSession


class Folder:
    """A local or remote path that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child._path, child.path = self._path.suffix(f"/{name}"), f"{self.path}/{name}"
        return child

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        parent = copy.copy(self)
        parent._path, parent.path = self._path.getParent(), self.path.rpartition("/")[0]
        return parent

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_empty(self) -> bool:
        """Return whether the folder exists and has no entries, including hidden ones."""
        return self.exists() and not self._files.listStatus(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder, recursively."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def publish(self, write: Callable[[Folder], None]) -> None:
        """Create this folder and its contents atomically.

        ``write`` populates a hidden sibling staging directory, which is then renamed into place. A failed
        write is never visible to readers, and nothing is ever overwritten. Like Spark's own streaming
        checkpoints, this requires a file system with atomic renames.
        """
        self.parent.publish_at_first_of([self], write)

    def publish_at_first_of(
        self, destinations: Iterable[Folder], write: Callable[[Folder], None]
    ) -> Folder:
        """Publish atomically to the first of ``destinations`` under this folder that no other writer has claimed."""
        staging_dir = self / f"_staged-{uuid.uuid4().hex}"
        write(staging_dir)
        for destination in destinations:
            if not destination.exists() and self._files.rename(
                staging_dir._path, destination._path
            ):
                # If another writer won the race, the rename moved the staging directory inside that writer's folder.
                staging_dir = destination / staging_dir.name
                if not staging_dir.exists():
                    return destination
            elif not destination.exists():
                raise OSError(
                    f"Could not rename {staging_dir.path} to {destination.path}."
                )
        raise FileExistsError(
            f"Another job published in {self.path} first; is it writing to the same table?"
        )

    def touch_files(self) -> None:
        """Recursively set the modification time of all files in the folder to the current time."""
        files = self._files.listFiles(self._path, True)
        while files.hasNext():
            self._files.setTimes(files.next().getPath(), int(time.time() * 1000), -1)

    def write_note(self, name: str, text: str) -> None:
        """Write a short text file into the folder."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create((self / name)._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        stream = self._files.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedFolders:
    """Tracks the folders created by the current run. The library never deletes any others."""

    def __init__(self) -> None:
        self._published: dict[str, Folder] = {}
        self._shared: dict[str, Folder] = {}

    def add(self, folder: Folder, within: Folder | None = None) -> None:
        """Track an immutable published folder and the parent folders created with it, up to ``within``."""
        self._published[folder.path] = folder
        while within and folder.path != within.path:
            folder = folder.parent
            self._shared[folder.path] = folder

    def create(self, folder: Folder) -> None:
        """Create a shared folder if it does not exist. Other runs may also publish into it."""
        if not folder.exists():
            self.create(folder.parent)
            folder.create()
            self._shared[folder.path] = folder

    def remove(self, folder: Folder) -> bool:
        """Delete what this run created at or under ``folder``, and return whether the folder no longer exists."""
        if any(
            path in self._published
            for path in accumulate(folder.path.split("/"), "{}/{}".format)
        ):
            folder._files.delete(folder._path, True)
            self._published.pop(folder.path, None)
            return not folder.exists()
        for path in [
            path for path in self._published if path.startswith(f"{folder.path}/")
        ]:
            self.remove(self._published[path])
        for path, shared_dir in sorted(self._shared.items(), reverse=True):
            if f"{path}/".startswith(f"{folder.path}/") and shared_dir.is_empty():
                shared_dir._files.delete(self._shared.pop(path)._path, False)
        return not folder.exists()
