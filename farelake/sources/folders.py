"""Folder operations on any Spark-supported file system, using the Hadoop FileSystem API.

The library never deletes a caller-supplied folder. It deletes only inside scratch folders that
it created in the same run. All other deletion is delegated to the folder's owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from farelake.errors import RemovalNeeded


@dataclass(frozen=True)
class Folder:
    """A path and the session used to access it. ``folder / name`` returns a child path.

    ``remover`` is an owner-supplied callback that deletes a path under the folder. Jobs call it for files
    dropped from a layer. Without it, those files are hidden from readers but remain in storage.
    """

    spark: SparkSession
    path: str
    remover: Callable[[str], None] | None = None

    def __truediv__(self, name: str) -> Folder:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"not the name of a file or folder: {name!r}")
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self._file_system.isDirectory(self._location):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._location)
        )
        # Join the paths in the JVM to avoid one Py4J call per entry.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def visible_names(self) -> list[str]:
        """List the entries that Spark reads as data, excluding markers and logs."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return (
            self._file_system.getContentSummary(self._location).getLength()
            if self.exists()
            else 0
        )

    def file_count(self) -> int:
        """Return the number of files at or below this path."""
        return (
            self._file_system.getContentSummary(self._location).getFileCount()
            if self.exists()
            else 0
        )

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        self._file_system.createNewFile(self._location)

    def write_lines(self, lines: Iterable[str]) -> None:
        """Write lines to a small text file at this path."""
        with closing(self._file_system.create(self._location)) as file:
            file.write("".join(f"{line}\n" for line in lines).encode())

    def read_lines(self) -> list[str]:
        """Return the newline-terminated lines of a small text file, or an empty list if it does not exist."""
        if not self.exists():
            return []
        with closing(self._file_system.open(self._location)) as file:
            return bytes(file.readAllBytes()).decode().split("\n")[:-1]

    def move_to(self, target: Folder) -> None:
        """Move this staged folder to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._location.getParent())
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self, folders: Sequence[Folder]) -> None:
        """Delete the given folders under this one using the owner's ``remover`` callback."""
        paths = [folder.path for folder in folders]
        if paths and self.remover is None:
            raise RemovalNeeded(paths)
        for path in paths:
            self.remover(path)

    def new_scratch(self, remove_on_exit: bool = False) -> Folder:
        """Create a uniquely named scratch subfolder whose ``remover`` can delete only within that subfolder."""
        scratch = self / f"farelake-{uuid.uuid4().hex}"
        scratch._file_system.mkdirs(scratch._location)
        if remove_on_exit:
            scratch._file_system.deleteOnExit(scratch._location)

        def remove_scratch_path(path: str) -> None:
            if not f"{path}/".startswith(
                f"{scratch.path}/"
            ) or ".." in path.removeprefix(scratch.path).split("/"):
                raise RemovalNeeded([path])
            scratch._file_system.delete(Folder(self.spark, path)._location, True)

        return replace(scratch, remover=remove_scratch_path)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    @property
    def _settings(self) -> JavaObject:
        return self.spark._jsc.hadoopConfiguration()

    @cached_property
    def _location(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(self._settings)


def get_checkpoint_folder(output: Folder) -> Folder:
    """Return a stream's checkpoint folder, nested in its output so the two stay paired and share a lifecycle."""
    return output / "_checkpoint"
