"""Sets of tables under one root, of which one is current; a new set replaces it in a single step."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class TableSets:
    """Folders of tables, and pointer files that say which one is current.

    Each pointer is a small file with a number for its name and a folder's name
    for its content; the highest complete one counts. Pointers are only ever
    added, and last, so a writer that stops at any point leaves the set that was
    there. Of two writers that want to add the same number, one fails. Works on
    any file system that Hadoop knows, as nothing is renamed or overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.made: list[str] = []
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _pointers(self) -> list[int]:
        folder = self._path(os.path.join(self.root, "current"))
        return sorted(int(f.getPath().getName()) for f in self._fs.listStatus(folder)) if self._fs.exists(folder) else []

    def _target(self, number: int) -> str | None:
        """The folder that a pointer names, or None if its writer stopped before the end of the line."""
        stream = self._fs.open(self._path(os.path.join(self.root, "current", f"{number:08d}")))
        try:
            name = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return os.path.join(self.root, name.strip()) if name.endswith("\n") else None

    def current(self) -> str | None:
        """The folder of the current set, or None before the first one."""
        return next((found for n in reversed(self._pointers()) if (found := self._target(n))), None)

    def count(self) -> int:
        """How many sets have been current so far."""
        return sum(self._target(n) is not None for n in self._pointers())

    def begin(self) -> str:
        """A folder for a new set, which nobody sees before ``publish``."""
        self.made.append(os.path.join(self.root, f"set-{uuid.uuid4().hex[:12]}"))
        return self.made[-1]

    def publish(self, folder: str) -> None:
        """Make a complete set current."""
        number = max(self._pointers(), default=0) + 1
        stream = self._fs.create(self._path(os.path.join(self.root, "current", f"{number:08d}")), False)
        try:
            stream.write(bytearray(f"{os.path.basename(folder)}\n".encode()))
        finally:
            stream.close()

    def remove_replaced(self) -> list[str]:
        """Delete the sets that this object made and that aren't current; whoever still reads them must be done."""
        current = self.current()
        gone = [folder for folder in self.made if folder != current and self._fs.delete(self._path(folder), True)]
        self.made = [folder for folder in self.made if folder == current]
        return gone
