"""Tables that change together, by a single switch at the end of a run.

A run never touches what is stored.  It writes its tables to new folders, then
publishes a small file that lists the folders now in use.  The file appears
whole, by a rename, so readers see either all of a run's changes or none, and a
run that stopped half-way can simply be repeated.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


class Versions:
    """The tables stored under ``root``, each as a list of Parquet folders."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self._root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._number, self._tables = self._newest()

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        listed = self._path(f"{self._root}/_versions")
        if not self._files.exists(listed):
            home = self._path(self._root)
            if self._files.exists(home) and any(
                    found.isFile() and found.getPath().getName()[0] not in "._" for found in self._files.listStatus(home)):
                raise ValueError(f"{self._root} exists, but holds files that are no versioned tables")
            return 0, {}
        names = [status.getPath().getName() for status in self._files.listStatus(listed)]
        number = max((int(name) for name in names if name.isdigit()), default=0)
        if not number:
            return 0, {}
        text = self._spark.read.text(f"{self._root}/_versions/{number}", wholetext=True).first()
        return number, json.loads(text["value"])

    def folders(self, name: str) -> list[str]:
        """Folders that hold table ``name``, oldest first; none if there is no such table yet."""
        return [f"{self._root}/{folder}" for folder in self._tables.get(name, [])]

    def read(self, name: str) -> DataFrame | None:
        """Table ``name`` with the rows of all its folders, or None if there is none yet."""
        folders = self.folders(name)
        return self._spark.read.parquet(*folders) if folders else None

    def write(self, name: str, rows: DataFrame) -> str:
        """Write ``rows`` to a new folder for table ``name`` and return its path.  It is not in use before :meth:`publish`."""
        folder = self.new_folder(name)
        rows.write.parquet(folder)
        return folder

    def new_folder(self, name: str) -> str:
        """A path for table ``name`` that nothing uses yet."""
        return f"{self._root}/{name}-{uuid.uuid4().hex}"

    def publish(self, replaced: Mapping[str, Sequence[str]] | None = None,
                extended: Mapping[str, Sequence[str]] | None = None) -> None:
        """Switch to the given folders: tables in ``replaced`` have these only, those in ``extended`` have these too.

        Fails, and changes nothing, if another run has published since this one started.
        """
        tables = dict(self._tables)
        for name, folders in (replaced or {}).items():
            tables[name] = [folder.rsplit("/", 1)[-1] for folder in folders]
        for name, folders in (extended or {}).items():
            tables[name] = [*tables.get(name, []), *[folder.rsplit("/", 1)[-1] for folder in folders]]
        draft = self._path(f"{self._root}/_versions/draft-{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        try:
            out.write(bytearray(json.dumps(tables).encode()))
        finally:
            out.close()
        target = self._path(f"{self._root}/_versions/{self._number + 1}")
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"another run has changed the tables in {self._root}; repeat this one")
        self._number, self._tables = self._number + 1, tables
