"""Versions of stored tables, each committed by one rename.

Data files are written to folders of their own first.  A version is a small
numbered JSON file that says which folders make up the table, and renaming it
into place is the commit: readers see all of a run's changes or none, and a run
that is killed before leaves the table as it was.  If another run commits in
between, the change is applied anew to that run's version, so none is lost.
Older versions and their folders stay readable.

The commit needs a file system whose rename is atomic and refuses an existing
target, such as HDFS or a local disk.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Versions:
    """The versions in ``folder``; the one with the greatest number counts."""

    def __init__(self, spark: SparkSession, folder: str):
        hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
        self._io = spark._jvm.org.apache.commons.io.IOUtils
        self._path = hadoop.Path
        self._folder = hadoop.Path(folder)
        self._files = self._folder.getFileSystem(conf)
        self._context = hadoop.FileContext.getFileContext(self._files.getUri(), conf)
        self._no_overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)

    def latest(self) -> tuple[int, dict | None]:
        """Number and content of the latest version; 0 and ``None`` before the first."""
        if not self._files.exists(self._folder):
            return 0, None
        names = [status.getPath().getName() for status in self._files.listStatus(self._folder)]
        number = max((int(n) for n in names if n.isdigit()), default=0)
        return number, self._read(number) if number else None

    def _read(self, number: int) -> dict:
        stream = self._files.open(self._path(self._folder, str(number)))
        try:
            return json.loads(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self, number: int, content: dict) -> bool:
        """Make ``content`` version ``number``; false if that version exists already."""
        draft = self._path(self._folder, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(json.dumps(content).encode())
        stream.close()
        try:
            self._context.rename(self._context.makeQualified(draft), self._context.makeQualified(self._path(self._folder, str(number))), self._no_overwrite)
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            return False
        return True

    def update(self, change: Callable[[dict | None], dict]) -> dict:
        """Commit what ``change`` makes of the latest version, which it gets again if another run was faster."""
        while True:
            number, content = self.latest()
            changed = change(content)
            if changed == content or self.commit(number + 1, changed):
                return changed
