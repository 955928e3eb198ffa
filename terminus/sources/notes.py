"""Small numbered notes in a shared folder, each written once by one writer.

Jobs that write to the same warehouse at the same time agree through such notes: a
number belongs to whoever writes its note first, and a note is complete as soon
as it can be seen. A writer prepares its note under a name of its own and then gives
it the number's name, which fails if that name is taken. This needs a file system
whose renames never replace a file, such as HDFS, or a mounted folder, where
a hard link does the same.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Notes:
    """The notes of one folder: numbers from 1 on, each with a small dict."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(folder)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._known: dict[int, dict] = {}

    def numbers(self) -> set[int]:
        if not self._files.exists(self._folder):
            return set()
        names = [found.getPath().getName() for found in self._files.listStatus(self._folder)]
        return {int(name) for name in names if name.isdigit()}

    def get(self, number: int) -> dict:
        """One note. A note never changes, so it is read once."""
        if number not in self._known:
            stream = self._files.open(self._path(self._folder, str(number)))
            try:
                self._known[number] = json.loads(bytes(stream.readAllBytes()))
            finally:
                stream.close()
        return self._known[number]

    def read(self) -> dict[int, dict]:
        """All notes by number."""
        return {number: self.get(number) for number in sorted(self.numbers())}

    def put(self, number: int, note: dict) -> bool:
        """Write a note unless its number is taken; of several writers exactly one gets True."""
        self._files.mkdirs(self._folder)
        # Behind a mounted view stands the file system that has to keep names apart.
        folder = self._files.resolvePath(self._folder)
        draft, target = self._path(folder, f".{uuid.uuid4().hex}"), self._path(folder, str(number))
        files = folder.getFileSystem(self._files.getConf())
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(note).encode()))
        stream.close()
        if files.getUri().getScheme() != "file":
            written = not files.exists(target) and files.rename(draft, target)
        else:
            try:
                os.link(draft.toUri().getPath(), target.toUri().getPath())
                written = True
            except FileExistsError:
                written = False
        files.delete(draft, False)
        return written

    def add(self, make: Callable[[dict[int, dict]], dict]) -> tuple[int, dict]:
        """Write ``make(all earlier notes)`` under the next number.

        If another writer takes that number first, ``make`` is called again with its
        note among the earlier ones, so every note is made knowing all before it.
        """
        while True:
            earlier = self.read()
            number, note = max(earlier, default=0) + 1, make(earlier)
            if self.put(number, note):
                return number, note
