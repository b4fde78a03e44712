"""Files as the cluster's file systems see them: listing, moving and claiming names.

Nothing here deletes a file that it did not write itself."""

from __future__ import annotations

import os
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

#: Names that Spark's readers leave out of every listing.
HIDDEN = ("_", ".")


class Storage:
    """The file systems that a session can reach, by path."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.path = self.jvm.org.apache.hadoop.fs.Path  # looked up once, as each look-up asks the JVM
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def at(self, path: str):
        """The file system of a path, and the path in its full form."""
        plain = self.path(path)
        system = plain.getFileSystem(self.conf)
        return system, system.makeQualified(plain)

    def exists(self, path: str) -> bool:
        system, full = self.at(path)
        return system.exists(full)

    def names(self, folder: str) -> list[str]:
        """Names in a folder; none if it does not exist."""
        system, full = self.at(folder)
        return [s.getPath().getName() for s in system.listStatus(full)] if system.exists(full) else []

    def state(self, path: str) -> tuple[int, int] | None:
        """Length and modification time in milliseconds of a file, None if there is none."""
        system, full = self.at(path)
        if not system.exists(full):
            return None
        found = system.getFileStatus(full)
        return found.getLen(), found.getModificationTime()

    def tree(self, root: str) -> list[tuple[str, str, int, int]]:
        """Every regular file below a folder, names that start with '_' or '.' included:
        full path, path below the folder, length and modification time."""
        system, top = self.at(root)
        start, found, files = len(top.toString()) + 1, [], system.listFiles(top, True)
        while files.hasNext():
            file = files.next()
            path = file.getPath().toString()
            found.append((path, path[start:], file.getLen(), file.getModificationTime()))
        return found

    def url(self, path: str) -> str:
        """A path as Spark's file metadata spells it."""
        return self.path(self.at(path)[1].toString()).toUri().toString()

    def rename(self, source: str, target: str) -> bool:
        """Give a file or folder another path, unless that is taken or lies elsewhere."""
        (system, a), (other, b) = self.at(source), self.at(target)
        if system.getUri().toString() != other.getUri().toString() or system.exists(b):
            return False
        system.mkdirs(b.getParent())
        return system.rename(a, b)

    def copy(self, source: str, target: str) -> None:
        """Copy a file, also to another file system, and check its length there.  A copy
        that does not end well is removed again."""
        (system, a), (other, b) = self.at(source), self.at(target)
        if other.exists(b):
            raise OSError(f"{target} exists")
        other.mkdirs(b.getParent())
        try:
            self.jvm.org.apache.hadoop.fs.FileUtil.copy(system, a, other, b, False, False, self.conf)
            if system.getFileStatus(a).getLen() != other.getFileStatus(b).getLen():
                raise OSError(f"{target} is not a whole copy of {source}")
        except Exception:
            other.delete(b, False)
            raise

    def claim(self, path: str) -> bool:
        """Create an empty file if nobody has; of several callers one succeeds."""
        system, full = self.at(path)
        system.mkdirs(full.getParent())
        if full.toUri().getScheme() == "file":  # where Hadoop looks and creates in two steps
            try:
                os.close(os.open(urlsplit(full.toString()).path, os.O_CREAT | os.O_EXCL))
                return True
            except FileExistsError:
                return False
        try:
            system.create(full, False).close()
            return True
        except Exception:
            if system.exists(full):
                return False
            raise
