"""Hadoop FileSystem helpers for any storage that Spark can read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Restarts rely on success markers and on overwrites dropping all old partitions, regardless of cluster defaults.
REPLACE_OPTIONS = {MARKER_OPTION: "true", "partitionOverwriteMode": "static"}


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know the cluster's default file system."""
        filesystem, path = self._resolve("")
        return filesystem.makeQualified(path).toUri().toASCIIString()

    def is_mounted(self) -> bool:
        """Return whether the directory is on a locally mounted file system rather than in remote storage."""
        return self.uri().startswith("file:")

    def has(self, name: str) -> bool:
        filesystem, path = self._resolve(name)
        return filesystem.exists(path)

    def is_complete(self) -> bool:
        """Return whether the directory has the success marker of a completed Spark write."""
        return self.has(SUCCESS_MARKER)

    def matches(self, pattern: str) -> bool:
        filesystem, path = self._resolve(pattern)
        return bool(filesystem.globStatus(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted matching paths, relative to this directory."""
        filesystem, path = self._resolve(pattern)
        depth = pattern.count("/") + 1
        if not (statuses := filesystem.globStatus(path)):
            return []
        # Concatenate in the JVM, since fetching thousands of paths individually over Py4J takes seconds.
        jvm = self.spark._jvm
        paths = jvm.scala.Predef.genericWrapArray(
            jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        ).mkString("\n")
        return sorted("/".join(name.split("/")[-depth:]) for name in paths.split("\n"))

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        filesystem, path = self._resolve(name)
        filesystem.create(path, True).close()

    def rename(self, name: str, new_name: str) -> None:
        filesystem, path = self._resolve(name)
        if self.has(new_name) or not filesystem.rename(
            path, self._resolve(new_name)[1]
        ):
            raise OSError(f"{self.path}/{name} could not be renamed to {new_name}.")

    def remove_empty(self, name: str) -> None:
        """Delete a directory, failing if it is not empty."""
        filesystem, path = self._resolve(name)
        filesystem.delete(path, False)

    def partition_columns(self) -> list[str]:
        """Infer the partition columns from the directory layout, outermost first."""
        filesystem, path = self._resolve("")
        entries = filesystem.listStatusIterator(path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if "=" in name:
                return [
                    name.partition("=")[0],
                    *Folder(self.spark, f"{self.path}/{name}").partition_columns(),
                ]
            if name.startswith("part-"):
                break
        return []

    def _resolve(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )
