"""Directory operations on the Hadoop file system that Spark resolves for a path."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory path on a Hadoop-compatible file system. The directory need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._location)

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def names(self, must_exist: bool = False) -> list[str]:
        """List the names of the directory's direct children."""
        if not self.exists():
            if must_exist:
                raise FileNotFoundError(self.path)
            return []
        # Concatenate the paths in the JVM; one Py4J call per entry would be slow on a long journal.
        jvm = self.spark._jvm
        statuses = self._system.listStatus(self._location)
        children = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        paths = jvm.scala.Predef.genericWrapArray(children).mkString("\n")
        return [path.rpartition("/")[2] for path in paths.splitlines()]


class ScratchDirectory(Folder):
    """A randomly named directory owned by this process. No other `Folder` supports deletion."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")

    def publish_as(self, target: Folder) -> None:
        """Atomically rename the completed directory to `target`."""
        self._rename(self, target)
        self.path, self._location = target.path, target._location

    def publish_child_as(self, name: str, target: Folder) -> None:
        self._rename(self.child(name), target)

    def _rename(self, source: Folder, target: Folder) -> None:
        if target.exists() or not self._system.rename(
            source._location, target._location
        ):
            raise OSError(f"Could not publish {target.path}; is another writer active?")

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
