"""Directory listing and marker file utilities for any file system that Spark can access."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each of a DataFrame's input files, keeping the list in the JVM."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def url(self) -> str:
        """The fully qualified, encoded URL. Paths without a scheme use the default file system."""
        return self._system.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def names(self, pattern: str = "*") -> Iterator[str]:
        """List the entry names that match a glob pattern. A missing directory yields nothing."""
        statuses = self._system.globStatus((self / pattern)._handle)
        return (status.getPath().getName() for status in statuses or ())

    def rename(self, name: str) -> None:
        """Rename this file within its directory."""
        self._move(Location(self.spark, f"{self.path.rpartition('/')[0]}/{name}"))

    def move_into(self, target_dir: str) -> None:
        """Move this file or directory into another directory on the same file system."""
        parent = Location(self.spark, target_dir)
        self._system.mkdirs(parent._handle)
        self._move(parent / self._handle.getName())

    def _move(self, target: "Location") -> None:
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def write_text(self, text: str = "") -> None:
        stream = self._system.create(self._handle, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode("utf-8")

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


class UniqueFolder(Location):
    """A uniquely named directory. It holds no pre-existing data, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._system.delete(self._handle, True)
