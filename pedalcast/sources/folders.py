"""Folder operations on any file system supported by the session's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pedalcast.session import get_checkpoint_dir

_scratch_scope: ContextVar[list["Scratch"] | None] = ContextVar(
    "scratch_scope", default=None
)


class Folder:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @staticmethod
    def scratch(spark: SparkSession, lasting: bool = False) -> "Scratch":
        """Create a temporary folder under the session's checkpoint directory.

        It is deleted when the enclosing `scratch_scope` exits, or at application exit if `lasting` is set or no
        scope is active.
        """
        folder = Scratch(spark)
        if not lasting and _scratch_scope.get() is not None:
            _scratch_scope.get().append(folder)
        return folder

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._locate()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if the folder does not exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def read_note(self, name: str) -> str:
        """Read a small text file from the folder."""
        fs, path = (self / name)._locate()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        fs, path = (self / name)._locate()
        with closing(fs.create(path)) as stream:
            stream.write(content)

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class Scratch(Folder):
    """A temporary folder created by the current run. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
        )
        self.create()
        fs, path = self._locate()
        fs.deleteOnExit(path)

    def release(self) -> None:
        """Delete the folder immediately. DataFrames that read from it must not be used afterwards."""
        fs, path = self._locate()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the `with` block. Results must be written elsewhere first."""
    folders = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.release()


def store(table: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write an intermediate result as Parquet to a new `folder` (a scratch folder by default) and read it back.

    A checkpoint would retain the optimizer's size estimate, which compounds across iterative joins until planning
    takes longer than execution. Reading back from Parquet gives accurate size statistics and allows column pruning.
    """
    path = (folder or Folder.scratch(table.sparkSession) / "rows").path
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
