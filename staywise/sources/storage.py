"""Parquet table storage and checkpointing of intermediate results to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staywise.functions import sql
from staywise.sources.csv_files import CSV_OPTIONS
from staywise.sources.schemas import SCHEMAS

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_BATCH_ID = "batch_id"
_VERSION_PREFIX = "version-"
_COMMIT_MARKER = "_COMMITTED"
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


class UnfinishedTableError(RuntimeError):
    """Raised when a stage's input table is missing or only partially written."""


@dataclass(frozen=True)
class Store:
    """A directory on any Hadoop file system that stores tables as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    @classmethod
    def for_output(cls, spark: SparkSession, out_dir: str | None) -> Self:
        """Return the store at ``out_dir``, or a :meth:`scratch` store if none is given."""
        return cls(spark, out_dir) if out_dir else cls.scratch(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return a new, uniquely named store under the shared checkpoint directory."""
        return cls(spark, f"{get_checkpoint_dir(spark)}/staywise-{uuid.uuid4().hex}")

    def folder(self, name: str) -> Self:
        """Return a store rooted at a subdirectory."""
        return type(self)(self.spark, f"{self.root}/{name}")

    @contextmanager
    def new_version(self) -> Iterator[Self]:
        """Yield a new version directory for related tables and commit it if the block succeeds.

        Earlier versions are not modified, so after any failure the previous one remains current.
        """
        dir_names = [
            status.getPath().getName()
            for status in self._glob(f"{_VERSION_PREFIX}[0-9]*")
        ]
        last_version = max(
            (int(name.removeprefix(_VERSION_PREFIX)) for name in dir_names), default=0
        )
        version = self.folder(f"{_VERSION_PREFIX}{last_version + 1:06d}")
        yield version
        version.write_note(_COMMIT_MARKER, "")

    def current_version(self) -> Self:
        """Return the latest version committed by :meth:`new_version`, or this store if none."""
        markers = self._glob(f"{_VERSION_PREFIX}*/{_COMMIT_MARKER}")
        names = [marker.getPath().getParent().getName() for marker in markers]
        return self.folder(max(names)) if names else self

    def read(self, *names: str) -> DataFrame:
        """Read a table from any Parquet writer, or the union of several with the same schema."""
        return self.spark.read.parquet(*map(self._path, names))

    def read_finished(self, name: str) -> DataFrame:
        """Read a table written by Spark, raising if it is missing or only partially written."""
        if not self.finished(name):
            raise UnfinishedTableError(
                f"{self._path(name)} is missing or was never completed"
            )
        return self.read(name)

    def finished(self, pattern: str) -> list[str]:
        """List the base names of tables that match a glob pattern and have a success marker."""
        table_paths = [
            marker.getPath().getParent()
            for marker in self._glob(f"{pattern}.parquet/_SUCCESS")
        ]
        return sorted(path.getName().removesuffix(".parquet") for path in table_paths)

    def identity(self, name: str) -> str:
        """Return the write UUID from a table's part file names, or "" if it is incomplete."""
        if not self.finished(name):
            return ""
        path, fs = _resolve_hadoop_path(self.spark, self._path(name))
        file_iter = fs.listFiles(path, True)
        while file_iter.hasNext():
            if match := _WRITE_ID_PATTERN.match(file_iter.next().getPath().getName()):
                return match[1]
        return "no files"

    def size(self, name: str) -> int:
        """Return a table's storage size in bytes."""
        path, fs = _resolve_hadoop_path(self.spark, self._path(name))
        return fs.getContentSummary(path).getLength()

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a file stream, using its declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory, whereas a glob can also match a single file.
        return reader.parquet(self._path(f"{{{name}}}"))

    def write(
        self, name: str, table: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return it as read back from storage."""
        writer = table.write.option("partitionOverwriteMode", "static")
        writer.parquet(self._path(name), mode="overwrite", partitionBy=partition_by)
        stored_df = self.spark.read.schema(table.schema).parquet(self._path(name))
        return stored_df.selectExpr(*map(sql.column, table.columns))

    def append_batch(self, name: str, batch_id: int, batch_df: DataFrame) -> None:
        """Append a micro-batch idempotently: a replayed batch overwrites its own partition."""
        batch_df.write.parquet(
            f"{self._path(name)}/{_BATCH_ID}={batch_id}", mode="overwrite"
        )

    def read_batches(self, name: str) -> DataFrame:
        """Read all micro-batches appended to a table."""
        return self.read(name).drop(_BATCH_ID)

    def write_rows(self, name: str, rows: Iterable[Sequence], schema: str) -> DataFrame:
        """Overwrite a small table of fitted state or settings that does not grow with the data."""
        return self.write(name, create_small_df(self.spark, rows, schema).coalesce(1))

    def write_csv(self, name: str, table: DataFrame) -> None:
        """Overwrite the report ``<name>.csv``, a directory of part files that each have a header."""
        table.write.csv(f"{self.root}/{name}.csv", mode="overwrite", **CSV_OPTIONS)

    def write_summary(self, name: str, table: DataFrame, *sort_cols: str) -> None:
        """Write one sorted file with :meth:`write_csv`, for reports that do not grow with the data."""
        self.write_csv(
            name, table.repartition(1).sortWithinPartitions(*sort_cols or table.columns)
        )

    def write_feature_list(self, name: str, features: Sequence[str]) -> None:
        """Overwrite an ordered list of feature names."""
        self.write_rows(name, enumerate(features, start=1), "slot int, feature string")

    def read_feature_list(self, name: str) -> list[str]:
        """Read an ordered list of feature names."""
        return [feature for _, feature in sorted(self.read_finished(name).collect())]

    def write_note(self, name: str, text: str) -> None:
        """Overwrite a small text file without the overhead of a Spark job."""
        path, fs = _resolve_hadoop_path(self.spark, f"{self.root}/{name}")
        with closing(fs.create(path, True)) as stream:
            stream.write(text.encode())

    def read_note(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        path, fs = _resolve_hadoop_path(self.spark, f"{self.root}/{name}")
        if not fs.exists(path):
            return ""
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _glob(self, pattern: str) -> list[JavaObject]:
        path, fs = _resolve_hadoop_path(self.spark, f"{self.root}/{pattern}")
        return list(fs.globStatus(path) or ())


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, via Arrow so the planner knows its actual size."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset. It gets a temporary folder, which is
    removed when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="staywise-")
        _create_temp_dir(spark, f"file:{checkpoint_dir}")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to shared storage. Best when consumers read all its columns."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def stage_as_parquet(table: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_table`, but as Parquet, which is smaller and allows column pruning.

    The table is written to its own temporary directory, which is deleted when the application exits.
    """
    scratch_store = Store.scratch(table.sparkSession)
    _create_temp_dir(scratch_store.spark, scratch_store.root)
    return scratch_store.write("staged", table)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache ``table`` while it is written to multiple sinks. Lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def _create_temp_dir(spark: SparkSession, temp_dir: str) -> None:
    path, fs = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return a Hadoop path and its file system via the JVM, since PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
