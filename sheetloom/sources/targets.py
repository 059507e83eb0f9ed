"""Existing tables that loads append to, bound by column position.

A target is reached before anything is read or written, so that a missing
table or a wrong column count fails the job early; targets are never created.
Two kinds exist: a Spark catalog table (``TableTarget``) and a database table
over JDBC (``JdbcTarget``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sheetloom.sources.tables import open_folder


class TargetError(RuntimeError):
    """A target table is missing or does not fit the range."""


@dataclass
class TableTarget:
    """A Spark catalog table; appends go by position (``insertInto``)."""

    spark: SparkSession
    name: str

    def columns(self) -> list[T.StructField]:
        if not self.spark.catalog.tableExists(self.name):
            raise TargetError(f"target table {self.name} does not exist")
        return list(self.spark.table(self.name).schema.fields)

    def append(self, rows: DataFrame) -> None:
        rows.write.insertInto(self.name, overwrite=False)

    def publish(self, staged: str) -> None:
        """Move the Parquet files of a staged table into this one.

        Each file is either still staged or already here, so a stopped call is
        finished by calling again, and no row comes twice.
        """
        facts = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()}
        if facts.get("Provider", "").lower() != "parquet" or "# Partition Information" in facts:
            raise TargetError(f"files can only be moved into an unpartitioned Parquet table, which {self.name} is not")
        store, source = open_folder(staged)
        _, table = open_folder(facts["Location"])
        store.create_dir(table, recursive=True)  # an empty table may have no folder yet
        for file in sorted(store.get_file_info(fs.FileSelector(source)), key=lambda file: file.base_name):
            if file.base_name.endswith(".parquet"):
                store.move(file.path, f"{table}/{file.base_name}")
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


@dataclass
class PathTarget:
    """A parquet table at a path, read for its columns only."""

    spark: SparkSession
    path: str
    name: str = ""

    def columns(self) -> list[T.StructField]:
        try:
            return list(self.spark.read.parquet(self.path).schema.fields)
        except AnalysisException as exc:
            raise TargetError(f"target table {self.name or self.path} does not exist") from exc

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


@dataclass
class JdbcTarget:
    """A database table reached over JDBC.

    Appends bind by position: the rows are renamed to the table's own column
    names first, because Spark's JDBC writer matches columns by name.  Each
    partition writes over one connection with batched, parameterised inserts
    and commits once; ``num_partitions`` caps the concurrent connections.
    """

    spark: SparkSession
    url: str
    table: str
    num_partitions: int
    properties: dict = field(default_factory=dict)
    batch_size: int = 1000

    def columns(self) -> list[T.StructField]:
        try:
            schema = self.spark.read.jdbc(self.url, self.table, properties=self.properties).schema
        except Exception as exc:
            raise TargetError(f"target table {self.table} cannot be reached: {exc}") from exc
        return list(schema.fields)

    def append(self, rows: DataFrame) -> None:
        names = [f.name for f in self.columns()]
        if len(names) != len(rows.columns):
            raise TargetError(f"{self.table} has {len(names)} columns, rows have {len(rows.columns)}")
        props = dict(self.properties)
        props.setdefault("batchsize", str(self.batch_size))
        props.setdefault("numPartitions", str(self.num_partitions))
        rows.toDF(*names).write.jdbc(self.url, self.table, mode="append", properties=props)

    def publish(self, staged: str) -> None:
        """Append a staged table; one that stops in between has to be undone in the database."""
        self.append(self.spark.read.parquet(staged))

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)


def target_schema_rows(target_name: str, fields: list[T.StructField]) -> list[tuple]:
    """(target, col_idx, col_name, col_type) for each column, in order."""
    return [(target_name, i, f.name.lower(), f.dataType.simpleString().lower()) for i, f in enumerate(fields)]
