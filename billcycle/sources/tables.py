"""Reading the billing ledger with fixed types.

`load_billing_tables` gives the twelve tables of a folder that holds one
Parquet dataset per table (`<folder>/<table>.parquet`, a file or a directory
of part files). A table is read when a job first uses it, and then checked
against its declared schema before any work is planned: a missing column or a
column of another type, in whichever part file, raises `SchemaMismatch`
naming the table and the column. Only the declared columns are selected, so
Parquet column pruning keeps unused columns off the wire.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from billcycle.sources.schema import BILLING_SCHEMAS, INVOICING_SCHEMAS, TABLE_NAMES

#: Part files whose schemas are read at the same time.
SCHEMA_READERS = 16


class SchemaMismatch(ValueError):
    """A billing table lacks a declared column or stores it with another type."""


class BillingTables:
    """The twelve billing tables by name, each conformed to its declared
    schema. A table may be given as a function that reads it."""

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        if set(tables) != set(TABLE_NAMES):
            raise TypeError(f"expected the tables {', '.join(TABLE_NAMES)}")
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        table = self._tables[name]
        return table() if callable(table) else table

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in TABLE_NAMES]

    def replace(self, **frames: DataFrame) -> "BillingTables":
        """A copy with some tables swapped, each conformed to its schema."""
        return BillingTables(**self._tables | {name: conform(name, df) for name, df in frames.items()})

    @property
    def spark(self) -> SparkSession:
        return self.billing_accounts.sparkSession


def _declared(table: str) -> StructType:
    return BILLING_SCHEMAS.get(table) or INVOICING_SCHEMAS[table]


def check_schema(table: str, schema: StructType) -> None:
    """Raise `SchemaMismatch` unless `schema` has every declared column of `table`."""
    found = {f.name: f.dataType for f in schema.fields}
    for field in _declared(table).fields:
        if field.name not in found:
            raise SchemaMismatch(f"{table}.{field.name}: column is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}.{field.name}: expected {field.dataType.simpleString()}, "
                f"found {found[field.name].simpleString()}"
            )


def conform(table: str, df: DataFrame) -> DataFrame:
    """Check `df` against the declared schema of `table` and project to it."""
    check_schema(table, df.schema)
    return df.select(*[F.col(f.name) for f in _declared(table).fields])


def table_path(source: str, table: str) -> str:
    return f"{source.rstrip('/')}/{table}.parquet"


def _file_faults(paths: Iterator[pa.RecordBatch], table: str) -> Iterator[pa.RecordBatch]:
    """For every part file, what `check_schema` finds wrong, from the file's footer."""
    for batch in paths:
        faults = []
        for path in batch.column("path").to_pylist():
            files, place = FileSystem.from_uri(path)
            with files.open_input_file(place) as file:
                footer = ParquetFile(file).schema_arrow
            try:
                check_schema(table, from_arrow_schema(footer, prefer_timestamp_ntz=True))
            except SchemaMismatch as fault:
                faults.append(str(fault))
        yield pa.RecordBatch.from_arrays([pa.array(faults, pa.string())], ["fault"])


def check_part_files(spark: SparkSession, table: str, path: str, files: list[str] | None = None) -> None:
    """Raise `SchemaMismatch` unless every part file under `path` (of which
    `files` are some or all) has every declared column of `table`.

    Spark takes a dataset's schema from one part file and fills columns that
    others lack with NULL. The footers are read by Spark tasks. Where these
    can't open the files, as with stores that only Spark has a connector for,
    Spark reads the schemas one by one.
    """
    if files is None:
        try:
            files = spark.read.schema(_declared(table)).parquet(path).inputFiles()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return
    if not files:
        return
    if urlsplit(files[0]).scheme in ("file", "hdfs", "s3", "gs"):
        rows = spark.createDataFrame([(unquote(f),) for f in files], "path string")
        tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
        found = rows.repartition(tasks).mapInArrow(partial(_file_faults, table=table), "fault string").first()
        if found:
            raise SchemaMismatch(found.fault)
        return
    reader = spark.read
    with ThreadPoolExecutor(SCHEMA_READERS) as pool:
        for schema in pool.map(lambda file: reader.parquet(unquote(file)).schema, files):
            check_schema(table, schema)


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one table from `source` and conform it. Where there are several
    part files, the schema of each is checked too."""
    path = table_path(source, table)
    df = conform(table, spark.read.parquet(path))
    files = df.inputFiles()
    if len(files) > 1:
        check_part_files(spark, table, path, files)
    return df


def load_billing_tables(spark: SparkSession, source: str) -> BillingTables:
    """The twelve billing tables of the folder `source`, read when first used."""
    return BillingTables(**{name: cache(partial(read_table, spark, source, name)) for name in TABLE_NAMES})


def billing_tables_load(tables: BillingTables) -> DataFrame:
    """One row per table: its name and the number of rows read.

    Repeated rows and rows holding NULLs all count. The counts run as one
    Spark job: each table is reduced to a single partial count before the
    union, so no table's rows are shuffled.
    """
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name, df in tables.items()
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
