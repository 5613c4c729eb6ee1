"""Typed loading of the station tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. The loader
checks the file schema against the declared one and fails on a missing
column or a type mismatch rather than coercing, then projects the declared
columns in declared order. Column pruning and filters still reach the scan:
the projection is a plain ``select`` that Catalyst pushes into the reader.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.session import let_workers_import
from forecourt.sources.schemas import SCHEMAS, STATION_TABLES


class SchemaMismatch(ValueError):
    """A table does not carry a declared column with its declared type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def schema_problems(actual: T.StructType, declared: T.StructType) -> list[str]:
    """What keeps a file from being read with the declared schema."""
    types = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in types:
            problems.append(f"missing column {field.name}")
        elif types[field.name].simpleString() != field.dataType.simpleString():
            problems.append(
                f"column {field.name} is {types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Validate ``df`` against ``declared`` and return the declared projection."""
    problems = schema_problems(df.schema, declared)
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def check_files(spark: SparkSession, files: list[str], declared: T.StructType, name: str) -> None:
    """Validate every file of a table; tasks read the schemas in parallel.

    Spark takes a table's schema from one file and fills columns that another
    file lacks with nulls. File systems that the tasks' reader doesn't know are
    read through Spark, one file after the other.
    """

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(file, _file_problem(file, declared)) for file in batch["file"]], columns=["file", "problem"])

    let_workers_import(spark)
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 200))
    bad = listed.mapInPandas(check, "file string, problem string").where("problem <> ''").collect()
    unread = [r["file"] for r in bad if r["problem"] == _UNKNOWN]
    problems = [f"{r['file']}: {r['problem']}" for r in bad if r["problem"] != _UNKNOWN]
    problems += [f"{f}: {'; '.join(p)}" for f in unread if (p := schema_problems(spark.read.parquet(f).schema, declared))]
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems[:20]))


_UNKNOWN = "unknown file system"


def _file_problem(file: str, declared: T.StructType) -> str:
    try:
        system, path = fs.FileSystem.from_uri(file)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError, ImportError):
        return _UNKNOWN
    with system.open_input_file(path) as source:
        found = from_arrow_schema(pq.read_schema(source), prefer_timestamp_ntz=True)
    return "; ".join(schema_problems(found, declared))


# Datasets whose files were already checked in this process, keyed by path,
# modification time and size: a later read of the unchanged dataset skips
# footer-based schema inference and reads with the declared schema.
_VERIFIED: set[tuple[str, int, int]] = set()


def _version(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    try:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        size = system.getContentSummary(jvm_path).getLength()
        return (path, int(system.getFileStatus(jvm_path).getModificationTime()), int(size))
    except Exception:
        return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one station table with its declared schema enforced.

    The first read of a dataset checks the schemas of all its files; an unchanged
    dataset is then read directly with the declared schema.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown station table {name!r}")
    path = table_path(data_dir, name)
    declared = SCHEMAS[name]
    version = _version(spark, path)
    if version is not None and version in _VERIFIED:
        return spark.read.schema(declared).parquet(path)
    df = spark.read.parquet(path)
    files = df.inputFiles()
    if len(files) > 1:
        check_files(spark, files, declared, name)
    df = check_schema(df, declared, name)
    if version is not None:
        _VERIFIED.add(version)
    return df


class StationTables:
    """Lazily loaded, schema-checked station tables of one data folder.

    ``tables.losses`` or ``tables["losses"]`` returns the DataFrame; each
    table is read (planned) once per instance.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (all rows, repeats included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def load_station_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every station table with its declared schema; report row counts.

    Fails with :class:`SchemaMismatch` on a missing or mistyped column.
    """
    tables = StationTables(spark, data_dir)
    return row_counts({name: tables[name] for name in STATION_TABLES})


LOAD_STATION_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}"
    for name in STATION_TABLES
)
