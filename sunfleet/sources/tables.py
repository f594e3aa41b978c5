"""Reading stored tables with their declared schemas.

A table ``name`` is stored as Parquet at ``<data_dir>/<name>.parquet`` (a
file or a folder of files).  Reads use the declared schema, so Spark never
infers one from data, filters and column lists reach the Parquet scan, and a
stored column that does not fit the declaration is an error rather than a
silent cast or drop.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sunfleet import schemas


class SchemaMismatch(ValueError):
    """A stored table does not fit its declared schema."""


_STORED_SCHEMAS: dict[tuple, T.StructType] = {}
_STORED_SCHEMAS_LIMIT = 512


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema stored in a Parquet table's files.

    Reading it costs a small job, so it is remembered per Spark application,
    path and the path's modification time and length; a rewritten table is
    read again.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hadoop_path)
    key = (spark.sparkContext.applicationId, str(status.getPath().toString()),
           status.getModificationTime(), status.getLen())
    if key not in _STORED_SCHEMAS:
        if len(_STORED_SCHEMAS) >= _STORED_SCHEMAS_LIMIT:
            _STORED_SCHEMAS.pop(next(iter(_STORED_SCHEMAS)))
        try:  # of all files: a later one may hold more columns or other types
            _STORED_SCHEMAS[key] = spark.read.option("mergeSchema", "true").parquet(path).schema
        except PySparkException as error:
            if "MERGE_SCHEMA" not in str(error):
                raise
            raise SchemaMismatch(f"{path}: its files disagree on a column's type") from error
    return _STORED_SCHEMAS[key]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """The names of all tables in a data folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = (f.getPath().getName() for f in files)
    return sorted(n.removesuffix(".parquet") for n in names if n.endswith(".parquet"))


def check_schema(stored: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Raise when a stored column is undeclared or has another type."""
    wanted = {f.name: f.dataType for f in declared.fields}
    problems = []
    for field in stored.fields:
        if field.name not in wanted:
            problems.append(f"undeclared column {field.name} {field.dataType.simpleString()}")
        elif field.dataType != wanted[field.name]:
            problems.append(f"column {field.name} is {field.dataType.simpleString()}, "
                            f"declared {wanted[field.name].simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def scan_table(spark: SparkSession, path: str, schema: T.StructType,
               name: str | None = None, partitions: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table at ``path`` with the declared ``schema``.

    The stored schema comes from the Parquet footers, without reading data.
    Declared columns the files lack read as null, as a later-added column
    does.  Declared partition columns (such as ``day``) are kept when the
    table is stored partitioned, so filters on them prune folders.
    """
    stored = stored_schema(spark, path)
    allowed = T.StructType(schema.fields + (partitions.fields if partitions else []))
    check_schema(stored, allowed, name or path)
    present = [f for f in (partitions.fields if partitions else []) if f.name in stored.fieldNames()]
    return spark.read.schema(T.StructType(schema.fields + present)).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table by name, with its declared schema when there is one."""
    path = table_path(data_dir, name)
    declared = schema or schemas.STORED.get(name)
    if declared is None:
        return spark.read.parquet(path)
    return scan_table(spark, path, declared, name, schemas.PARTITION_COLUMNS.get(name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).warn``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def register_views(self, *names: str) -> None:
        """Register the named tables as temporary views for SQL."""
        for name in names:
            self[name].createOrReplaceTempView(name)
