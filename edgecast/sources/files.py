"""File sources and sinks: CSV tables, JSON record files and JSON reports.

Every reader takes an explicit schema, so nothing is inferred by scanning
the data, and dates are typed on read. A CSV sink replaces its table in one
step; other sinks write a new folder and fail if it exists; logs are appended to. A report is one JSON document per row with null fields kept and
non-finite numbers refused.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from edgecast.config import path_exists
from edgecast.functions.scoring import to_double
from edgecast.sources.snapshots import SnapshotStore, TableLayout


CSV_TABLE = "table"
#: Quotes inside text are doubled, and white space, backslashes and line breaks stay as they are.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def _from_text(column: Column, kind: DataType) -> Column:
    """Text as a value of a type; text that is none gives null, and so do NaN and numbers with fractions for whole ones."""
    if isinstance(kind, (DoubleType, FloatType)):
        return to_double(column).cast(kind)
    if isinstance(kind, IntegralType):
        number = to_double(column)
        return F.coalesce(column.try_cast(kind), F.when(number == F.floor(number), number.try_cast(kind)))
    return column if isinstance(kind, StringType) else F.trim(column).try_cast(kind)


def read_csv(spark: SparkSession, path: str, schema: str | StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """A CSV table with a header row, typed by ``schema``; bad values and missing columns become null.

    ``path`` is what :func:`write_csv` wrote, or any CSV file or folder whose
    files share one header. Columns go by name. Fails with the names of all
    ``required`` columns that are missing.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    published = path_exists(spark, f"{path}/changes")
    text = spark.read.options(**CSV_OPTIONS).csv(SnapshotStore(spark, path).folders(CSV_TABLE) if published else path)
    if missing := [name for name in required if name not in text.columns]:
        raise ValueError(f"the table lacks required columns: {', '.join(missing)}")
    columns = {name: F.col(f"`{name}`") for name in text.columns}
    return text.select(*[_from_text(columns.get(f.name, F.lit(None).cast("string")), f.dataType).alias(f.name) for f in schema])


def read_json_arrays(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Files that each hold one JSON array of records, one row per record."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def written(df: DataFrame, path: str | None, mode: str = "error") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read the folder back; without a path, return ``df`` as it is."""
    if path is None:
        return df
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` below ``path`` as CSV files with a header row, in place of an earlier table there.

    Readers get the new table once it is complete; a write that fails leaves the
    earlier one whole. Instants are written with their distance from UTC. Empty text reads back as null.
    """
    text = [
        F.date_format(f"`{f.name}`", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        if isinstance(f.dataType, TimestampType)
        else F.col(f"`{f.name}`").cast("string")
        for f in df.schema
    ]
    rows = df.select(*[column.alias(name) for column, name in zip(text, df.columns)])
    table = TableLayout(CSV_TABLE, ", ".join(f"`{name}` string" for name in df.columns), format="csv", options=tuple(CSV_OPTIONS.items()))
    store = SnapshotStore(df.sparkSession, path)
    store.publish(store.write(table, rows, replace=True))


def write_json_records(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write one JSON object per row, null fields kept; ``mode='append'`` adds to a log folder."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def _finite(value: Column, kind: DataType) -> Column | None:
    """Whether no number inside ``value`` is NaN or infinite; None if its type holds no such numbers."""
    if isinstance(kind, (DoubleType, FloatType)):
        return F.coalesce(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), F.lit(True))
    if isinstance(kind, StructType):
        checks = [_finite(value.getField(f.name), f.dataType) for f in kind.fields]
        return reduce(and_, [c for c in checks if c is not None]) if any(c is not None for c in checks) else None
    if isinstance(kind, MapType):
        return _finite(F.map_values(value), ArrayType(kind.valueType))
    if isinstance(kind, ArrayType) and _finite(F.lit(None), kind.elementType) is not None:
        return F.coalesce(F.forall(value, lambda item: _finite(item, kind.elementType)), F.lit(True))
    return None


def finite_report(df: DataFrame) -> DataFrame:
    """Fail the job if any number of a report row, at any depth, is NaN or infinite."""
    ok = _finite(F.struct(*[F.col(f"`{c}`") for c in df.columns]), df.schema)
    if ok is None:
        return df
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit("report holds a non-finite number"))))


def write_report(df: DataFrame, path: str) -> None:
    """Write a nested report (one JSON document per row), refusing non-finite numbers at any depth."""
    finite_report(df).select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value")).write.text(path)
