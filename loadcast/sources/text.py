"""Delimited text folders and JSON reports.

Text outputs are folders of part files with a header row, written with
``overwrite`` so a second write replaces the first. Wall-clock times are
printed as ``yyyy-MM-dd HH:mm:ss``, nulls as empty fields and empty text as a
quoted empty field. Reading back uses a declared schema, never inference, and
gives every value as it was, white space and line breaks included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadcast.schema import TEXT_TIME_FORMAT

_TEXT_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TEXT_TIME_FORMAT,
    "nullValue": "",
    "nanValue": "NaN",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_text_table(df: DataFrame, path: str, time_name: str | None = "Datetime",
                     ts: str = "ts") -> None:
    """Write ``df`` as a header-carrying CSV folder, replacing earlier output.

    ``ts`` is written under ``time_name`` (``Datetime`` by default). Doubles are
    printed with full precision, so they read back exactly.
    """
    out = df.withColumnRenamed(ts, time_name) if time_name and ts in df.columns else df
    out.write.mode("overwrite").options(**_TEXT_OPTIONS).csv(path)


def read_text_table(spark: SparkSession, path: str, schema: T.StructType,
                    time_name: str | None = "Datetime", ts: str = "ts") -> DataFrame:
    """Read a folder written by :func:`write_text_table` with a declared schema.

    ``schema`` names the columns as they should come back; the ``ts`` field is
    read from the ``time_name`` column of the file.
    """
    fields = [
        T.StructField(time_name, f.dataType, f.nullable) if (time_name and f.name == ts) else f
        for f in schema.fields
    ]
    df = (
        spark.read.schema(T.StructType(fields))
        .options(**_TEXT_OPTIONS)
        .option("nullValue", "\0")  # else quoted empty text would be null as well
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.withColumnRenamed(time_name, ts) if time_name else df


def find_target_column(columns: list[str], time_col: str = "Datetime",
                       ignore: tuple[str, ...] = ()) -> str:
    """The one value column of a load feed; ValueError unless there is exactly one.

    ``time_col`` must be present (exact case). ``ignore`` lists key and metadata
    columns that are not values.
    """
    if time_col not in columns:
        raise ValueError(f"load feed has no {time_col!r} column: {columns}")
    values = [c for c in columns if c != time_col and c not in ignore]
    if len(values) != 1:
        raise ValueError(f"load feed must have exactly one value column besides {time_col!r}, "
                         f"found {values}")
    return values[0]


def read_load_csv(spark: SparkSession, path: str, time_col: str = "Datetime",
                  ignore: tuple[str, ...] = ()) -> tuple[DataFrame, str]:
    """Read a load CSV (header row) as text columns and find its target column.

    Every column is read as a string (no inference pass over the file); typing is
    left to the cleaning operators, which never raise on bad text.
    """
    header = spark.read.option("header", "true").csv(path).columns
    target = find_target_column(header, time_col, ignore)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    df = spark.read.schema(schema).option("header", "true").option("enforceSchema", "false").csv(path)
    return df, target


def write_json_report(report: DataFrame, path: str) -> None:
    """Write a one-row report as one compact JSON document, replacing earlier output."""
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
