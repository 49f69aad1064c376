"""Readers for the raw exports and the tables between stages.

All readers take explicit paths and declared schemas; schema inference is
never used for ids or times.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources import storage
from churnwise.sources.writers import CSV_READ_BACK
from churnwise.sources.schemas import (
    EVENT_SCHEMA,
    MINI_EVENT_SCHEMA,
    SCORE_REQUEST_SCHEMA,
    USER_BATCH_SCHEMA,
)


#: Format of a table by the ending of its path; any other ending means Parquet.
FORMATS = {"parquet": "parquet", "json": "json", "jsonl": "json", "csv": "csv"}


def format_of(path: str) -> str:
    return FORMATS.get(path.rstrip("/").rsplit(".", 1)[-1], "parquet")


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of one table of a data folder: ``<dir>/<name>.parquet``, else ``.json``, ``.jsonl`` or ``.csv``."""
    paths = [f"{data_dir.rstrip('/')}/{name}.{ending}" for ending in FORMATS]
    return next((path for path in paths if storage.exists(spark, path)), paths[0])


def typed(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the columns that ``schema`` names to its types; others stay."""
    types = {f.name: f.dataType for f in schema.fields}
    return rows.select(*(F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in rows.columns))


def _read_csv(spark: SparkSession, path: str, options: dict[str, str]) -> DataFrame:
    """CSV files as text columns, each file's columns found by its own header line.

    Spark takes one header for all files that it reads together, so files are read together only if
    their headers are equal. A column that a file lacks is null there.
    """
    listed = spark.read.options(**options).csv(path)
    files = [unquote(name) for name in listed.inputFiles()]
    if len(files) < 2:
        return listed
    reader = lambda: spark.read.options(**options).option("basePath", path)
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda name: tuple(reader().csv(name).columns), files))
    alike: dict[tuple[str, ...], list[str]] = {}
    for header, name in zip(headers, files):
        alike.setdefault(header, []).append(name)
    # folders named like "week=..." give a column too, whose type follows from all folders
    parts = [typed(reader().csv(names), listed.schema) for header, names in alike.items() if header]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else listed


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Rows of JSON-lines files with their ``_metadata``, and the lines (``file, line``) that are no such rows.

    Columns bind by name; a text column takes a number as it is written. A line is malformed if it is no
    JSON object, or if a value does not fit its column's type. Blank lines are passed over.
    """
    bad = "__malformed"
    declared = T.StructType([*schema.fields, T.StructField(bad, T.StringType())])
    lines = spark.read.text(path).filter(F.trim("value") != "").select("value", "_metadata")
    parsed = lines.withColumn("row", F.from_json("value", declared, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": bad}))
    malformed = F.col("row").isNull() | F.col(f"row.{bad}").isNotNull()
    rows = parsed.filter(~malformed).select("row.*", "_metadata").drop(bad)
    return rows, parsed.filter(malformed).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a table in Parquet, CSV with a header, or JSON lines (by default, as its path ends).

    With a schema, columns bind by name and missing columns read as null;
    CSV keeps text as text (no ``None``/``NaN`` strings become null), and each
    file may order its columns differently.
    """
    fmt = fmt or format_of(path)
    if fmt == "csv":
        # Given a schema, the CSV reader would bind columns by position.
        rows = _read_csv(spark, path, CSV_READ_BACK | options)
        if schema is None:
            return rows
        absent = [F.lit(None).alias(f.name) for f in schema.fields if f.name not in rows.columns]
        return typed(rows.select("*", *absent), schema).select(schema.names)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "json":
        opts = {"mode": "FAILFAST"}
        opts.update(options)
        return reader.options(**opts).json(path)
    return reader.options(**options).parquet(path)


def read_optional(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str | None = None,
) -> DataFrame | None:
    """Read a table that may not exist yet: a missing path or a folder without files gives ``None``.

    Any other failure, such as a corrupt file, is raised.
    """
    try:
        df = read_table(spark, path, schema, fmt)
        # Resolve the file listing now, so that a missing path surfaces here.
        return df if df.inputFiles() else None
    except AnalysisException as exc:
        # Without a schema to check, Spark fails on a folder that holds no files.
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_full_log(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The full event log export, ids as text."""
    return read_table(spark, path, EVENT_SCHEMA, fmt)


def read_mini_log(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The small event log export, numeric ids and no ``last_auth``."""
    return read_table(spark, path, MINI_EVENT_SCHEMA, fmt)


def read_user_batch(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, USER_BATCH_SCHEMA, fmt)


def read_score_requests(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, SCORE_REQUEST_SCHEMA, fmt)
