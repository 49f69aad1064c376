"""Writers for stage outputs: Parquet by default, CSV with a header on request."""

from __future__ import annotations

from pyspark.sql import DataFrame

# CSV options that make a file read back to the same rows. Spark reads a quoted
# and an unquoted empty field alike, so null is written as a lone NUL character
# (which real text does not hold), empty text as a quoted empty field, and edge
# blanks are kept.
CSV_ROUND_TRIP = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "\u0000",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

CSV_READ_BACK = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a table, replacing it by default; CSV carries a header line."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.options(**CSV_ROUND_TRIP).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a log table; earlier rows are never rewritten."""
    df.write.mode("append").parquet(path)
