"""Write and read ledger tables as CSV and JSON Lines with a lossless round trip."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tellerworks.schema import Table

FORMATS = ("csv", "json")
COMPRESSION = "gzip"

# Gzip and multiline CSV files are not splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 1_000_000

_DATETIME_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"lineSep": "\n"},
}


def write_export(
    df: DataFrame, path: str, file_format: str, compression: str = COMPRESSION
) -> None:
    """Write `df` to a new directory. In CSV, nulls are written as empty fields and empty strings as `""`."""
    options = {
        **_FORMAT_OPTIONS[file_format],
        **_DATETIME_OPTIONS,
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    options |= {"compression": compression, "zlib.compress.level": "BEST_SPEED"}
    df.write.format(file_format).options(**options).save(path)


def read_export(
    spark: SparkSession, path: str, table: Table, file_format: str
) -> DataFrame:
    """Read an export using the declared schema of `table`, failing on malformed rows."""
    reader = (
        spark.read.format(file_format)
        .schema(table.ddl)
        .options(**_FORMAT_OPTIONS[file_format], mode="FAILFAST")
    )
    if file_format == "csv":
        # Spark reads any field equal to `nullValue` as null, even if quoted. Use a random sentinel
        # so that only unquoted empty fields become null.
        reader = reader.options(
            multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex
        )
    return reader.load(path)
