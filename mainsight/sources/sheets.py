"""Read and write manually maintained sheets as spreadsheet-compatible CSV."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# Quoting follows RFC 4180. An empty field is null and a quoted empty field is the empty string.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads any field equal to `nullValue` as null, quoted or not, and the default is the empty
# string. This sentinel is generated randomly per process, so it does not occur in any sheet.
_NO_MARKER = uuid.uuid4().hex


def write_sheet(sheet: DataFrame, path: str) -> None:
    """Export a sheet as CSV for editing. The output folder must not already exist."""
    writer = sheet.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(path, lineSep="\n")


def read_sheet(
    spark: SparkSession, path: str, schema: str, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV sheets with an explicit schema, failing on a header mismatch or malformed field.

    `line_sep` is explicit because line breaks inside a remark would mislead auto-detection.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, lineSep=line_sep)
    return reader.csv(
        path, multiLine=True, nullValue=_NO_MARKER, enforceSchema=False, mode="FAILFAST"
    )
