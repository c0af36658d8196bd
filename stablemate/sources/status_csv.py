"""Read and write the manually maintained CSV file that maps finishing statuses to categories."""

from pyspark.sql import DataFrame, SparkSession

from stablemate.sources.schemas import TABLE_SCHEMAS

# RFC 4180 with a header. Leading and trailing whitespace in a status is significant.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads fields equal to nullValue as null, and the default is the empty string. With a marker
# that never occurs in text files, an unquoted empty field is null while "" stays an empty string.
NULL_MARKER = "\x00"


def read_status_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with the header ``status,category``. A different header or a malformed line fails the read."""
    return (
        spark.read.schema(TABLE_SCHEMAS["status_mapping"])
        .options(
            **CSV_OPTIONS,
            multiLine="true",
            enforceSchema="false",
            mode="FAILFAST",
            nullValue=NULL_MARKER
        )
        .csv(path)
    )


def write_status_csv(mapping_df: DataFrame, path: str) -> None:
    """Export the status mapping to a new folder for editing, in the format that :func:`read_status_csv` expects."""
    mapping_df.select("status", "category").write.options(**CSV_OPTIONS).csv(path)
