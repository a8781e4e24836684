"""Lossless CSV I/O that preserves nulls, empty strings, whitespace, quotes and line breaks."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from coverbook.sources.files import escape_glob

MALFORMED, FILE_PATH = "_malformed", "_file_path"

# Follow RFC 4180: a quote inside a value is escaped by doubling it.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with headers. Nulls become empty fields and empty strings a pair of quotes."""
    df.write.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path, mode=mode)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with `schema`, adding `FILE_PATH` and `MALFORMED` (raw text of corrupt records).

    Spark only detects corrupt records in the selected columns, so materialise the full result
    before splitting it. Values may span multiple lines, so each file is read by a single task.
    """
    read_schema = StructType(list(schema)).add(MALFORMED, "string")
    # Read only empty fields as null. The default would also convert quoted empty strings to null.
    null_sentinel = uuid4().hex
    df = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=null_sentinel,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=MALFORMED,
    ).csv(escape_glob(path), read_schema)
    return df.withColumn(FILE_PATH, col("_metadata.file_path"))
