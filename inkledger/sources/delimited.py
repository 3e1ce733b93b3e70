"""Delimited text exports for consumers outside the warehouse, written in parallel by the executors.

The format is UTF-8 with ``NULL`` for null. A field containing the delimiter, a quote or a line break is
quoted, with embedded quotes doubled; an empty string is ``""``. All values round-trip unchanged, except that
the string ``NULL`` is read back as null.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkledger.sources import files

NULL_TEXT = "NULL"

# Multiline CSV files are not splittable, so limit their size.
_RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "nullValue": NULL_TEXT,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_delimited(
    df: DataFrame, folder: str, delimiter: str = "\t", header: bool = False
) -> int:
    """Write ``df`` to ``folder``, overwriting any previous export, and return the record count.

    If ``df`` is sorted, file names follow its order. Raises ``FileExistsError`` if the folder has non-export files.
    """
    unexpected_files = [
        name
        for name in files.list_names(df.sparkSession, folder)
        if not _is_export_file(name)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{folder} is not an earlier export: it holds {unexpected_files[0]}"
        )
    observation = Observation()
    (
        df.observe(observation, F.count("*").alias("records"))
        .write.mode("overwrite")
        .options(
            **_CSV_OPTIONS,
            sep=delimiter,
            header=header,
            maxRecordsPerFile=_RECORDS_PER_FILE,
        )
        .csv(folder)
    )
    return observation.get["records"]


def read_delimited(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    delimiter: str = "\t",
    header: bool = False,
) -> DataFrame:
    """Read a delimited export. A record that does not match the schema fails the job."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, sep=delimiter, header=header
    )
    # With the default charToEscapeQuoteEscaping, the parser drops NUL characters from fields containing a quote.
    return reader.csv(
        folder, multiLine=True, mode="FAILFAST", charToEscapeQuoteEscaping='"'
    )


def _is_export_file(name: str) -> bool:
    return name in ("_SUCCESS", "_temporary") or (
        name.startswith("part-") and name.endswith(".csv")
    )
