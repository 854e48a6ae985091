"""The comment CSV export: reading by header name and writing per-brand files.

Python's CSV module doubles quotes and allows newlines inside fields, so
the reader turns on ``multiLine`` and ``escape``.  No schema is given:
with one, Spark binds columns by position and a saved index column would
land in ``ID``.  Every field is read as a string and typed by name later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.schema import EXPORT_FIELDS

CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
                    "inferSchema": "false", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

BRAND_DIR_COLUMN = "brand"


def read_comment_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a comment CSV by header name; a blank first header becomes ``_c0``."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def write_brand_exports(rows: DataFrame, out: str) -> None:
    """Write one CSV file set with a header per brand under ``out/brand=<name>/``.

    The brand folder comes from a copy of ``Entity``, so each file keeps
    its ``Entity`` column.  Rows without a brand are written nowhere.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range-clustered by brand, so each brand's files come from few tasks
    # while a large brand is still split.
    data = (rows.where(F.col("Entity").isNotNull()).select(*EXPORT_FIELDS)
            .repartitionByRange(tasks, "Entity", "ID"))
    (data.withColumn(BRAND_DIR_COLUMN, F.col("Entity"))
     .write.mode("error").options(**CSV_WRITE_OPTIONS)
     .partitionBy(BRAND_DIR_COLUMN).csv(out))


def read_brand_exports(spark: SparkSession, out: str) -> DataFrame:
    """Read the per-brand files back by header name, all columns strings."""
    return read_comment_csv(spark, out).select(*EXPORT_FIELDS)


def to_columnar(rows: DataFrame, out: str) -> DataFrame:
    """Write the typed export once as Parquet and read it from there.

    Multi-line CSV cannot be split between tasks, so later jobs read the
    Parquet copy instead.
    """
    rows.write.mode("error").parquet(out)
    return rows.sparkSession.read.parquet(out)

