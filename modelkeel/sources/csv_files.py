"""Read and write CSV files with headers so that values round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.operators.ordered import Ordering, running_sum
from modelkeel.session import materialize
from modelkeel.sources.folders import Location

_OPTIONS = {
    "header": True,
    "nullValue": "",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def write_csv(rows: DataFrame, folder: Location, by: str | None = None) -> None:
    """Write ``rows`` as CSV to a new directory, optionally partitioned by the column ``by``."""
    writer = rows.write.options(**_OPTIONS)
    (writer.partitionBy(by) if by else writer).csv(folder.path)


def read_csv(folder: Location, schema: str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a mismatched header or a malformed value."""
    reader = folder.spark.read.schema(schema).options(
        **_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(folder.path)


def read_lines(folder: Location) -> DataFrame:
    """Read all files under ``folder`` as raw, numbered lines in the ``csv_lines`` schema.

    The ``folder`` column names the file's parent directory: train for ``train`` or ``split=train``. Large files
    are split across tasks, so line order is restored from the block offset and the position within the block.
    """
    file_path = F.col("_metadata.file_path")
    df = materialize(
        folder.spark.read.text(folder.path, recursiveFileLookup=True).select(
            file_path.alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.substring_index(F.element_at(F.split(file_path, "/"), -2), "=", -1).alias(
                "folder"
            ),
            F.col("value").alias("line_text"),
        )
    )
    numbered_df = Ordering.balanced(df, ["file_name"], ["block", "place"]).scan(
        df, line_no=running_sum(F.lit(1))
    )
    return numbered_df.select("file_name", "line_no", "folder", "line_text")
