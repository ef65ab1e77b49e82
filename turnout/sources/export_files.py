"""Raw registration export files on disk, as a table of numbered lines.

An export is a CSV file whose first line carries the event tag, whose second
line is the header and whose other lines are registrations.  The parsing jobs
work on a table of ``(file_name, line_no, line)``; this module builds it with
Spark's text source, so a folder of any number of files of any size is split
across tasks, and each line is numbered without gathering a file into one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_export_files(spark: SparkSession, path: str, pattern: str = "*.csv",
                      exclude: str | None = None) -> DataFrame:
    """Every line of the export files under ``path`` with its file name and 1-based line number.

    ``pattern`` filters file names (a glob); files whose path contains
    ``exclude`` (for example ``_Imputed``, outputs written beside the
    exports) are skipped.  A task reads one block of a file at a time and
    numbers its rows by their position in the block; each block's offset is
    the number of lines in the earlier blocks of the same file, a running sum
    over a table with one row per block.
    """
    text = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True).text(path)
            .select(F.col("value").alias("line"),
                    F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_seq")))
    if exclude:
        text = text.filter(~F.col("_path").contains(exclude))
    # Rows of one block are consecutive in their task, so their ids are consecutive too.
    blocks = (text.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(
                  Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .select("_path", "_block", "_first", "_before"))
    return (text.join(blocks, ["_path", "_block"])
            .select("file_name", (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int").alias("line_no"),
                    "line"))
