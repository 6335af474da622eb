"""Batch and streaming readers for the bank statement landing directory."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashtally import files
from cashtally.operators.joins import skew_join
from cashtally.session import materialize
from cashtally.sources.schemas import SCHEMAS
from cashtally.sources.statements import TEXT_SUFFIX, Layout
from cashtally.sources.tables import build_stream_reader
from cashtally.sources.workbooks import WORKBOOK_SUFFIX, parse_workbooks

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LINE_PATTERN = r"(?!\z)([^\r\n]*)\r?\n?"


@dataclass(frozen=True)
class Archive:
    """Statement files under `folder`: workbooks if `suffix` is `.xlsx`, else text exports."""

    folder: str
    suffix: str = TEXT_SUFFIX

    def lines(
        self,
        spark: SparkSession,
        layout: Layout,
        run_date: date | None,
        path_filter: Column,
    ) -> DataFrame:
        """Read numbered lines from the files expected on `run_date`, or all files if it is None.

        Files whose `file_path` does not match `path_filter` are never opened.
        """
        pattern = f"{self.folder}/{layout.pattern(run_date, self.suffix)}"
        if not files.find(spark, pattern):
            return spark.createDataFrame([], SCHEMAS["statement_lines"])
        if self.suffix != WORKBOOK_SUFFIX:
            return _add_line_numbers(
                spark.read.text(pattern), _get_input_file_path(layout), path_filter
            )
        workbooks = spark.read.format("binaryFile").load(pattern)
        workbooks = workbooks.select(_get_input_file_path(layout), "content")
        # Spark skips zero-byte files, such as interrupted uploads, so add them explicitly.
        if empty_files := files.find_empty_files(spark, pattern):
            paths = spark.range(1).select(F.explode(F.lit(empty_files)).alias("path"))
            workbooks = workbooks.union(
                paths.select(_to_relative_path(F.col("path"), layout), F.lit(b""))
            )
        return materialize(parse_workbooks(workbooks.filter(path_filter)))

    def stream(
        self, spark: SparkSession, layout: Layout, max_files: int | None
    ) -> DataFrame:
        """Stream numbered lines from files as they arrive. Each file is read whole by one task."""
        pattern = f"{self.folder}/{layout.pattern(suffix=self.suffix)}"
        reader = (
            build_stream_reader(spark, max_files)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
        )
        files_df = reader.load(pattern).select(_get_input_file_path(layout), "content")
        if self.suffix == WORKBOOK_SUFFIX:
            return parse_workbooks(files_df)
        lines = F.regexp_extract_all(
            F.col("content").cast("string"), F.lit(_LINE_PATTERN), 1
        )
        exploded_df = files_df.select(
            "file_path", F.posexplode(lines).alias("place", "line_text")
        )
        return exploded_df.selectExpr("file_path", "place + 1L AS line_no", "line_text")


def _get_input_file_path(layout: Layout) -> Column:
    """Return the input file's relative path, starting at the year directory."""
    escaped_path = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return _to_relative_path(F.url_decode(escaped_path), layout)


def _to_relative_path(path: Column, layout: Layout) -> Column:
    return F.substring_index(path, "/", -4 - layout.stem.count("/")).alias("file_path")


def _add_line_numbers(
    text_df: DataFrame, file_path: Column, path_filter: Column
) -> DataFrame:
    """Add per-file line numbers, even when large text files are read in parallel blocks.

    A line's number is its position in its block plus the number of lines in the preceding blocks.
    """
    block_start = F.col("_metadata.file_block_start").alias("block")
    lines_df = materialize(
        text_df.select(file_path, block_start, F.col("value").alias("line_text"))
        .filter(path_filter)
        .withColumn("serial", F.monotonically_increasing_id())
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy("file_path", "block")
        .agg(F.max("serial").alias("last_serial"), F.count("*").alias("lines"))
        .select(
            "file_path",
            "block",
            (cumulative_lines - F.col("last_serial")).alias("offset"),
        )
    )
    return skew_join(lines_df, offsets_df, ["file_path", "block"]).select(
        "file_path", (F.col("serial") + F.col("offset")).alias("line_no"), "line_text"
    )
