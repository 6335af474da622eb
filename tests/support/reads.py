"""Helpers for capturing query plans and counting a job's table scans."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_MAX_METADATA_LENGTH_CONF = "spark.sql.maxMetadataStringLength"


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that captures each action's physical plan, prefixed by its output path if any."""
    plans = []
    dataframe_cls = type(spark.range(0))
    original_parquet = DataFrameWriter.parquet

    def record_plan(df: DataFrame, path: str = "") -> None:
        plans.append(f"{path}\n{df._jdf.queryExecution().simpleString()}")

    def record_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        record_plan(writer._df, path)
        original_parquet(writer, path, **options)

    def wrap_action(action: Callable) -> Callable:
        def record_and_run(df: DataFrame):
            record_plan(df)
            return action(df)

        return record_and_run

    spark.conf.set(_MAX_METADATA_LENGTH_CONF, "10000")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", record_and_write)
            patch.setattr(dataframe_cls, "collect", wrap_action(dataframe_cls.collect))
            patch.setattr(dataframe_cls, "toArrow", wrap_action(dataframe_cls.toArrow))
            yield plans
    finally:
        spark.conf.unset(_MAX_METADATA_LENGTH_CONF)


def count_scans(plans: list[str]) -> Counter[str]:
    """Count the scans in `plans`, keyed by directory name without the `.parquet` suffix."""
    locations = re.findall(r"FileIndex\(\d+ paths\)\[(.*?)\]", "\n".join(plans))
    paths = (path for location in locations for path in location.split(", "))
    return Counter(path.rpartition("/")[2].removesuffix(".parquet") for path in paths)
