"""Spark session configuration, shared storage and lineage truncation."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cashtally import files

Result = TypeVar("Result")

TASK_ROWS_CONF = "spark.cashtally.taskRows"
BLOOM_FILTER_WORDS_CONF = "spark.cashtally.sieveWords"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A daily run or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("cashtally").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate row count above which a group is split across tasks."""
    return int(spark.conf.get(TASK_ROWS_CONF, "250000"))


def get_max_bloom_filter_words(spark: SparkSession) -> int:
    """Return the maximum broadcast Bloom filter size in 64-bit words, regardless of key count."""
    return int(spark.conf.get(BLOOM_FILTER_WORDS_CONF, "1000000"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset and gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cashtally-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, or a new temporary directory kept until the application exits."""
    return out_dir or files.create_session_temp_dir(
        spark, f"{get_shared_dir(spark)}/cashtally-output-"
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on success. Write out any results before exiting."""
    with files.working_folder(spark, _get_scratch_prefix(spark)) as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read them back, so they survive executor loss.

    Unlike a checkpoint, this supports column pruning and gives the optimizer accurate size stats.
    The files are kept until the enclosing `scratch_space` exits or, without one, the application.
    """
    spark = rows.sparkSession
    scratch_dir = _scratch_folder.get() or files.create_session_temp_dir(
        spark, _get_scratch_prefix(spark)
    )
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the row count observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently; raise the first error after all have finished."""
    with ThreadPoolExecutor() as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def _get_scratch_prefix(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/cashtally-scratch-"
