"""Intermediate results, written to the cluster's shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spokewise.storage.files import Folder, literal

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused path in this application's folder under `spark.checkpoint.dir`.

    Results are read from there lazily, so it is kept unless made inside `temporary_scratch`.
    """
    app_dir = f"{_shared_root(spark).rstrip('/')}/spokewise-{spark.sparkContext.applicationId}"
    name = f"{prefix}-{uuid4().hex}"
    if (cleanup := _cleanup.get()) is not None:
        cleanup.callback(Folder(spark, app_dir).remove, name)
    return f"{app_dir}/{name}"


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context. Use or save results first."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Compute `rows` once by writing Parquet to a scratch folder or a new `path`, and read it back.

    This truncates the lineage, as `checkpoint()` would, and also replaces the planner's size
    estimate with the measured size. A downstream join therefore broadcasts the table only if it is
    actually under the session's broadcast threshold, and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = path or scratch_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(literal(path))


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokewise-"))
    return sc.getCheckpointDir()
