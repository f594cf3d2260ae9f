"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from wattledger.sources.files import ManagedFolder
from wattledger.sources.writing import write_measured

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a folder under the checkpoint root, deleted when the active `scratch_scope` or the application exits."""
    folder = ManagedFolder(spark, get_checkpoint_root(spark), "wattledger-")
    scope = _scope.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit so that they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


class Saved:
    """A DataFrame materialized once to a scratch folder, which truncates its lineage.

    Attributes:
        rows: The DataFrame read back from the folder.
        figures: The write metrics: the row count under `rows`, plus any aggregates passed as keyword arguments.
    """

    def __init__(
        self,
        rows: DataFrame,
        parquet_options: Mapping[str, str] | None = None,
        **metric_exprs: Column,
    ):
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark)
        path = f"{self._folder.path}/rows"
        self.figures = write_measured(rows, path, metric_exprs, (), parquet_options)
        self.rows = spark.read.schema(rows.schema).parquet(path)

    def release(self) -> None:
        """Delete the files early. `rows` must not be read afterwards."""
        self._folder.remove()
