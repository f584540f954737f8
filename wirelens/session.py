"""Where jobs keep their tables, checkpoints and stream state.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``.
It is read from the session, never invented on a cluster. A local session
(``local[...]`` master) without the setting gets a fresh temporary folder, so
interactive use works out of the box.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
import weakref
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"
#: Rows of a row group where each row takes megabytes. Readers decode a whole row group at once.
WIDE_ROWS = 4
_SHIPPED: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wirelens-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder of one job under the checkpoint root; ``fresh`` adds a new run id."""
    base = f"{checkpoint_root(spark)}/wirelens/{job}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base


def staged(df: DataFrame, name: str, wide: bool = False) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    ``wide`` is for rows of megabytes: few of them then share a row group, as
    Spark's writer looks at the size of a row group only after 100 rows.

    This cuts the lineage: later steps, and tasks repeated after an executor
    is lost, read the written files instead of recomputing the input. The
    files stay until the folder is cleared between jobs.
    """
    path = job_dir(df.sparkSession, name, fresh=True)
    (df.write.option("parquet.block.row.count.limit", WIDE_ROWS) if wide else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_library(spark: SparkSession) -> None:
    """Send this library to the executors, once per application, for functions that run in their Python workers."""
    context = spark.sparkContext
    if context not in _SHIPPED:
        package = Path(__file__).resolve().parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='wirelens-')}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _SHIPPED.add(context)
