"""Access to the line tables and to the shared working folder of a session."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# The raw-line tables the jobs read, each a Parquet folder or file named
# after the table under a root folder.
PLAY_LINES = "play_lines"
ALIAS_LINES = "alias_lines"
ARTIST_LINES = "artist_lines"
MATRIX_LINES = "matrix_lines"
LISTEN_LINES = "listen_lines"


def read_table(
    spark: SparkSession, root: str | Mapping[str, DataFrame], name: str, min_partitions: int | None = None
) -> DataFrame:
    """Read ``<root>/<name>.parquet``, or take ``name`` from a mapping of tables given as ``root``.

    With ``min_partitions``, a scan that splits into fewer partitions is hashed
    on its row key (``file_name``, ``line_no``) over that many, so the per-line
    parsing after it runs in parallel; hashing, unlike round-robin, needs no
    sort to stay deterministic on retry.  A large input already has more splits
    and is left alone.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") if isinstance(root, str) else root[name]
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        keys = [c for c in ("file_name", "line_no") if c in df.columns]
        df = df.repartition(min_partitions, *keys) if keys else df.repartition(min_partitions)
    return df


def read_growing_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table that grows with the data, as Spark splits it.

    Parsing runs right after the scan in the same stage.  Spreading a narrow
    scan over more tasks first was measured slower than parsing in the scan's
    own tasks, because it adds a shuffle of the raw lines; pass
    ``min_partitions`` to :func:`read_table` where the per-line work is heavy.
    """
    return read_table(spark, root, name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would not be
    visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="playlens-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/playlens/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back, so later steps don't compute it again."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
