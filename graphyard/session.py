"""Where iterative jobs cut lineage and where jobs write their tables.

Iterative graph algorithms build a new state table every round. Left alone, each round's plan
would contain every earlier round, so planning time, size estimates and recovery work would
grow without bound. Every round is therefore written as a table to the shared folder the session
names in ``spark.checkpoint.dir``; a lost executor then costs at most one round of recomputation.
"""

from __future__ import annotations

import tempfile
import uuid

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; raises when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session (tests, notebooks) may use a local folder of its own.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="graphyard-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: iterative graph jobs need a shared, reliable "
            "folder to checkpoint their rounds in"
        )
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """The folder a job writes its tables to: ``out_dir`` if given, else a fresh folder
    under the checkpoint root, unique to this call."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/outputs/{job}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, keys: list[str] | tuple[str, ...] = (), partitions: int | None = None,
          tag: str = "table", repartition: bool = False) -> DataFrame:
    """Write ``df`` as a parquet table under the checkpoint folder and return it read back.

    With ``keys``, the table is bucketed by them into ``partitions`` buckets. Spark then knows
    the table is hash-partitioned by those keys, so joins and aggregations on them read it in
    place instead of shuffling it again, in every later round. ``repartition`` first shuffles
    ``df`` by the keys so that each bucket is one file; leave it off when ``df`` already comes
    out of a shuffle on the keys.
    """
    spark = df.sparkSession
    name = f"graphyard_{tag}_{uuid.uuid4().hex}"
    path = f"{checkpoint_root(spark)}/tables/{name}"
    if keys:
        parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if repartition:
            df = df.repartition(parts, *keys)
        df.write.format("parquet").option("path", path).bucketBy(parts, *keys).saveAsTable(name)
        table = spark.table(name)
    else:
        df.write.format("parquet").save(path)
        table = spark.read.parquet(path)
    return table


def store_measured(df: DataFrame, metrics: Sequence[Column], keys: Sequence[str] = (),
                   partitions: int | None = None, tag: str = "table",
                   columns: Sequence[str] | None = None) -> tuple[DataFrame, list]:
    """:func:`store` that also returns the values of the aggregate ``metrics`` over ``df``;
    only ``columns`` (by default all) are written.

    The metrics are computed by the write itself, so a round costs one job instead of a write
    and a second scan. They are observed in the writing stage, after the last shuffle of
    ``df``: a task there counts once even when it is retried, so a lost executor cannot
    count rows twice. ``df`` must therefore not be shuffled again on the way to the files,
    which is why there is no ``repartition`` here.
    """
    named = [m.alias(f"m{i}") for i, m in enumerate(metrics)]
    seen = Observation(f"graphyard_{tag}_{uuid.uuid4().hex}")
    observed = df.observe(seen, *named)
    if columns is not None:
        observed = observed.select(*columns)
    table = store(observed, keys, partitions, tag=tag)
    values = seen.get
    return table, [values[f"m{i}"] for i in range(len(named))]
