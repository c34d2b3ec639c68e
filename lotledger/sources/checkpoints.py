"""Cutting lineage with reliable checkpoints in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from lotledger.session import checkpoint_root


def save(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and continue from the written table.

    The plan runs once, the copy survives the loss of an executor, and each
    reader takes only the columns it needs.
    """
    path = f"{checkpoint_root(df.sparkSession)}/saved-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    The rows are persisted first, so the plan runs once: the counting job
    fills the cache and the checkpoint writer reads from it. The written
    copy survives executor loss, unlike a cache.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
