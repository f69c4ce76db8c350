"""Reading the raw sources.

Every source is read with its declared schema.  Parquet readers keep column
pruning and predicate push-down: the declared schema only fixes types, and
Catalyst still narrows ``ReadSchema`` to the columns a plan uses.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.sources.schemas import SOURCES


def source_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project a frame onto the declared columns and types of source ``name``."""
    schema = SOURCES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return conform(spark.read.parquet(source_path(root, name)), name)


def read_sources(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several raw tables; returns name -> DataFrame."""
    return {name: read_source(spark, root, name) for name in names}
