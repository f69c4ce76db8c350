"""Ingesting order and session exports into the raw tables.

Exports arrive as JSON-lines files, one object per row, under the export tool's
headers.  They are read with the declared schema - never with type inference -
and the six export headers are renamed to raw column names.  Records that do
not fit the schema are kept aside with their original text rather than being
silently turned into NULLs.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtrail.sources.schemas import EXPORT_RENAMES, export_schema
from revtrail.sources.sinks import publish_table, read_published
from revtrail.sources.tables import conform

log = logging.getLogger("revtrail")

#: Timestamp text of the exports: ISO 8601 with microseconds and an offset.
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CORRUPT = "_corrupt_record"


def read_export(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read JSON-lines export files of ``source`` with its declared schema.

    Returns the rows with raw column names plus ``_corrupt_record``, which holds
    the original line of a record that does not fit the schema and is NULL
    otherwise.
    """
    schema = T.StructType(
        export_schema(source).fields + [T.StructField(_CORRUPT, T.StringType(), True)]
    )
    df = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("timestampFormat", EXPORT_TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )
    return df.withColumnsRenamed(EXPORT_RENAMES.get(source, {}))


def ingest_exports(
    spark: SparkSession, exports: dict[str, str], out: str
) -> dict[str, DataFrame]:
    """Load export files and publish the raw tables under ``out``.

    ``exports`` maps a source name (``checkouts``, ``web_sessions``) to the
    folder of its export files.  Each source is published as ``out/<source>``;
    records that do not fit the schema go to ``out/<source>_rejected`` and are
    logged, without stopping the load.  Returns the published raw tables.
    """
    written: dict[str, DataFrame] = {}
    for source, path in exports.items():
        rows = read_export(spark, path, source)
        good = conform(rows.filter(F.col(_CORRUPT).isNull()), source)
        bad = rows.filter(F.col(_CORRUPT).isNotNull())
        table = posixpath.join(out, source)
        publish_table(good, table)
        publish_table(bad, table + "_rejected")
        rejected = read_published(spark, table + "_rejected").count()
        if rejected:
            log.warning("%s: %d export records do not fit the schema", source, rejected)
        written[source] = read_published(spark, table)
    return written
