"""Writing results.

All writes go through the DataFrame writer so they run on the executors;
nothing is gathered on the driver. Paths come from the caller. Writers refuse
to replace an existing table unless the caller asks for ``mode="overwrite"``;
only :func:`overwrite_partitions` replaces data by design, and only the
partitions present in its input.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Write ``df`` as a Parquet (or other format) table at ``path``.

    By default an existing table at ``path`` is an error; pass ``mode``
    (``"overwrite"`` or ``"append"``) to replace or extend it.
    """
    writer = df.write.mode(mode).format(file_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions at ``path`` stay.

    Uses dynamic partition overwrite, so re-running a day's load is idempotent
    and never touches days the input does not hold.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_json_lines(
    df: DataFrame, path: str, *, text_column: str | None = None, mode: str = "errorifexists"
) -> None:
    """Write one JSON object per line into the folder ``path``.

    With ``text_column`` the column already holds JSON text and is written as is;
    otherwise each row is serialised by the JSON writer, which leaves NULL
    fields out.
    """
    if text_column is not None:
        df.select(text_column).write.mode(mode).text(path)
    else:
        df.write.mode(mode).option("ignoreNullFields", "true").json(path)


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state put their files below this
    folder, which every executor can reach. It is never invented here.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return configured.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the shared checkpoint folder and read back.

    Its rows are computed once, survive the loss of executors, and have a size that Spark knows.
    """
    path = f"{shared_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
