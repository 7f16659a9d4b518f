"""Reading and writing lake tables.

A lake table is a Parquet folder replaced whole on every run, so a rerun
never adds rows. Writes run in parallel; a single output file is opt-in and
only the final write stage is narrowed to one task. The number of rows
written is observed during the write instead of being recomputed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with its stored schema or a declared one.

    A declared schema is matched by column name; columns it does not name
    are pruned from the scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet at ``path`` and return the number of rows written.

    ``mode="overwrite"`` replaces any earlier copy. The row count comes from
    an ``Observation`` collected by the write itself, so the plan runs once.
    With ``single_file`` the rows are shuffled into one partition just before
    the write, which keeps all upstream work parallel.
    """
    observation = Observation(f"rows_written_{uuid.uuid4().hex}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("n_rows"))
    if single_file:
        observed = observed.repartition(1)
    observed.write.mode(mode).parquet(path)
    return int(observation.get["n_rows"])


def row_count_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """A ``table_name, n_rows`` frame from counts already observed by writes."""
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")
