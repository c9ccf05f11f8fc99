"""Keyed Parquet tables merged batch by batch.

A table is a Parquet folder partitioned by one or more columns derived from
the row (an event date and hour, a window date).  A merge touches only the
partitions its batch falls into:

1. read the current rows of the touched partitions, found by constants on the
   partition columns;
2. compute their new content with DataFrame operations;
3. ``checkpoint()`` that content into the session's checkpoint directory,
   which cuts the lineage back to the table so it can be overwritten;
4. overwrite exactly those partitions (``partitionOverwriteMode=dynamic``).

Tables whose merges can empty a partition (range replacement) give every
touched partition one placeholder row (``_live`` false), so a partition left
without live rows is still replaced; their readers keep live rows only.
Insert-only tables get new files with the rows whose keys are absent.
Nothing is ever deleted by path.

A crash during step 4 leaves some partitions replaced and others not; merges
are idempotent, so re-running the batch repairs the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.session import materialized

LIVE = "_live"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_rows(spark: SparkSession, path: str, schema: T.StructType, placeholders: bool = False) -> DataFrame:
    """Rows of a table (an empty DataFrame when it does not exist yet).

    ``placeholders`` marks a table written with placeholder rows; only its
    live rows are returned.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    if not placeholders:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.schema(T.StructType([*schema.fields, T.StructField(LIVE, T.BooleanType())])).parquet(path)
    return df.where(F.col(LIVE)).drop(LIVE)


def values_filter(values: DataFrame, cols: Sequence[str]) -> Column:
    """A condition on partition columns, as constants, that every row of ``values`` meets.

    Constants let a scan skip the other partitions, which a join does not. There
    is one row per partition that a batch touches. Times are compared as numbers: as
    Python values they would be local times, of which one can stand for two hours.
    """
    times = {f.name for f in values.schema if isinstance(f.dataType, T.TimestampType)}
    value = lambda c: F.unix_micros(c) if c in times else F.col(c)
    rows = values.select(*(value(c).alias(c) for c in cols)).distinct().collect()
    out = F.lit(bool(rows))
    for c in cols:
        known = sorted({r[c] for r in rows if r[c] is not None})
        condition = value(c).isin(known) if known else F.lit(False)
        out &= (condition | F.col(c).isNull()) if any(r[c] is None for r in rows) else condition
    return out


def write_partitions(rows: DataFrame, path: str, partition_cols: Sequence[str], mode: str) -> None:
    """Write rows by partition, in few files each; a large partition is shared by several tasks."""
    rows = rows.hint("rebalance", *(F.col(c) for c in partition_cols))
    rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def semi_join_null_safe(rows: DataFrame, values: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` equal a row of ``values``, nulls matching nulls."""
    v = values.select(*[F.col(c).alias(f"_v_{c}") for c in cols])
    cond = [rows[c].eqNullSafe(v[f"_v_{c}"]) for c in cols]
    return rows.join(v, on=cond, how="left_semi")


def replace_partitions(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_cols: Sequence[str],
    touched: DataFrame,
    rebuild: Callable[[DataFrame], DataFrame],
    placeholders: bool = False,
) -> None:
    """Rewrite the partitions listed in ``touched`` with ``rebuild(current rows)``.

    ``touched`` holds distinct values of ``partition_cols``; ``rebuild``
    receives the current rows of those partitions and returns their new rows
    (same schema, partition columns included).  With ``placeholders`` each
    touched partition also gets a placeholder row (see the module notes).
    """
    touched = touched.select(*partition_cols).distinct()
    exists = path_exists(spark, path)
    current = read_rows(spark, path, schema, placeholders).where(values_filter(touched, partition_cols))
    current = semi_join_null_safe(current, touched, partition_cols)
    content = rebuild(current).select(*schema.fieldNames())
    if placeholders:
        marks = touched.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in partition_cols else F.col(f.name) for f in schema.fields],
            F.lit(False).alias(LIVE),
        )
        content = content.withColumn(LIVE, F.lit(True)).unionByName(marks)
    # Cutting the lineage is only needed when the new content was computed from the table itself.
    if exists:
        content = content.checkpoint(eager=True)
    write_partitions(content, path, partition_cols, "overwrite")


def insert_absent(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key_cols: Sequence[str],
    partition_cols: Sequence[str],
    prepared: bool = False,
) -> None:
    """Add batch rows whose key is not in the table; existing keys are left unchanged.

    A key's partition must follow from its row (so a key lives in one
    partition).  Existing files stay as they are; re-running a batch adds nothing.
    ``prepared`` says that the batch is materialized and has each key once.
    """
    if not prepared:
        batch = batch.dropDuplicates(list(key_cols))
    if path_exists(spark, path):
        # The batch feeds both the list of touched partitions and the new rows: compute it once.
        schema, batch = batch.schema, batch if prepared else materialized(batch)
        present = read_rows(spark, path, schema).where(values_filter(batch, partition_cols)).select(*key_cols)
        batch = batch.join(present, on=list(key_cols), how="left_anti")
    write_partitions(batch, path, partition_cols, "append")


def replace_range(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    range_col: str,
    lo: Column,
    hi: Column,
    partition_cols: Sequence[str],
    partition_filter=None,
) -> None:
    """Replace the table's rows with ``lo <= range_col < hi`` by ``rows``.

    The partitions rewritten are those of ``rows`` plus those holding current
    rows of the range, so rows of the range are removed even where ``rows``
    has none.  ``partition_filter`` (a condition on partition columns that
    every row of the range satisfies) lets the scan for the latter prune.
    """
    schema = rows.schema
    rows = materialized(rows)
    in_range = (F.col(range_col) >= lo) & (F.col(range_col) < hi)
    old = read_rows(spark, path, schema, placeholders=True)
    if partition_filter is not None:
        old = old.where(partition_filter)
    touched = rows.select(*partition_cols).unionByName(old.where(in_range).select(*partition_cols))

    def rebuild(current: DataFrame) -> DataFrame:
        return current.where(~in_range).unionByName(rows)

    replace_partitions(spark, path, schema, partition_cols, touched, rebuild, placeholders=True)
