"""Exact NTILE over a whole cohort (or per group) without a single-partition window.

``F.ntile(k).over(Window.orderBy(...))`` is correct but moves every row into one
task.  :func:`ntile` computes the same tiles in a distributed way:

1. Range-partition the rows on the full sort key (group columns, the value,
   then the tie-break columns) and sort within each partition.  The range
   partitioner samples the *whole* key, so a value shared by a third of all
   rows (or NULL) is still split across partitions by its tie-break columns.
2. Number the rows of each partition in order with
   ``monotonically_increasing_id`` (partition index in the high bits, position
   in the low bits) and materialise that with a reliable checkpoint, so the
   numbering cannot change if a task is re-run.
3. Count rows per (partition, group): at most partitions + groups rows.  A
   running sum over that small table gives each block's offset in its group.
4. A row's rank is its block offset plus its position in the block; the tile
   follows from the rank and the group size like ``NTILE`` does: the first
   ``n mod k`` tiles hold one row more.

Only step 3's table, whose size is bounded by the partition and group counts,
is ever collected into a single window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir, shuffle_partitions

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the session's shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tile_of_rank(rank: Column, n: Column, k: int) -> Column:
    """NTILE's tile number for 1-based ``rank`` among ``n`` rows cut into ``k`` tiles."""
    q = F.floor(n / k).cast("long")
    m = (n % k).cast("long")
    big = m * (q + 1)  # rows held by the first m (larger) tiles
    return (
        F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1)
        .otherwise(m + F.floor((rank - 1 - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def numbered_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
    rank: str = "_nt_rank",
    size: str = "_nt_n",
    equal: Sequence[Column] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank``, the position of each row from 1 under ``order_by`` in its group, and ``size``, the group's rows.

    ``order_by`` must be a total order on the rows (end it with key columns)
    for the result to be deterministic.  Column names starting with ``_nt_`` are reserved.

    With aggregates in ``equal``, rows with the same group and ``order_by`` (plain columns then) become one row.  It has the group, the
    columns in ``keep`` and these aggregates, and ``rank`` is the position of the first.  Such rows lie in one partition already, so
    this takes no further shuffle.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    group_cols = list(partition_by)
    keys = [F.col(g).asc_nulls_last() for g in group_cols] + list(order_by)

    numbered = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_nt_id", F.monotonically_increasing_id())
    )
    columns, rows = df.columns, F.count(F.lit(1))
    if equal:
        numbered = numbered.groupBy(*group_cols, *order_by).agg(*equal, rows.alias("_nt_rows"), F.min("_nt_id").alias("_nt_id"))
        columns, rows = [*group_cols, *keep, *numbered.columns[len(keys) : -2]], F.sum("_nt_rows")
        numbered = numbered.select(*columns, "_nt_rows", "_nt_id")
    numbered = materialize(numbered)
    numbered = numbered.withColumn("_nt_part", F.shiftright("_nt_id", _POSITION_BITS)).withColumn(
        "_nt_pos", F.col("_nt_id").bitwiseAND(F.lit(_POSITION_MASK))
    )

    blocks = numbered.groupBy("_nt_part", *group_cols).agg(
        rows.alias("_nt_count"), F.min("_nt_pos").alias("_nt_first")
    )
    running = Window.partitionBy(*group_cols).orderBy("_nt_part")
    blocks = blocks.withColumn(
        "_nt_offset",
        F.coalesce(F.sum("_nt_count").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("_nt_n", F.sum("_nt_count").over(Window.partitionBy(*group_cols)))
    renamed = [f"_nt_g{i}" for i in range(len(group_cols))]
    blocks = blocks.select(
        F.col("_nt_part").alias("_nt_bpart"),
        *[F.col(g).alias(r) for g, r in zip(group_cols, renamed)],
        "_nt_offset", "_nt_first", "_nt_n",
    )
    # Without groups the block table has at most one row per partition, a
    # proven bound; with groups Spark picks the join by the table's size.
    blocks = blocks if group_cols else F.broadcast(blocks)

    cond = [F.col("_nt_part") == F.col("_nt_bpart")] + [
        F.col(g).eqNullSafe(F.col(r)) for g, r in zip(group_cols, renamed)
    ]
    joined = numbered.join(blocks, cond, "inner")
    position = F.col("_nt_offset") + F.col("_nt_pos") - F.col("_nt_first") + 1
    return joined.select(*[F.col(c) for c in columns], position.alias(rank), F.col("_nt_n").alias(size))


def ntile(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column],
    out: str,
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add column ``out``: the NTILE(k) of each row under ``order_by`` within ``partition_by``.

    Ties that ``order_by`` leaves are split arbitrarily, as NTILE itself does.
    """
    ranked = numbered_rows(df, order_by, partition_by, num_partitions)
    return ranked.withColumn(out, tile_of_rank(F.col("_nt_rank"), F.col("_nt_n"), k)).drop("_nt_rank", "_nt_n")


def ntile_columns(
    df: DataFrame,
    k: int,
    columns: dict[str, str],
    tiebreak: Sequence[Column],
    keys: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add one NTILE(k) column per value column, each ranked independently.

    ``columns`` maps an output column to the value column it tiles; values are
    ordered ascending with NULLs last (or descending with NULLs first), then
    by ``tiebreak``.  ``keys`` must identify a row, and ``df`` holds the keys
    and the value columns only.  All values are unfolded into one long table of
    keys and one value and ranked in a single distributed pass, grouped by
    column, then folded back to one row per key - one range shuffle and one
    checkpoint instead of one per column.
    """
    extra = set(df.columns) - set(keys) - set(columns.values())
    if extra:
        raise ValueError(f"neither keys nor ranked values: {sorted(extra)}")
    value = F.col("_nc_value")
    order = [value.desc_nulls_first() if descending else value.asc_nulls_last(), *tiebreak]
    unfolded = [
        F.struct(F.lit(i).alias("_nc_column"), F.col(c).cast("double").alias("_nc_value"))
        for i, c in enumerate(columns.values())
    ]
    tiled = ntile(df.select(*keys, F.inline(F.array(*unfolded))), k, order, "_nc_tile", partition_by=["_nc_column"])

    def of_column(i: int, part: str) -> Column:
        return F.max(F.when(F.col("_nc_column") == i, F.col(part)))

    wide = tiled.groupBy(*keys).agg(
        *[of_column(i, "_nc_value").cast(df.schema[c].dataType).alias(c) for i, c in enumerate(columns.values())],
        *[of_column(i, "_nc_tile").alias(name) for i, name in enumerate(columns)],
    )
    return wide.select(*df.columns, *columns)
