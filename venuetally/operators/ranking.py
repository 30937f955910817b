"""Order-dependent steps that never put a whole group into one task.

``rank()`` or ``lag()`` over a window partitioned by a few keys sends every
row of a key to one task; with a key holding a third of the rows that task
becomes the job. The helpers here split each group across tasks and add the
missing prefix information from small per-piece tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuetally.session import materialize


# Points of a series that one task looks back over.
PIECE = 10_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_desc(df: DataFrame, group_cols: list[str], score: str, out: str = "rank") -> DataFrame:
    """Add ``out`` = rank() over (partition by group_cols order by score desc).

    A row's rank is 1 + the number of rows of its group with a greater
    score, so only the distinct (group, score) pairs need ordering:

    1. Rows are counted per (group, score); ties collapse in a map-side
       partial aggregation, however many rows share a score.
    2. The distinct pairs are range-partitioned on (group, score desc) into
       a fixed number of partitions, so a large group spreads over many. Per
       pair, the rows before it are those before it in its partition plus
       those of its group in earlier partitions (a small per-partition
       table). Range bounds come from sampling, so the partitioned pairs are
       written once to the checkpoint folder and both branches read the same
       partition numbers back.
    3. The ranks join back to the rows on (group, score); adaptive execution
       broadcasts the pairs or splits a score shared by very many rows.
    """
    keys = [*group_cols, score]
    df = materialize(df, "to-rank")  # read twice below
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ordered = materialize(
        counted.repartitionByRange(_partitions(df), *[F.col(c) for c in group_cols], F.col(score).desc())
        .withColumn("_part", F.spark_partition_id()), "ranked")
    local = ordered.withColumn("_local", F.coalesce(F.sum("_n").over(
        Window.partitionBy("_part", *group_cols).orderBy(F.col(score).desc())
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    sizes = ordered.groupBy("_part", *group_cols).agg(F.sum("_n").alias("_rows"))
    before = sizes.withColumn(
        "_before",
        F.coalesce(F.sum("_rows").over(
            Window.partitionBy(*group_cols).orderBy("_part")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_rows")
    before = before.select(F.col("_part").alias("_b_part"),
                           *[F.col(c).alias(f"_b_{c}") for c in group_cols], "_before")
    on = [local["_part"] == before["_b_part"]] + [local[c].eqNullSafe(before[f"_b_{c}"]) for c in group_cols]
    ranks = (local.join(before, on)
             .select(*[F.col(c).alias(f"_k_{c}") for c in keys],
                     (F.col("_local") + F.col("_before") + F.lit(1)).cast("long").alias(out)))
    cond = [df[c].eqNullSafe(ranks[f"_k_{c}"]) for c in keys]
    return df.join(ranks, cond).drop(*[f"_k_{c}" for c in keys])


def previous_points(df: DataFrame, series_cols: list[str], order_col: str, value_cols: list[str], k: int) -> DataFrame:
    """Add ``_prev`` (the up to ``k`` previous points of the row's series, oldest
    first, as structs of ``order_col`` and ``value_cols``) and ``_n_before``
    (the number of earlier points in the series).

    A series is cut into a piece for every ``PIECE`` points, at even steps of the whole
    number ``order_col``, so that a long one never lands in a single task. Windows run per
    piece. Only series of several pieces need the points before each piece: a small table
    with one row per such piece holds the last ``k`` and their number. ``series_cols`` must
    not be null.
    """
    order = F.col(order_col)
    pieces = F.ceil(F.col("_n") / PIECE)
    long = (df.groupBy(*series_cols).agg(F.count("*").alias("_n"), F.min(order).alias("_low"), F.max(order).alias("_high"))
            .where(F.col("_n") > PIECE)
            .select(*series_cols, "_low", ((F.col("_high") - F.col("_low")) / pieces + 1).cast("long").alias("_step")))
    piece_cols = [*series_cols, "_piece"]
    pts = (df.join(long, series_cols, "left")
           .withColumn("_piece", F.floor((order - F.col("_low")) / F.col("_step")))
           .withColumn("_pt", F.struct(order.alias("o"), *value_cols)).drop("_low", "_step"))
    latest = Window.partitionBy(*piece_cols).orderBy(order.desc())
    earlier = Window.partitionBy(*series_cols).orderBy("_piece")
    before = (pts.where(F.col("_piece").isNotNull())
              .select(*piece_cols, "_pt", F.row_number().over(latest).alias("_from_end"),
                      F.count("*").over(Window.partitionBy(*piece_cols)).alias("_size"))
              .where(F.col("_from_end") <= k)
              .groupBy(*piece_cols).agg(F.array_sort(F.collect_list("_pt")).alias("_tail"), F.first("_size").alias("_size"))
              .select(*piece_cols, F.flatten(F.collect_list("_tail").over(earlier.rowsBetween(-k, -1))).alias("_carry"),
                      F.sum("_size").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_count_before")))
    in_piece = Window.partitionBy(*piece_cols).orderBy(order_col)
    within = F.collect_list("_pt").over(in_piece.rowsBetween(-k, -1))
    joined = (pts.withColumn("_within", within).withColumn("_pos", F.row_number().over(in_piece))
              .join(before, piece_cols, "left"))
    both = F.when(F.size("_carry") > 0, F.concat("_carry", "_within")).otherwise(F.col("_within"))
    return (joined.withColumn("_both", both)
            .withColumn("_prev", F.slice("_both", F.greatest(F.size("_both") - F.lit(k) + 1, F.lit(1)), k))
            .withColumn("_n_before", (F.coalesce("_count_before", F.lit(0)) + F.col("_pos") - 1).cast("long"))
            .drop("_piece", "_pt", "_within", "_pos", "_both", "_carry", "_count_before"))
