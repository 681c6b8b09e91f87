"""Joins that stay balanced when one key holds a large share of the rows.

Three tools, all behind explicit size checks:

* ``checked_broadcast``: broadcast a side only after counting it, so the
  broadcast size is proven rather than assumed; beyond the limit the caller
  gets None and keeps a shuffle join.
* ``salted_join``: count rows per key on the side to split, give each hot key
  ``ceil(rows / rows_per_split)`` salt values, hash that side's rows over the
  salts and copy the other side's rows of the hot key to every salt. Cold keys
  keep salt 0, so they join as before. The hot-key table has at most
  ``rows / rows_per_split`` rows and is itself broadcast only after a count.
* ``pair_join``: for joins that list all pairs of a key's rows. Both sides of a
  hot key are cut, so that a task compares at most about side_rows ** 2 pairs,
  or more where ``most_cuts`` bounds the copies of a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Row-count limit for broadcasting a side of a join.
BROADCAST_ROW_LIMIT = 2_000_000
# Target number of split-side rows per salt bucket of a hot key.
ROWS_PER_SPLIT = 1_000_000
# Rows of each side of a hot key that meet in one task of a join of all pairs.
SIDE_ROWS = 10_000

MAX_INT = (1 << 31) - 1

SALT = "_salt"
SPLITS = "_splits"


def checked_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame | None:
    """df marked for broadcast when it has at most row_limit rows, else None."""
    if df.count() <= row_limit:
        return F.broadcast(df)
    return None


def salted_join(split: DataFrame, copy: DataFrame, keys: list[str], condition: Column | None = None,
                split_hash: list[str] | None = None, rows_per_split: int = ROWS_PER_SPLIT,
                how: str = "inner", split_alias: str = "a", copy_alias: str = "b") -> DataFrame:
    """Join split (aliased split_alias) with copy (copy_alias) on keys plus a salt.

    ``condition`` may refer to both aliases; ``split_hash`` names split-side
    columns that spread a hot key's rows over its salts.
    """
    hash_cols = [F.col(c) for c in (split_hash or split.columns)]
    if keys:
        hot = (split.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") > rows_per_split)
                    .select(*keys, F.ceil(F.col("_n") / rows_per_split).cast("int").alias(SPLITS)))
        hot_side = checked_broadcast(hot)
        if hot_side is None:
            hot_side = hot
        split_s = split.join(hot_side, keys, "left")
        copy_s = copy.join(hot_side, keys, "left")
        splits = F.coalesce(F.col(SPLITS), F.lit(1))
    else:
        n = split.count()
        splits = F.lit(max(1, -(-n // rows_per_split)))
        split_s, copy_s = split, copy
    split_s = split_s.withColumn(SALT, F.pmod(F.xxhash64(*hash_cols), splits).cast("int"))
    copy_s = copy_s.withColumn(SALT, F.explode(F.sequence(F.lit(0), splits - 1)))
    if keys:
        split_s, copy_s = split_s.drop(SPLITS), copy_s.drop(SPLITS)
    a, b = split_s.alias(split_alias), copy_s.alias(copy_alias)
    cond = F.col(f"{split_alias}.{SALT}") == F.col(f"{copy_alias}.{SALT}")
    for k in keys:
        cond = cond & (F.col(f"{split_alias}.{k}") == F.col(f"{copy_alias}.{k}"))
    if condition is not None:
        cond = cond & condition
    return a.join(b, cond, how)


def pair_join(a: DataFrame, b: DataFrame, keys: list[str], condition: Column, a_hash: str | Column, b_hash: str | Column,
              side_rows: int = SIDE_ROWS, b_rows: int | None = None, most_cuts: int = MAX_INT,
              partitions: int | None = None, b_fields: list[str] | None = None) -> DataFrame:
    """Inner join of a and b (so aliased) on keys, with both sides of hot keys cut.

    A key is hot when its pairs exceed side_rows ** 2 or its rows ROWS_PER_SPLIT.
    Its rows are dealt by a_hash and b_hash to a grid with about side_rows rows
    of each side in a cell; every pair meets in exactly one cell. Without keys
    all rows form one group. ``b_rows`` sets another size for b's side. A side is
    cut into ``most_cuts`` parts at most, as the other side is copied to each.
    ``partitions`` sets the number of tasks where small inputs give much output; b is then
    hashed where it was dealt to. Its copies take far more memory than the file they come
    from suggests, so that Spark would otherwise gather them on the driver to broadcast them.
    With ``b_fields``, each row of a meets b's rows of a cell as one array ``b.rows`` of these fields.
    """
    b_rows = b_rows or side_rows

    def cuts(n: str, rows: int) -> Column:
        return F.least(F.ceil(F.col(n) / rows), F.lit(most_cuts)).cast("int")

    if keys:
        sizes = (a.groupBy(*keys).agg(F.count("*").alias("_na"))
                  .join(b.groupBy(*keys).agg(F.count("*").alias("_nb")), keys)
                  .where((F.col("_na").cast("double") * F.col("_nb") > side_rows * b_rows)
                         | (F.col("_na") + F.col("_nb") > ROWS_PER_SPLIT))
                  .select(*keys, cuts("_na", side_rows).alias("_cuts_a"), cuts("_nb", b_rows).alias("_cuts_b")))
        hot = checked_broadcast(sizes) or sizes
        a, b = (side.join(hot, keys, "left").fillna(1, ["_cuts_a", "_cuts_b"]) for side in (a, b))
    else:
        n_a, n_b = (F.lit(min(most_cuts, max(1, -(-side.count() // rows)))) for side, rows in ((a, side_rows), (b, b_rows)))
        a, b = (side.withColumn("_cuts_a", n_a).withColumn("_cuts_b", n_b) for side in (a, b))

    def dealt(side: DataFrame, own: str, other: str, by: str | Column) -> DataFrame:
        cells = (side.withColumn(f"_cell_{own}", F.pmod(F.xxhash64(by), F.col(f"_cuts_{own}")).cast("int"))
                     .withColumn(f"_cell_{other}", F.explode(F.sequence(F.lit(0), F.col(f"_cuts_{other}") - 1)))
                     .drop("_cuts_a", "_cuts_b"))
        return cells if partitions is None else cells.repartition(partitions, *keys, "_cell_a", "_cell_b")

    for k in [*keys, "_cell_a", "_cell_b"]:
        condition = condition & (F.col(f"a.{k}") == F.col(f"b.{k}"))
    b = dealt(b, "b", "a", b_hash)
    if b_fields:
        b = b.groupBy(*keys, "_cell_a", "_cell_b").agg(F.collect_list(F.struct(*b_fields)).alias("rows"))
    b = b.alias("b")
    return dealt(a, "a", "b", a_hash).alias("a").join(b if partitions is None else b.hint("shuffle_hash"), condition)
