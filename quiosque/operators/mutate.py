"""Row and schema changes as DataFrame transformations.

Parquet files are immutable, so each change returns a new DataFrame that the
caller writes as the table's next version.  Updates keep every column's type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _typed(df: DataFrame, column: str, value) -> Column:
    v = value if isinstance(value, Column) else F.lit(value)
    return v.cast(dict(df.dtypes)[column])


def update_where(df: DataFrame, column: str, value, condition: Column) -> DataFrame:
    """Set ``column`` on rows where ``condition`` is true; NULL counts as false."""
    return df.withColumn(column, F.when(condition, _typed(df, column, value))
                         .otherwise(F.col(column)))


def update_all(df: DataFrame, assignments: dict[str, object]) -> DataFrame:
    """Assign several columns on every row, each computed from the old row."""
    return df.withColumns({c: _typed(df, c, v) for c, v in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; a NULL condition keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def add_column(df: DataFrame, column: str, type_name: str) -> DataFrame:
    """Add an empty (NULL) column of the given type."""
    if column in df.columns:
        raise ValueError(f"column {column} already exists")
    return df.withColumn(column, F.lit(None).cast(type_name))


def drop_column(df: DataFrame, column: str) -> DataFrame:
    """Remove a column when present; nothing happens when it is absent."""
    return df.drop(column) if column in df.columns else df


def append_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows by column name; columns they do not list are NULL."""
    return df.unionByName(rows.select(*[c for c in rows.columns if c in df.columns]),
                          allowMissingColumns=True).select(*df.columns)


def assign_identity(df: DataFrame, id_column: str, start_after: int, order_by: list[str],
                    buckets: int = 256) -> DataFrame:
    """Give each row a new id above ``start_after``: distinct and repeatable.

    Rows are spread over ``buckets`` by a hash of the whole row; a small
    count per bucket gives each bucket a block of ids, and a row's id is its
    bucket's offset plus its rank inside the bucket, ranked by ``order_by``
    and then the other columns.  There is no global window: rows only share
    a bucket by hash, so many rows with one ``order_by`` value still spread
    over all buckets, and a retry over the same rows with the same bucket
    count assigns the same ids.
    """
    # map columns can be neither hashed nor sorted; every other column can
    plain = [c for c, t in df.dtypes if not t.startswith("map<")]
    order_by = list(order_by) + [c for c in plain if c not in order_by]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in plain]), F.lit(buckets))
    tagged = df.withColumn("_bucket", bucket)
    counts = {r["_bucket"]: r["count"] for r in tagged.groupBy("_bucket").count().collect()}
    offsets, running = [], 0
    for b in range(buckets):
        offsets.append(running)
        running += counts.get(b, 0)
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by))
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]),
                          (F.col("_bucket") + 1).cast("int"))
    return (tagged.withColumn(id_column, (F.lit(start_after) + offset + rank).cast("bigint"))
            .drop("_bucket"))


class MergeConflict(RuntimeError):
    """A target row matched several source rows."""


def merge_on(target: DataFrame, source: DataFrame, on: str, update_columns: list[str],
             id_column: str, source_order: list[str]) -> DataFrame:
    """Update matching target rows from the source and insert the rest.

    A source row matches target rows whose ``on`` value equals its own (NULL
    never matches).  Matched rows take ``update_columns`` from the source and
    keep their id; unmatched source rows are inserted with new ids above every
    target id.  Raises :class:`MergeConflict` before anything is written when
    a target row matches several source rows.
    """
    keyed = source.where(F.col(on).isNotNull())
    repeated = keyed.groupBy(on).count().where(F.col("count") > 1).select(on)
    if not target.select(on).join(repeated, on, "left_semi").isEmpty():
        raise MergeConflict(f"a target row matches several source rows on {on}")
    src = keyed.select(on, *[F.col(c).alias(f"_src_{c}") for c in update_columns])
    updated = _apply_matches(target, src, on, update_columns)
    # only the source's own values are looked for, so the target is not sorted out whole
    present = target.select(on).join(keyed.select(on), on, "left_semi").distinct()
    inserts = source.join(present, on, "left_anti")
    top = target.agg(F.max(id_column)).first()[0] or 0
    inserts = assign_identity(inserts, id_column, int(top), source_order)
    return updated.unionByName(inserts.select(*target.columns))


def _apply_matches(target: DataFrame, src: DataFrame, on: str,
                   update_columns: list[str]) -> DataFrame:
    matched = src.withColumn("_matched", F.lit(True))
    joined = target.join(matched, on, "left")
    return joined.select(*[
        (F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c))
         if c in update_columns else F.col(c)).alias(c)
        for c in target.columns])
