"""Role-dependent privacy policies as DataFrame transformations.

These shape what one audience sees; they are not access control (anyone who
can read the files bypasses them).  Two administrator roles are exempt from
every policy, compared exactly by name.  The role is passed as a Python value,
so Catalyst folds each policy to either a no-op or a plain filter/projection.

Policy order when several apply: filter rows on clear values, mask, let the
caller join and aggregate, then check group sizes before returning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


EXEMPT_ROLES = ("SYSADMIN", "ACCOUNTADMIN")

# The text every restricted role sees in place of a masked value.
MASK_TEXT = "**Dado Mascarado**"

DEFAULT_MIN_GROUP_SIZE = 200


class PolicyError(PermissionError):
    """A request that a privacy policy refuses."""


def is_exempt(role: str) -> bool:
    return role in EXEMPT_ROLES


def mask_columns(df: DataFrame, role: str, columns: Iterable[str]) -> DataFrame:
    """Replace the named columns for restricted roles.

    Text columns read ``MASK_TEXT`` on every row, NULLs included; columns of
    other types become NULL of their type.  Rows are never added or removed.
    """
    if is_exempt(role):
        return df
    wanted = {c.lower() for c in columns}
    types = dict(df.dtypes)
    replaced = {}
    for name in df.columns:
        if name.lower() in wanted:
            field_type = df.schema[name].dataType
            replaced[name] = (F.lit(MASK_TEXT) if isinstance(field_type, StringType)
                              else F.lit(None).cast(types[name]))
    return df.withColumns(replaced) if replaced else df


def mask_email(df: DataFrame, role: str, column: str = "e_mail") -> DataFrame:
    return mask_columns(df, role, [column])


def tagged_columns(column_tags: DataFrame, table: str, tag_name: str,
                   columns: Iterable[str]) -> list[str]:
    """Columns of ``table`` carrying ``tag_name``; names compare ignoring case.

    Tags are read at call time, so setting or removing a tag row changes the
    next run without code changes.  The result is bounded by the table's
    column count (tags on absent columns are dropped before collecting).
    """
    names = {c.lower(): c for c in columns}
    rows = (column_tags
            .where((F.lower("table_name") == F.lit(table.lower()))
                   & (F.col("tag_name") == F.lit(tag_name))
                   & F.lower("column_name").isin(list(names)))
            .select(F.lower("column_name").alias("c")).distinct().collect())
    return sorted(names[r.c] for r in rows)


def mask_by_tag(df: DataFrame, role: str, column_tags: DataFrame, table: str,
                tag_name: str = "SENSITIVE_DATA") -> DataFrame:
    """Mask every column of ``table`` that carries ``tag_name``."""
    if is_exempt(role):
        return df
    return mask_columns(df, role, tagged_columns(column_tags, table, tag_name, df.columns))


def cities_for_role(role_city_map: DataFrame, role: str) -> DataFrame:
    """Distinct non-NULL cities mapped to ``role``."""
    return (role_city_map.where((F.col("role") == F.lit(role)) & F.col("city").isNotNull())
            .select("city").distinct())


def rows_for_role(df: DataFrame, role: str, role_city_map: DataFrame,
                  city_column: str = "city") -> DataFrame:
    """Rows whose city equals exactly a city mapped to the role.

    Exempt roles see every row.  A semi-join never repeats rows for repeated
    mappings, NULL cities never match, and an unmapped role sees nothing.
    The role's cities are a small side Spark broadcasts by size.
    """
    if is_exempt(role):
        return df
    cities = cities_for_role(role_city_map, role)
    return df.join(cities, df[city_column] == cities["city"], "left_semi")


def fold_small_groups(groups: DataFrame, keys: list[str], count_column: str,
                      measures: list[str], role: str,
                      min_group_size: int = DEFAULT_MIN_GROUP_SIZE) -> DataFrame:
    """Enforce a minimum group size for restricted roles.

    Groups counting fewer than ``min_group_size`` are folded into one
    remainder row (keys NULL, ``is_remainder`` true) holding their summed
    measures; if the remainder is itself too small its measures are NULL.
    Exempt roles get every group with ``is_remainder`` false.  The fold is a
    second aggregation over the (small) grouped result, with no driver step.
    """
    if is_exempt(role):
        return groups.withColumn("is_remainder", F.lit(False))
    small = F.col(count_column) < F.lit(min_group_size)
    types = dict(groups.dtypes)
    regrouped = (groups
                 .withColumn("is_remainder", small)
                 .select(*[F.when(~F.col("is_remainder"), F.col(k)).alias(k) for k in keys],
                         "is_remainder", count_column, *measures)
                 .groupBy(*keys, "is_remainder")
                 .agg(F.sum(count_column).alias(count_column),
                      *[F.sum(m).alias(m) for m in measures]))
    too_small = F.col("is_remainder") & (F.col(count_column) < F.lit(min_group_size))
    return regrouped.select(
        *keys,
        *[F.when(too_small, F.lit(None)).otherwise(F.col(c)).cast(types[c]).alias(c)
          for c in [count_column, *measures]],
        "is_remainder")


def restricted_select(df: DataFrame, role: str, columns: list[str],
                      restricted: Iterable[str], condition=None) -> DataFrame:
    """Filter on any column but return only permitted ones.

    Raises :class:`PolicyError` before any data is read when a restricted
    role asks for a restricted column or for ``*``, or for anything that is not
    the plain name of a column: quotes, qualifiers and expressions could
    disguise a restricted column.
    """
    blocked = {c.lower() for c in restricted}
    if not is_exempt(role):
        asked = {c.lower() for c in columns}
        if "*" in asked or asked & blocked:
            raise PolicyError(f"role {role} may not return columns {sorted(asked & blocked) or ['*']}")
        if unknown := asked - {c.lower() for c in df.columns}:
            raise PolicyError(f"role {role} may only name plain columns, not {sorted(unknown)}")
    out = df if condition is None else df.where(condition)
    return out.select(*(df.columns if columns == ["*"] else columns))


def raw_rows(df: DataFrame, role: str, table: str) -> DataFrame:
    """Raw rows of an aggregation-constrained table: exempt roles only."""
    if not is_exempt(role):
        raise PolicyError(f"role {role} may only read aggregates of {table}")
    return df
