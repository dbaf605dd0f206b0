"""Table states rebuilt from a row-history (change) table.

A history row holds a key, the row's columns, an operation (``insert``,
``update`` or ``delete``), a ``version`` that orders statements, a tie-break
id, a commit time and a statement id.  A key's state is its newest change by
(version, change id); a delete makes the key absent.  Replayed copies of a
change are identical, so they never change which change is newest.

Every state is one ``groupBy(key)`` with ``max(struct(version, change_id,
...))``: partial aggregation runs before the shuffle, so a key with very many
changes costs one row per map task, and several states (before/after) come
out of the same pass.  Arrival order never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class History:
    """Column roles of a row-history table."""

    def __init__(self, key: str, columns: tuple[str, ...], op: str = "change_op",
                 version: str = "version", tie: str = "change_id",
                 commit_ts: str = "commit_ts", statement: str = "statement_id"):
        self.key, self.columns, self.op, self.version = key, tuple(columns), op, version
        self.tie, self.commit_ts, self.statement = tie, commit_ts, statement

    def newest(self, include: Column | None = None) -> Column:
        """Aggregate: the newest change (as a struct) among included rows."""
        s = F.struct(F.col(self.version).alias("version"), F.col(self.tie).alias("tie"),
                     F.col(self.op).alias("op"), *[F.col(c) for c in self.columns],
                     F.col(self.commit_ts).alias("commit_ts"))
        return F.max(s if include is None else F.when(include, s))

    def keyed(self, changes: DataFrame) -> DataFrame:
        return changes.where(F.col(self.key).isNotNull())

    @staticmethod
    def present(state: str) -> Column:
        return F.col(state).isNotNull() & (F.col(f"{state}.op") != F.lit("delete"))

    def states(self, changes: DataFrame, **includes: Column | None) -> DataFrame:
        """One row per key with one newest-change struct per named condition."""
        return self.keyed(changes).groupBy(self.key).agg(
            *[self.newest(cond).alias(name) for name, cond in includes.items()])

    def rows(self, states: DataFrame, state: str) -> DataFrame:
        """The present rows of one state: key, columns, version and commit time."""
        return states.where(self.present(state)).select(
            self.key, *[F.col(f"{state}.{c}").alias(c) for c in self.columns],
            F.col(f"{state}.version").alias(self.version),
            F.col(f"{state}.commit_ts").alias(self.commit_ts))

    def state_at(self, changes: DataFrame, as_of=None) -> DataFrame:
        """The table as of a commit time, inclusive (all changes when None)."""
        if as_of is not None:
            # as text, so that the machine's time zone does not shift a datetime
            changes = changes.where(
                F.col(self.commit_ts) <= F.lit(str(as_of)).cast("timestamp_ntz"))
        return self.rows(self.states(changes, s=None), "s")

    def version_of(self, changes: DataFrame, statement_id: str) -> tuple[int, int]:
        """(version of the statement, highest version); KeyError when unknown."""
        row = changes.agg(
            F.min(F.when(F.col(self.statement) == F.lit(statement_id), F.col(self.version))),
            F.max(self.version)).first()
        if row is None or row[0] is None:
            raise KeyError(f"unknown statement {statement_id!r}")
        return int(row[0]), int(row[1])

    def state_before_version(self, changes: DataFrame, version: int) -> DataFrame:
        return self.rows(self.states(changes.where(F.col(self.version) < F.lit(version)), s=None),
                         "s")

    def state_before(self, changes: DataFrame, statement_id: str) -> DataFrame:
        """The table just before one statement ran."""
        version, _ = self.version_of(changes, statement_id)
        return self.state_before_version(changes, version)

    def _differs(self, a: str, b: str, column: str) -> Column:
        return ~F.col(f"{a}.{column}").eqNullSafe(F.col(f"{b}.{column}"))

    def diff(self, changes: DataFrame, from_version: int, to_version: int) -> DataFrame:
        """Keys added, removed or changed between two versions (both inclusive)."""
        if from_version >= to_version:
            raise ValueError("from_version must be below to_version")
        both = self.states(changes.where(F.col(self.version) <= F.lit(to_version)),
                           a=F.col(self.version) <= F.lit(from_version), b=None)
        in_a, in_b = self.present("a"), self.present("b")
        names = sorted(self.columns)
        changed_list = F.array_compact(F.array(
            *[F.when(self._differs("a", "b", c), F.lit(c)) for c in names]))
        kind = (F.when(in_b & ~in_a, F.lit("added"))
                .when(in_a & ~in_b, F.lit("removed"))
                .when(in_a & in_b & (F.size(changed_list) > 0), F.lit("changed")))
        empty = F.array().cast("array<string>")
        return (both.select(self.key, kind.alias("diff_kind"),
                            F.when(kind == F.lit("changed"), changed_list).otherwise(empty)
                            .alias("changed_columns"))
                .where(F.col("diff_kind").isNotNull()))

    def restore_rows(self, changes: DataFrame, statement_id: str) -> tuple[DataFrame, int]:
        """Change rows that take the current state back to just before a statement.

        Returns the rows (key, op, columns, version) and their new version,
        one above the highest existing version.
        """
        version, top = self.version_of(changes, statement_id)
        both = self.states(changes, cur=None, res=F.col(self.version) < F.lit(version))
        in_cur, in_res = self.present("cur"), self.present("res")
        differs = F.lit(False)
        for c in self.columns:
            differs = differs | self._differs("cur", "res", c)
        op = (F.when(in_res & ~in_cur, F.lit("insert"))
              .when(in_cur & ~in_res, F.lit("delete"))
              .when(in_cur & in_res & differs, F.lit("update")))
        new_version = top + 1
        rows = both.select(
            self.key, op.alias(self.op),
            *[F.when(op != F.lit("delete"), F.col(f"res.{c}")).alias(c) for c in self.columns],
            F.lit(new_version).cast("bigint").alias(self.version)).where(F.col(self.op).isNotNull())
        return rows, new_version

    def pending(self, changes: DataFrame, offset: int) -> DataFrame:
        """Distinct changes above a consumer's offset (reading moves nothing)."""
        return changes.where(F.col(self.version) > F.lit(offset)).dropDuplicates([self.tie])
