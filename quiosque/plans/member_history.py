"""Loyalty-member history: states in time, restores, pending changes, diffs, merges.

The member table's history is ``loyalty_changes``: one row per change with
``change_op``, a ``version`` per statement, ``commit_ts`` and ``statement_id``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.operators.history import History
from quiosque.operators.mutate import assign_identity, merge_on
from quiosque.session import new_workspace
from quiosque.sources.schemas import MEMBER_COLUMNS
from quiosque.sources.store import materialize, read_back, write_table
from quiosque.sources.tables import Tables

MEMBERS = History("customer_id", MEMBER_COLUMNS)

DEFAULT_CONSUMERS = {"silver": 20, "quality": 40, "audit": 60}


def latest_statement(changes: DataFrame) -> str:
    """The statement with the highest version (the default restore point)."""
    row = changes.orderBy(F.desc("version"), F.desc("statement_id")).select(
        "statement_id").first()
    if row is None:
        raise KeyError("the history is empty")
    return row.statement_id


def fan_out(changes: DataFrame, offsets: dict[str, int]) -> DataFrame:
    """Pending changes and members per consumer, in one pass over the feed.

    Changes are de-duplicated by change id, then counted per customer for
    every consumer's offset at once (partial aggregation absorbs hot
    customers), then summed.
    """
    distinct = changes.select("change_id", "customer_id", "version").dropDuplicates(["change_id"])
    names = list(offsets)
    per_customer = distinct.groupBy("customer_id").agg(*[
        F.count_if(F.col("version") > F.lit(offsets[n])).alias(f"c{i}")
        for i, n in enumerate(names)])
    totals = per_customer.agg(*[
        F.sum(f"c{i}").alias(f"c{i}") for i in range(len(names))], *[
        F.count_if(F.col("customer_id").isNotNull() & (F.col(f"c{i}") > 0)).alias(f"m{i}")
        for i in range(len(names))])
    rows = F.array(*[F.struct(F.lit(n).alias("consumer"),
                              F.lit(offsets[n]).cast("bigint").alias("consumed_through"),
                              F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("bigint")
                              .alias("pending_changes"),
                              F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("bigint")
                              .alias("pending_members"))
                     for i, n in enumerate(names)])
    return (totals.select(F.inline(rows))
            .withColumn("has_pending", F.col("pending_changes") > 0))


def restore(spark: SparkSession, changes: DataFrame, statement_id: str,
            workspace: str) -> tuple[DataFrame, DataFrame, str]:
    """Undo a statement: append change rows as one new version, write the
    restored member table.  Returns (change rows, restored table, history
    folder of the appended version)."""
    rows, version = MEMBERS.restore_rows(changes, statement_id)
    rows = materialize(rows, f"{workspace}/restore_rows")
    top_id = changes.agg(F.max("change_id")).first()[0] or 0
    appended = assign_identity(rows, "change_id", int(top_id), ["customer_id"]).select(
        "change_id", "customer_id", *MEMBER_COLUMNS, "change_op", "version",
        F.lit(dt.datetime.now()).cast("timestamp_ntz").alias("commit_ts"),
        F.lit(uuid.uuid4().hex).alias("statement_id"))
    appended_path = write_table(appended, f"{workspace}/history_appended/version={version}")
    history = changes.unionByName(read_back(spark, appended_path))
    restored = materialize(MEMBERS.state_at(history).drop("version", "commit_ts"),
                           f"{workspace}/members_restored")
    return rows, restored, appended_path


# --- jobs over a data folder -------------------------------------------------

def member_state_at_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return MEMBERS.state_at(Tables(spark, data_dir).loyalty_changes, as_of)


def member_state_before_job(spark: SparkSession, data_dir: str,
                            statement_id: str | None = None) -> DataFrame:
    changes = Tables(spark, data_dir).loyalty_changes
    return MEMBERS.state_before(changes, statement_id or latest_statement(changes))


def member_restore_job(spark: SparkSession, data_dir: str,
                       statement_id: str | None = None) -> DataFrame:
    changes = Tables(spark, data_dir).loyalty_changes
    rows, _, _ = restore(spark, changes, statement_id or latest_statement(changes),
                         new_workspace(spark, "member_restore"))
    return rows


def pending_member_changes_job(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    return MEMBERS.pending(Tables(spark, data_dir).loyalty_changes, offset)


def change_fan_out_job(spark: SparkSession, data_dir: str, silver: int = 20, quality: int = 40,
                       audit: int = 60) -> DataFrame:
    """What each consumer still has pending.

    Each one first consumes the changes up to its position, in a step of its own that only runs if there are
    any, and then stays where it is.
    """
    from quiosque.streaming.change_feed import ChangeFeed
    changes, folder = Tables(spark, data_dir).loyalty_changes, f"{new_workspace(spark, 'fan_out')}"
    feed = ChangeFeed(spark, changes, MEMBERS, f"{folder}/progress")
    positions = {"silver": silver, "quality": quality, "audit": audit}
    for consumer, position in positions.items():
        feed.run_if_pending(consumer, lambda new, name=consumer: write_table(new, f"{folder}/{name}"), position)
    feed.set_offsets(positions)
    return fan_out(changes, feed.consumers())


def history_repair(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Change rows that bring the history's latest state back in line with the member table.

    Both sides are compared in one outer join, with NULLs equal; the rows form one new version.
    """
    states = MEMBERS.state_at(changes).select("customer_id", F.struct(*MEMBERS.columns).alias("was"))
    table = members.select("customer_id", F.struct(*MEMBERS.columns).alias("now"))
    version = F.coalesce(changes.agg(F.max("version")).scalar(), F.lit(0)) + 1
    op = (F.when(F.col("was").isNull(), "insert").when(F.col("now").isNull(), "delete")
          .when(~F.col("was").eqNullSafe(F.col("now")), "update"))
    return (table.join(states, "customer_id", "full").withColumn("change_op", op).where(F.col("change_op").isNotNull())
            .select("customer_id", "change_op", *[F.col(f"now.{c}").alias(c) for c in MEMBERS.columns],
                    version.cast("bigint").alias("version")))


def append_repair(changes: DataFrame, repair: DataFrame, folder: str) -> DataFrame:
    """Write the history with ``repair`` as its newest version; earlier versions stay as they were."""
    last = F.coalesce(changes.agg(F.max("change_id")).scalar(), F.lit(0))
    # one change a member, so the member's id keeps the new change ids apart
    new = (repair.withColumn("change_id", last + 1 + F.col("customer_id") - F.lit(repair.agg(F.min("customer_id")).first()[0]))
           .withColumn("commit_ts", F.localtimestamp())
           .withColumn("statement_id", F.concat(F.lit("repair-"), "version")))
    return materialize(changes.unionByName(new.select(*changes.columns)), folder)


def member_history_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change rows, after appending them to a copy of the history."""
    t = Tables(spark, data_dir)
    folder = new_workspace(spark, "history_repair")
    repair = materialize(history_repair(t.customer_loyalty, t.loyalty_changes), f"{folder}/repair")
    append_repair(t.loyalty_changes, repair, f"{folder}/history")
    return repair


def member_changes_between_job(spark: SparkSession, data_dir: str, from_version: int = 30,
                               to_version: int = 60) -> DataFrame:
    return MEMBERS.diff(Tables(spark, data_dir).loyalty_changes, from_version, to_version)


def merge_by_email(members: DataFrame, changes: DataFrame, version: int) -> DataFrame:
    """Merge one statement's inserts and updates into members, matching on e-mail."""
    source = (changes.where((F.col("version") == F.lit(version))
                            & F.col("change_op").isin("insert", "update"))
              .dropDuplicates(["change_id"])
              .select("change_id", *MEMBER_COLUMNS))
    target = members.select("customer_id", *MEMBER_COLUMNS)
    merged = merge_on(target, source, "e_mail", ["first_name", "last_name", "city",
                                                 "phone_number"], "customer_id", ["change_id"])
    return merged


def member_merge_by_email_job(spark: SparkSession, data_dir: str, version: int = 60) -> DataFrame:
    t = Tables(spark, data_dir)
    merged = merge_by_email(t.customer_loyalty, t.loyalty_changes, version)
    return materialize(merged, f"{new_workspace(spark, 'member_merge')}/members")


# --- reference SQL (DuckDB) ---------------------------------------------------

_NEWEST = """
WITH c AS (SELECT DISTINCT * FROM loyalty_changes WHERE customer_id IS NOT NULL AND {cond}),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY version DESC, change_id DESC) AS rn FROM c)
SELECT customer_id, first_name, last_name, city, e_mail, phone_number, version, commit_ts
FROM r WHERE rn = 1 AND change_op <> 'delete'
"""

MEMBER_STATE_AT_SQL = _NEWEST.format(cond="TRUE")

_LATEST_STATEMENT = ("(SELECT statement_id FROM loyalty_changes "
                     "ORDER BY version DESC, statement_id DESC LIMIT 1)")

MEMBER_STATE_BEFORE_SQL = _NEWEST.format(
    cond=f"version < (SELECT min(version) FROM loyalty_changes "
         f"WHERE statement_id = {_LATEST_STATEMENT})")

PENDING_MEMBER_CHANGES_SQL = "SELECT DISTINCT * FROM loyalty_changes WHERE version > 0"

CHANGE_FAN_OUT_SQL = """
WITH c AS (SELECT DISTINCT change_id, customer_id, version FROM loyalty_changes),
o(consumer, consumed_through) AS (VALUES ('silver', 20), ('quality', 40), ('audit', 60))
SELECT o.consumer, CAST(o.consumed_through AS BIGINT) AS consumed_through,
       CAST(count(c.change_id) AS BIGINT) AS pending_changes,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS pending_members,
       count(c.change_id) > 0 AS has_pending
FROM o LEFT JOIN c ON c.version > o.consumed_through
GROUP BY o.consumer, o.consumed_through
"""

MEMBER_CHANGES_BETWEEN_SQL = """
WITH a AS ({a}), b AS ({b}),
j AS (SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
             a.customer_id IS NOT NULL AS in_a, b.customer_id IS NOT NULL AS in_b,
             list_filter([CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END,
                          CASE WHEN a.e_mail IS DISTINCT FROM b.e_mail THEN 'e_mail' END,
                          CASE WHEN a.first_name IS DISTINCT FROM b.first_name THEN 'first_name' END,
                          CASE WHEN a.last_name IS DISTINCT FROM b.last_name THEN 'last_name' END,
                          CASE WHEN a.phone_number IS DISTINCT FROM b.phone_number
                               THEN 'phone_number' END], lambda x: x IS NOT NULL) AS diffs
      FROM a FULL JOIN b ON a.customer_id = b.customer_id)
SELECT customer_id,
       CASE WHEN in_b AND NOT in_a THEN 'added' WHEN in_a AND NOT in_b THEN 'removed'
            ELSE 'changed' END AS diff_kind,
       CASE WHEN in_a AND in_b THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT (in_a AND in_b) OR len(diffs) > 0
""".format(a=_NEWEST.format(cond="version <= 30"), b=_NEWEST.format(cond="version <= 60"))

MEMBER_RESTORE_SQL = """
WITH cur AS ({cur}), res AS ({res}),
top AS (SELECT max(version) + 1 AS v FROM loyalty_changes)
SELECT coalesce(cur.customer_id, res.customer_id) AS customer_id,
       CASE WHEN cur.customer_id IS NULL THEN 'insert'
            WHEN res.customer_id IS NULL THEN 'delete' ELSE 'update' END AS change_op,
       res.first_name, res.last_name, res.city, res.e_mail, res.phone_number,
       CAST((SELECT v FROM top) AS BIGINT) AS version
FROM cur FULL JOIN res ON cur.customer_id = res.customer_id
WHERE cur.customer_id IS NULL OR res.customer_id IS NULL
   OR cur.first_name IS DISTINCT FROM res.first_name OR cur.last_name IS DISTINCT FROM res.last_name
   OR cur.city IS DISTINCT FROM res.city OR cur.e_mail IS DISTINCT FROM res.e_mail
   OR cur.phone_number IS DISTINCT FROM res.phone_number
""".format(cur=MEMBER_STATE_AT_SQL, res=MEMBER_STATE_BEFORE_SQL)

MEMBER_HISTORY_REPAIR_SQL = """
WITH newest AS (
    SELECT customer_id, max_by(c, (c.version, c.change_id)) AS c
    FROM loyalty_changes c WHERE customer_id IS NOT NULL GROUP BY customer_id
), was AS (
    SELECT customer_id, {'a': c.first_name, 'b': c.last_name, 'c': c.city, 'd': c.e_mail, 'e': c.phone_number} AS s
    FROM newest WHERE c.change_op <> 'delete'
), now AS (
    SELECT customer_id, {'a': first_name, 'b': last_name, 'c': city, 'd': e_mail, 'e': phone_number} AS s
    FROM customer_loyalty
)
SELECT customer_id, CASE WHEN was.s IS NULL THEN 'insert' WHEN now.s IS NULL THEN 'delete' ELSE 'update' END,
       now.s.a, now.s.b, now.s.c, now.s.d, now.s.e, (SELECT coalesce(max(version), 0) + 1 FROM loyalty_changes)
FROM now FULL JOIN was USING (customer_id) WHERE now.s IS DISTINCT FROM was.s
"""
