"""Jobs over whole member accounts: who holds several, and erasing those who left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.operators.components import components
from quiosque.operators.history import History
from quiosque.session import new_workspace
from quiosque.sources.store import materialize
from quiosque.sources.tables import Tables, table_path


def account_contacts(customer_loyalty: DataFrame, loyalty_changes: DataFrame) -> DataFrame:
    """Every e-mail address and phone number that an account has or had, in a comparable form."""
    columns = ["customer_id", "e_mail", "phone_number"]
    rows = (customer_loyalty.select(columns).union(loyalty_changes.select(columns))
            .where(F.col("customer_id").isNotNull()))
    address = F.lower(F.regexp_replace("e_mail", r"^\s+|\s+$", ""))
    number = F.regexp_replace("phone_number", "[^0-9]", "")
    return (rows.select("customer_id", F.explode(F.array(
                F.struct(F.lit("e_mail").alias("kind"), address.alias("value")),
                F.struct(F.lit("phone").alias("kind"), number.alias("value")))).alias("contact"))
            .select("customer_id", "contact.kind", "contact.value").where("value <> ''").distinct())


def identity_groups(contacts: DataFrame, folder: str) -> DataFrame:
    """Groups of at least two accounts that share a contact, directly or through others.

    Each account is linked to the least account with the same contact, so that a contact shared by very many
    accounts gives one link for each and not one for each pair.
    """
    contacts = materialize(contacts, f"{folder}/contacts")
    first = (contacts.groupBy("kind", "value")
             .agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("last")).where("a < last"))
    groups = components(contacts.join(first, ["kind", "value"]).select("a", F.col("customer_id").alias("b")), folder)
    sizes = groups.groupBy("root").agg(F.count("*").alias("account_count"))
    return groups.join(sizes, "root").select(
        F.col("node").alias("customer_id"), F.col("root").alias("group_id"), "account_count")


def members_who_left(loyalty_changes: DataFrame) -> DataFrame:
    """Ids of members whose newest change is a delete."""
    history = History("customer_id", ())
    return history.states(loyalty_changes, newest=None).where("newest.op = 'delete'").select("customer_id")


def erase_members(order_header: DataFrame, customer_loyalty: DataFrame, loyalty_changes: DataFrame,
                  folder: str) -> dict[str, DataFrame]:
    """Write the three tables without the members who left, and return them by name.

    Orders stay and lose only their customer.  The tables are laid out as a data folder that other jobs can
    read.  If an erased id were found in what was written, an error is raised and no table is returned.
    """
    gone = materialize(members_who_left(loyalty_changes), f"{folder}/members_who_left")
    # orders without a customer, most of them, need no join
    anonymous = order_header.where(F.col("customer_id").isNull())
    named = order_header.where(F.col("customer_id").isNotNull()).join(
        gone.withColumn("left", F.lit(True)), "customer_id", "left")
    named = named.withColumn("customer_id", F.when(F.col("left").isNull(), F.col("customer_id")))
    erased = {
        "order_header": anonymous.unionByName(named.drop("left")),
        "customer_loyalty": customer_loyalty.join(gone, "customer_id", "left_anti").select(customer_loyalty.columns),
        "loyalty_changes": loyalty_changes.join(gone, "customer_id", "left_anti").select(loyalty_changes.columns),
    }
    written = {name: materialize(rows, table_path(f"{folder}/erased", name)) for name, rows in erased.items()}
    for name, rows in written.items():
        if not rows.join(gone, "customer_id", "left_semi").isEmpty():
            raise RuntimeError(f"{name} still holds members who left")
    return written


def member_identity_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return identity_groups(account_contacts(t.customer_loyalty, t.loyalty_changes),
                           new_workspace(spark, "identity_groups"))


def member_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order headers after the erasure; the other two tables are written beside them."""
    t = Tables(spark, data_dir)
    return erase_members(t.order_header, t.customer_loyalty, t.loyalty_changes,
                         new_workspace(spark, "member_erasure"))["order_header"]


MEMBER_ERASURE_SQL = """
WITH gone AS (
    SELECT customer_id FROM loyalty_changes WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING max_by(change_op, (version, change_id)) = 'delete'
)
SELECT h.* REPLACE (CASE WHEN g.customer_id IS NULL THEN h.customer_id END AS customer_id)
FROM order_header h LEFT JOIN gone g ON g.customer_id = h.customer_id
"""
