"""Who read sensitive columns, from the text of logged statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.operators.privacy import EXEMPT_ROLES, tagged_columns
from quiosque.sources.schemas import declared_columns
from quiosque.sources.tables import Tables

AUDITED_TABLES = ("customer_loyalty", "franchise", "pos_location")

# whichever begins first counts: a quote in a comment opens no text, and the other way round
_NO_CODE = r"--[^\r\n]*|/\*(?s:.*?)\*/|'[^']*'"
_SOURCE = r"(?i)\b(?:from|join)\s+(\w+(?:\s*\.\s*\w+)*)"
_ALL_COLUMNS = r"(?i)(?:\b(?:select|distinct)|[,.])\s*\*"


def sensitive_reads(query_log: DataFrame, tagged: dict[str, list[str]]) -> DataFrame:
    """Per user and column of ``tagged`` (columns by table): successful statements that read it.

    A statement reads a column when it names the table as a source and the column, or all columns, anywhere.
    ``clear_count`` counts statements of roles that see values unmasked.
    """
    sources = F.transform(F.regexp_extract_all("code", F.lit(_SOURCE), F.lit(1)),
                          lambda name: F.lower(F.regexp_extract(name, r"\w+$", 0)))
    statements = (query_log.where("execution_status = 'SUCCESS'")
                  .select("user_name", "role_name", "start_time",
                          F.regexp_replace("query_text", _NO_CODE, " ").alias("code"))
                  .withColumn("sources", sources).withColumn("all", F.col("code").rlike(_ALL_COLUMNS)))
    reads = [F.when(F.array_contains("sources", table) & (F.col("all") | F.col("code").rlike(rf"(?i)\b{column}\b")),
                    F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name")))
             for table, columns in tagged.items() for column in columns]
    none = F.array().cast("array<struct<table_name:string,column_name:string>>")
    return (statements.withColumn("read", F.explode(F.array_compact(F.array(*reads)) if reads else none))
            .groupBy("user_name", "read.table_name", "read.column_name")
            .agg(F.count("*").alias("statement_count"),
                 F.count_if(F.col("role_name").isin(*EXEMPT_ROLES)).alias("clear_count"),
                 F.min("start_time").alias("first_read"), F.max("start_time").alias("last_read")))


def sensitive_reads_job(spark: SparkSession, data_dir: str, tag_name: str = "SENSITIVE_DATA") -> DataFrame:
    t = Tables(spark, data_dir)
    tagged = {table: tagged_columns(t.column_tags, table, tag_name, [c for c, _ in declared_columns(table)])
              for table in AUDITED_TABLES}
    return sensitive_reads(t.query_log, tagged)


SENSITIVE_READS_SQL = r"""
WITH tagged AS (
    SELECT DISTINCT lower(t.table_name) AS table_name, lower(t.column_name) AS column_name
    FROM column_tags t JOIN information_schema.columns c
      ON c.table_name = lower(t.table_name) AND c.column_name = lower(t.column_name)
    WHERE t.tag_name = 'SENSITIVE_DATA' AND c.table_name IN ('customer_loyalty', 'franchise', 'pos_location')
), statements AS (
    SELECT *, ' ' || lower(regexp_replace(query_text, '--[^\r\n]*|/\*(?s:.*?)\*/|''[^'']*''', ' ', 'g')) || ' ' AS code
    FROM query_log WHERE execution_status = 'SUCCESS'
)
SELECT s.user_name, t.table_name, t.column_name, count(*),
       count(*) FILTER (role_name IN ('SYSADMIN', 'ACCOUNTADMIN')), min(start_time), max(start_time)
FROM statements s JOIN tagged t
  ON regexp_matches(code, '\W(from|join)\s+(\w+\s*\.\s*)*' || t.table_name || '(\s*[^\s\w.]|\s+\w|\s*$)')
 AND (regexp_matches(code, '\W' || t.column_name || '\W') OR regexp_matches(code, '(\W(select|distinct)|[,.])\s*\*'))
GROUP BY ALL
"""
