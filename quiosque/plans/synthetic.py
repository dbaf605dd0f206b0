"""Synthetic Brazilian customers, generated as a distributed job, and enriched copies of members.

Row ``i`` is a pure function of (seed, i): names and state come from hashes
indexing small word lists, the taxpayer number (CPF) gets its two check
digits by column arithmetic, and the balance is uniform in 50.00-1000.00.
Output is identical at any partition count or cluster size.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.functions.text import first_name_sql
from quiosque.operators.sampling import sample_rows
from quiosque.session import new_workspace
from quiosque.sources.store import materialize
from quiosque.sources.tables import Tables

# Common Brazilian given names and surnames, and the 27 federative units.
FIRST_NAMES = ("Ana", "Maria", "João", "José", "Pedro", "Lucas", "Gabriel", "Rafael", "Juliana",
               "Fernanda", "Camila", "Beatriz", "Larissa", "Mateus", "Felipe", "Bruno",
               "Carolina", "Letícia", "Thiago", "Rodrigo", "Patrícia", "Aline", "Vitória",
               "Gustavo", "Marcos", "Luiza", "Renata", "Eduardo", "Daniela", "Paulo")
LAST_NAMES = ("Silva", "Santos", "Oliveira", "Souza", "Rodrigues", "Ferreira", "Alves",
              "Pereira", "Lima", "Gomes", "Costa", "Ribeiro", "Martins", "Carvalho", "Almeida",
              "Lopes", "Soares", "Fernandes", "Vieira", "Barbosa", "Rocha", "Dias", "Nascimento",
              "Andrade", "Moreira", "Nunes", "Marques", "Machado", "Mendes", "Freitas")
STATES = ("Acre", "Alagoas", "Amapá", "Amazonas", "Bahia", "Ceará", "Distrito Federal", "Espírito Santo",
          "Goiás", "Maranhão", "Mato Grosso", "Mato Grosso do Sul", "Minas Gerais", "Pará", "Paraíba", "Paraná",
          "Pernambuco", "Piauí", "Rio de Janeiro", "Rio Grande do Norte", "Rio Grande do Sul", "Rondônia",
          "Roraima", "Santa Catarina", "São Paulo", "Sergipe", "Tocantins")

FIRST_ID = 1001


def _draw(seed: int, salt: int, modulus: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("id")), F.lit(modulus))


def _pick(words: tuple[str, ...], seed: int, salt: int) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]),
                        (_draw(seed, salt, len(words)) + 1).cast("int"))


def _check_digit(digits: list[Column]) -> Column:
    weights = range(len(digits) + 1, 1, -1)
    total = sum((d * w for d, w in zip(digits, weights)), F.lit(0))
    rest = F.pmod(total, F.lit(11))
    return F.when(rest < 2, F.lit(0)).otherwise(F.lit(11) - rest)


def cpf_digits(seed: int) -> Column:
    """Eleven digits, not all equal: nine drawn, then the two check digits."""
    base = [_draw(seed, 10 + k, 10) for k in range(9)]
    same = reduce(and_, (d == base[0] for d in base[1:]))
    base[8] = F.when(same, (base[8] + 1) % 10).otherwise(base[8])
    first = _check_digit(base)
    second = _check_digit(base + [first])
    return F.concat(*[d.cast("string") for d in base + [first, second]])


def generate_customers(spark: SparkSession, n: int, seed: int = 42,
                       partitions: int | None = None) -> DataFrame:
    """``n`` invented customers, the same for the same ``seed`` at any number of partitions."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    return ids.select(
        (F.col("id") + F.lit(FIRST_ID)).alias("custid"),
        F.concat(_pick(FIRST_NAMES, seed, 1), F.lit(" "), _pick(LAST_NAMES, seed, 2))
        .alias("cname"),
        _pick(STATES, seed, 3).alias("estado"),
        cpf_digits(seed).alias("cpf"),
        ((_draw(seed, 4, 95001) + F.lit(5000)) / F.lit(100)).cast("decimal(10,2)")
        .alias("saldodevedor"))


def generate_customers_job(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """``n`` customers, or as many as there are loyalty members."""
    return generate_customers(spark, Tables(spark, data_dir).customer_loyalty.count() if n is None else n, seed)


def enrich(rows: DataFrame, name_column: str, as_of=None) -> DataFrame:
    """Add the plain-SQL first name and a modification time to the rows."""
    stamp = F.localtimestamp() if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    return rows.withColumns({"first_name_proc": first_name_sql(name_column),
                             "modified_at": stamp})


def enrich_members_job(spark: SparkSession, data_dir: str, n: int = 100,
                       seed: int = 42) -> DataFrame:
    """Copy a repeatable draw of ``n`` members, add the first name and a
    modification time, and write the copy."""
    drawn = sample_rows(Tables(spark, data_dir).customer_loyalty, n, seed, "customer_id")
    return materialize(enrich(drawn, "first_name"), f"{new_workspace(spark, 'enrich')}/members")
