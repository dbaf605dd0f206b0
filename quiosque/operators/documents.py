"""JSON documents stored beside relational columns.

Documents are parsed once into Spark's ``variant`` type (binary, shredded,
JVM-native); paths are read with ``variant_get`` and cast to the wanted type.
``try_`` forms return NULL instead of failing on a document that does not
parse or a value that does not fit the type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_document(text: str | Column) -> Column:
    """Variant for text that is one JSON value; NULL for NULL or unparseable text.

    The parser stops after the first value, so text behind it only shows when
    the whole must also fit into an array and into an object.
    """
    text = F.col(text) if isinstance(text, str) else text
    inside = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b)))
              for a, b in (("[", "]"), ('{"d":', "}"))]
    return F.when(inside[0].isNotNull() & inside[1].isNotNull(), F.try_parse_json(text))


def path(doc: Column, json_path: str, type_name: str) -> Column:
    """The value at ``json_path`` cast to ``type_name``; NULL when missing,
    JSON null, or not castable."""
    return F.try_variant_get(doc, json_path, type_name)


def flatten(df: DataFrame, doc: Column, json_path: str, alias: str = "element") -> DataFrame:
    """One row per element of the array at ``json_path`` beside its parent row.

    An empty, JSON-null or missing array, a non-array value, or a document
    that did not parse yields no rows.  Elements stay variants.
    """
    return df.select("*", F.explode(path(doc, json_path, "array<variant>")).alias(alias))
