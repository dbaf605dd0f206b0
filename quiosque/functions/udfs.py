"""The trimming first-name rule as a vectorized Python function.

The built-in expression (:func:`quiosque.functions.text.first_name_trimmed`)
is the default and stays inside whole-stage code generation; this pandas
UDF states the same rule in Python for callers who register Python
functions.  Values move in Arrow batches, never row by row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode white space, as Java's \s under UNICODE_CHARACTER_CLASS sees it.
_WHITE_SPACE = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000))


@F.pandas_udf(StringType())
def first_name_python(names: pd.Series) -> pd.Series:
    """NULL stays NULL; trim white space, then keep the text before the first space."""
    trimmed = names.str.strip(_WHITE_SPACE)
    return trimmed.str.split(" ", n=1).str[0].where(names.notna(), None)
