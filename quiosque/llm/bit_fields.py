"""Sets of 64-bit fingerprints as bit fields, small enough to send to every task.

Each fingerprint sets two bits.  A field may hold some fingerprints too many, never one too few: it only
spares later steps rows that cannot matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24          # 2 MB
MOST_BITS = 1 << 30     # 128 MB


def bits_for(count: int) -> int:
    """Size of a field that takes ``count`` fingerprints for at most one other in fifty: up to 128 MB."""
    return min(MOST_BITS, max(1 << 16, 1 << int(16 * count).bit_length()))


def bit_field(prints: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The field of all values in ``column``; at most ``bits`` / 64 numbers reach the driver."""
    cells = F.array(F.pmod(F.col(column), F.lit(bits)), F.pmod(F.shiftright(column, 32), F.lit(bits)))
    words = (prints.select(F.explode(cells).alias("cell"))
             .select(F.shiftright("cell", 6).alias("word"),
                     F.expr("shiftleft(1L, CAST(cell % 64 AS INT))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    field = np.zeros(bits // 64, np.int64)
    field[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return field.view(np.uint64)


def in_field(field: np.ndarray, prints: np.ndarray) -> np.ndarray:
    def is_set(cell: np.ndarray) -> np.ndarray:
        cell = cell & np.uint64(64 * len(field) - 1)
        return (field[(cell >> np.uint64(6)).astype(np.int64)] >> (cell & np.uint64(63))) & np.uint64(1) == 1
    return is_set(prints) & is_set(prints >> np.uint64(32))
