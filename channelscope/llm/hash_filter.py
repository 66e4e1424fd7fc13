"""A fixed-size filter that tells which hashes can't be in a column."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 23
_FLAGS = 1 << _BITS


class HashFilter:
    """Two rows of flags, by the first and by the last bits of a hash (a Bloom
    filter).  At most ``_FLAGS`` numbers per row reach the driver, whatever the
    size of the table; a full filter lets more hashes through but never stops one
    that is in the column."""

    def __init__(self, table: DataFrame, column: str):
        self.flags = np.zeros((2, _FLAGS), bool)
        for row, part in enumerate((F.shiftrightunsigned(column, 64 - _BITS), F.col(column).bitwiseAND(_FLAGS - 1))):
            self.flags[row, table.select(part.alias("flag")).distinct().toPandas()["flag"].to_numpy(int)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Places in ``hashes`` (unsigned) that may be in the column; a few may not."""
        places = np.flatnonzero(self.flags[0][(hashes >> np.uint64(64 - _BITS)).astype(np.int64)])
        return places[self.flags[1][(hashes[places] & np.uint64(_FLAGS - 1)).astype(np.int64)]]
