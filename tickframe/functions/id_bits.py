"""Bitmaps that store exact sets of integer IDs in 64-bit words.

Group by ``word_index`` and aggregate ``bit_mask`` with ``bit_or``; ``bit_count`` then gives the distinct ID count.
Setting a bit is idempotent, and consecutive IDs are packed 64 to a row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright

IDS_PER_WORD = 64


def word_index(row_id: Column) -> Column:
    """Return the index of the bitmap word containing the ID."""
    return shiftright(row_id, 6)


def bit_mask(row_id: Column) -> Column:
    """Return a 64-bit mask with only this ID's bit set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), row_id.bitwiseAND(63).cast("int")
    )
