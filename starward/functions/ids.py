"""Bitmap encoding for sets of integer ids, where one row represents up to 64 consecutive ids."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def bitmap_word_index(id_col: str) -> Column:
    """Return the index of the 64-bit bitmap word that holds the id."""
    return expr(f"shiftright(bigint({id_col}), 6)")


def bitmap_bit_mask(id_col: str) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    return expr(f"shiftleft(1L, int({id_col} & 63))")
