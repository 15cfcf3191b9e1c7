"""Bitmaps of sample positions, stored as 64-bit words.

Grouping samples by word deduplicates them and reduces the row count by up to 64x before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SIZE = 64


def word_start(position: Column) -> Column:
    """Round a position down to the start of its word."""
    return position.bitwiseAND(-WORD_SIZE)


def bit_mask(position: Column) -> Column:
    """Return a mask with only the bit for the given position set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(position, WORD_SIZE).cast("int")
    )


def count_bits_below(word: Column, position: Column) -> Column:
    """Count the word's set bits below the given position."""
    upper_mask = F.call_function(
        "shiftleft", F.lit(-1).cast("bigint"), F.pmod(position, WORD_SIZE).cast("int")
    )
    return F.bit_count(word.bitwiseAND(F.bitwise_not(upper_mask)))


def set_bit_runs(word: Column) -> Column:
    """Return the runs of consecutive set bits as an array of structs with ``first`` and ``last`` bit indices."""
    run_starts = word.bitwiseAND(F.bitwise_not(F.shiftleft(word, 1)))
    run_ends = word.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(word, 1)))
    return (
        F.when(word == 0, F.array())
        .when(word == -1, F.array(_run_struct(F.lit(0), F.lit(WORD_SIZE - 1))))
        .otherwise(
            F.zip_with(
                _set_bit_positions(run_starts),
                _set_bit_positions(run_ends),
                _run_struct,
            )
        )
    )


def _run_struct(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def _set_bit_positions(word: Column) -> Column:
    return F.filter(
        F.sequence(F.lit(0), F.lit(WORD_SIZE - 1)),
        lambda bit: F.bit_get(word, bit) == 1,
    )
