"""A keyed, format-preserving permutation, implemented as a Feistel network using built-in column functions.

The input is an array of *symbols*: structs whose ``value`` is in the range ``[low, low + radix)``.
Even and odd positions form the two halves. Each round adds a keyed hash of one half to the other, modulo each
symbol's radix. This is invertible for any hash function, so distinct inputs never map to the same pseudonym.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
)

from tickframe.functions.once import evaluate_once

_ROUNDS = 10


def symbol(value: Column, low: Column | int, radix: Column | int) -> Column:
    """Build the symbol struct for one position. A symbol with radix 1 is never changed."""
    fields = {"value": value, "low": low, "radix": radix}
    return struct(
        *(lit(field).cast("long").alias(name) for name, field in fields.items())
    )


def permuted(symbols: Column, key: Column, inverse: bool = False) -> Column:
    """Apply the permutation selected by ``key``, or its inverse, and return the resulting symbol values."""

    def apply_round(state: Column, round_num: Column) -> Column:
        fixed_half = F.filter(
            state.getField("value"), lambda _, index: index % 2 != round_num % 2
        )
        seed = sha2(
            concat_ws(
                ":", key, round_num, size(state), fixed_half.cast("array<string>")
            ),
            256,
        )

        def shift_symbol(seed: Column, sym: Column, index: Column) -> Column:
            shift = conv(
                substring(sha2(concat(seed, index.cast("string")), 256), 1, 15), 16, 10
            ).cast("long")
            offset = pmod(
                sym["value"] - sym["low"] + (-shift if inverse else shift), sym["radix"]
            )
            return when(
                index % 2 == round_num % 2,
                symbol(sym["low"] + offset, sym["low"], sym["radix"]),
            ).otherwise(sym)

        return evaluate_once(
            seed,
            lambda seed: transform(
                state, lambda sym, index: shift_symbol(seed, sym, index)
            ),
        )

    rounds = sequence(lit(1), lit(_ROUNDS))
    return aggregate(
        reverse(rounds) if inverse else rounds, symbols, apply_round
    ).getField("value")
