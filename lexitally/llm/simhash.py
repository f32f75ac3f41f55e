"""SimHash fingerprints of word windows and their multi-index keys, as native column expressions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

BLOCKS = 4
_BLOCK_BITS = 64 // BLOCKS


def with_fingerprints(windows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Emit each row once per odd ``size``, with the ``fingerprint`` of that many ``hashes`` beginning at ``start``.

    Each fingerprint bit is the majority vote of that bit across the hashes. Bitwise adders count all 64 positions
    in parallel, and each size reuses the counts from the previous size, all in generated code.
    """
    counter = _BitCounter()
    df = windows
    fingerprint_cols = []
    for size in range(1, max(sizes) + 1):
        counter.add(f"coalesce(get(hashes, start + {size - 1}), 0L)")
        if size in sizes:
            majority = counter.at_least(size // 2 + 1)
            for step in counter.take_steps():
                df = df.selectExpr("*", *step)
            # A generator makes codegen start a new method. A single method would be too large to JIT-compile.
            df = df.selectExpr(
                "*", f"explode(array({majority})) AS _fingerprint_{size}"
            )
            fingerprint_cols.append(f"_fingerprint_{size}")
    exploded_df = df.select(
        *windows.columns,
        posexplode(array(*fingerprint_cols)).alias("size", "fingerprint"),
    )
    return exploded_df.withColumn("size", lit(sorted(sizes))[col("size")])


def block_keys(size: Column, fingerprint: Column) -> Column:
    """Return one join key per fingerprint block, with the block stored in the key's low-order bits."""
    keys = []
    for block in range(BLOCKS):
        bits = shiftrightunsigned(fingerprint, block * _BLOCK_BITS).bitwiseAND(
            (1 << _BLOCK_BITS) - 1
        )
        keys.append(
            shiftleft((size * BLOCKS + block).cast("long"), _BLOCK_BITS).bitwiseOR(bits)
        )
    return array(*keys)


def probe_masks(radius: int) -> list[int]:
    """Return the masks for indexing a key so that every fingerprint within Hamming distance ``radius`` matches.

    Two such fingerprints differ by at most ``radius // BLOCKS`` bits in at least one block.
    """
    bit_flips = (
        bits
        for count in range(radius // BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_flips]


class _BitCounter:
    """Bit-sliced counter that builds aliased SQL expressions to count the inputs with each bit position set.

    ``_digits[j]`` holds the aliases of the values whose bits each have weight ``2 ** j``.
    """

    def __init__(self) -> None:
        self._digits: dict[int, list[str]] = defaultdict(list)
        self._steps: dict[int, list[str]] = defaultdict(list)
        self._step_of: dict[str, int] = {}

    def add(self, expression: str) -> None:
        self._digits[0].append(self._named(expression))

    def at_least(self, min_count: int) -> str:
        """Return a SQL expression for the bitmask of positions whose current count is at least ``min_count``."""
        mask_expr, digit = "-1L", 0
        while self._digits[digit]:
            self._carry(digit)
            mask_expr = f"({self._digits[digit][0]} {'&' if min_count >> digit & 1 else '|'} {mask_expr})"
            digit += 1
        return mask_expr

    def take_steps(self) -> list[list[str]]:
        """Pop the expressions added since the last call, in groups that depend only on earlier groups."""
        return [self._steps.pop(step) for step in sorted(self._steps)]

    def _carry(self, digit: int) -> None:
        terms = self._digits[digit]
        while len(terms) > 1:
            operands, terms[:] = terms[:3], terms[3:]
            carry = (
                "{0} & {1}"
                if len(operands) == 2
                else "({0} & {1}) | ({2} & ({0} | {1}))"
            )
            terms.append(self._named(" ^ ".join(operands), operands))
            self._digits[digit + 1].append(
                self._named(carry.format(*operands), operands)
            )

    def _named(self, expression: str, inputs: Sequence[str] = ()) -> str:
        name = f"_votes_{len(self._step_of)}"
        self._step_of[name] = 1 + max(
            (self._step_of[input_name] for input_name in inputs), default=0
        )
        self._steps[self._step_of[name]].append(f"{expression} AS {name}")
        return name
