"""Exact arithmetic for any 256-bit amount, beyond the 38 digits of a Spark decimal.

A non-negative amount of up to 78 digits is split into three base-10^26 limbs, high to low,
each a ``decimal(38,0)``. Limbs are negated and summed one by one: each sum has room for
10^12 terms. ``render`` carries the limbs from low to high and prints the exact signed value.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tokenledger.schemas import AMOUNT

LIMBS = 3
LIMB_DIGITS = 26
MAX_DIGITS = LIMBS * LIMB_DIGITS


def _base() -> Column:
    return F.lit(Decimal(10**LIMB_DIGITS)).cast(AMOUNT)


def limbs(text: Column) -> Column:
    """Unsigned decimal text as ``struct(l0, l1, l2)``, most significant limb first.

    Text that is not 1 to 78 digits raises rather than being cut or rounded.
    """
    checked = F.when(
        text.isNotNull() & ~text.rlike(f"^[0-9]{{1,{MAX_DIGITS}}}$"),
        F.raise_error(F.concat(F.lit("not an unsigned 256-bit amount: "), text)),
    ).otherwise(F.lpad(text, MAX_DIGITS, "0"))
    return F.struct(
        *[
            F.substring(checked, i * LIMB_DIGITS + 1, LIMB_DIGITS).cast(AMOUNT).alias(f"l{i}")
            for i in range(LIMBS)
        ]
    )


def _carry(limb_cols: Sequence[Column]) -> list[Column]:
    """Normalize limbs so that all but the first lie in [0, 10^26); the first keeps the sign."""
    out = list(limb_cols)
    for i in range(len(out) - 1, 0, -1):
        low = F.pmod(out[i], _base()).cast(AMOUNT)
        carry = ((out[i] - low) / _base()).cast(AMOUNT)
        out[i] = low
        out[i - 1] = (out[i - 1] + carry).cast(AMOUNT)
    return out


def _digits(limb_cols: Sequence[Column]) -> Column:
    """Decimal text of normalized non-negative limbs, without leading zeros."""
    parts = [limb_cols[0].cast("string")] + [
        F.lpad(c.cast("string"), LIMB_DIGITS, "0") for c in limb_cols[1:]
    ]
    stripped = F.regexp_replace(F.concat(*parts), "^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def render(limb_cols: Sequence[Column]) -> Column:
    """Exact signed decimal text of a value held as limbs (most significant first)."""
    pos = _carry(limb_cols)
    neg = _carry([(F.lit(0).cast(AMOUNT) - c).cast(AMOUNT) for c in limb_cols])
    return F.when(pos[0] >= 0, _digits(pos)).otherwise(F.concat(F.lit("-"), _digits(neg)))
