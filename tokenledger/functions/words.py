"""Decoding 32-byte log words (64 hex digits) into argument text.

A ``uint256`` word is converted to exact decimal digits with 64-bit integer arithmetic only:
the word is eight 32-bit chunks c0..c7 (least significant first), its value is the sum of
``c_k * 2^(32k)``, and each power of two is written in base-10^8 limbs. A chunk times a limb
is below 2^32 * 10^8, so the eight terms of a limb sum stay below 2^63; one carry pass over
ten limbs then gives the digits. The work is a handful of projections over ``bigint``
columns, all inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BASE_DIGITS = 8
_BASE = 10**_BASE_DIGITS
_OUT_LIMBS = 10  # 80 digits, enough for 2^256 - 1 (78 digits)
_CHUNKS = 8


def _power_limbs() -> list[list[int]]:
    """``[k][j]``: limb j (base 10^8) of 2^(32k), computed from the rule."""
    out = []
    for k in range(_CHUNKS):
        v, limbs = 2 ** (32 * k), []
        while v:
            limbs.append(v % _BASE)
            v //= _BASE
        out.append(limbs)
    return out


def with_uint256_texts(
    df: DataFrame,
    words: Sequence[str],
    outs: Sequence[str],
    wanted: Sequence[Column] | None = None,
) -> DataFrame:
    """Adds, for each 64-hex-digit word column, its unsigned decimal text (no leading zeros).

    ``wanted`` may give, per word, a condition under which the word is an integer at all;
    elsewhere no chunk is converted and the text is NULL. All-zero chunks, the common
    case for the high half of an amount, skip the hex conversion.
    """
    powers = _power_limbs()
    chunk_cols = {}
    for n, (w, o) in enumerate(zip(words, outs)):
        use = wanted[n] if wanted is not None else F.lit(True)
        for k in range(_CHUNKS):
            hexes = F.substring(F.col(w), 1 + 8 * (_CHUNKS - 1 - k), 8)
            chunk_cols[f"_{o}_c{k}"] = F.when(
                use & (hexes != F.lit("00000000")), F.conv(hexes, 16, 10).cast("long")
            ).otherwise(F.lit(0).cast("long"))
    df = df.withColumns(chunk_cols)

    for j in range(_OUT_LIMBS):
        step = {}
        for o in outs:
            total = F.expr(f"`_{o}_t{j - 1}` div {_BASE}") if j else F.lit(0).cast("long")
            for k in range(_CHUNKS):
                if j < len(powers[k]) and powers[k][j]:
                    total = total + F.col(f"_{o}_c{k}") * F.lit(powers[k][j])
            step[f"_{o}_t{j}"] = total
        df = df.withColumns(step)
    df = df.drop(*[f"_{o}_c{k}" for o in outs for k in range(_CHUNKS)])

    texts = {}
    for n, o in enumerate(outs):
        limbs = [F.col(f"_{o}_t{j}") % F.lit(_BASE) for j in range(_OUT_LIMBS)]
        parts = [limbs[-1].cast("string")] + [
            F.lpad(limbs[j].cast("string"), _BASE_DIGITS, "0") for j in range(_OUT_LIMBS - 2, -1, -1)
        ]
        stripped = F.ltrim(F.concat(*parts), F.lit("0"))
        rendered = F.when(stripped == "", F.lit("0")).otherwise(stripped)
        texts[o] = rendered if wanted is None else F.when(wanted[n], rendered)
    df = df.withColumns(texts)
    return df.drop(*[f"_{o}_t{j}" for o in outs for j in range(_OUT_LIMBS)])


def with_uint256_text(df: DataFrame, word_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``: the unsigned decimal text of the word in ``word_col``."""
    return with_uint256_texts(df, [word_col], [out_col])


def address_text(word: Column) -> Column:
    """An address word: ``0x`` plus its last 40 hex digits, lower case."""
    return F.concat(F.lit("0x"), F.lower(F.substring(word, 25, 40)))


def bytes32_text(word: Column) -> Column:
    """A ``bytes32`` word: ``0x`` plus the word, lower case."""
    return F.concat(F.lit("0x"), F.lower(word))
