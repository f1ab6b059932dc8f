"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenledger.schemas import AMOUNT, TOKEN_DECIMALS


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hash_key(col: Column | str) -> Column:
    """A hash as lower-case hex without the ``0x`` prefix: the form keys compare in."""
    return F.regexp_replace(F.lower(_c(col)), r"^0x", "")


def hash_hex(col: Column | str) -> Column:
    """A hash as ``0x`` plus lower-case hex, whether it came with the prefix or not."""
    return F.concat(F.lit("0x"), hash_key(col))


def bytes_hex(col: Column | str) -> Column:
    """Binary to ``0x`` plus lower-case hex."""
    return F.concat(F.lit("0x"), F.lower(F.hex(_c(col))))


def packed_hex(col: Column | str, digits: int, prefix: str = "") -> Column:
    """Text as bytes that take half the room if it is ``prefix`` and ``digits`` lower-case hex digits.

    Rows that are dealt out by hashes or addresses travel so. Different texts have different bytes:
    any other text keeps its own, made longer by as many as the packed form has and one more.
    """
    text = _c(col)
    packed = F.unhex(F.substring(text, len(prefix) + 1, digits))
    other = F.concat(F.encode(text, "UTF-8"), F.lit(bytes(digits // 2 + 1)))
    return F.when(text.rlike(f"^{prefix}[0-9a-f]{{{digits}}}\\z"), packed).otherwise(other)


def unpacked_hex(col: Column | str, digits: int, prefix: str = "") -> Column:
    """The text that ``packed_hex`` was given."""
    data, size = _c(col), digits // 2
    other = F.decode(F.substring(data, F.lit(1), F.octet_length(data) - F.lit(size + 1)), "UTF-8")
    packed = F.concat(F.lit(prefix), F.lower(F.hex(data)))
    return F.when(F.octet_length(data) == size, packed).otherwise(other)


def packed_address(col: Column | str) -> Column:
    """An address as 20 bytes; any other text stays different from all of these."""
    return packed_hex(col, 40, "0x")


def unpacked_address(col: Column | str) -> Column:
    """The text that ``packed_address`` was given."""
    return unpacked_hex(col, 40, "0x")


def address(col: Column | str) -> Column:
    """Addresses compare lower-cased; mixed-case display form and lower case are one account."""
    return F.lower(_c(col))


def amount(col: Column | str) -> Column:
    """Exact integer amount from decimal text.

    Text that does not fit ``decimal(38,0)`` fails the job: ANSI mode raises in the cast, and
    without ANSI mode the NULL it would give (which sums would skip) is turned into an error.
    """
    text = _c(col)
    value = text.cast(AMOUNT)
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit("amount does not fit 38 digits: "), text.cast("string"))),
    ).otherwise(value)


def negate(col: Column | str) -> Column:
    """Exact negation: ``0 - x`` keeps every digit, where unary minus on wide decimals may not."""
    return (F.lit(0).cast(AMOUNT) - _c(col)).cast(AMOUNT)


def args_struct(keys: tuple[str, ...]) -> T.StructType:
    """Schema reading the named JSON keys as text; numbers keep all their digits."""
    return T.StructType([T.StructField(k, T.StringType()) for k in keys])


def parse_args(col: Column | str, keys: tuple[str, ...]) -> Column:
    """JSON arguments as a struct of text fields; a missing key or bad JSON gives NULL."""
    return F.when(_ends_with_object(col), F.from_json(_c(col), args_struct(keys)))


def is_json_object(col: Column | str) -> Column:
    """True when the text parses as a JSON object."""
    return F.coalesce(_ends_with_object(col), F.lit(False)) & F.json_object_keys(_c(col)).isNotNull()


def _ends_with_object(col: Column | str) -> Column:
    """False where text follows a JSON object, which the JSON functions ignore.

    A flat object's first closing brace is its last character; only other texts are parsed again,
    as the one element of an array and as a field's value.
    """
    text = _c(col)
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    value = F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()
    flat = F.instr(text, "}") == F.length(F.rtrim(text))
    return F.when(flat, F.lit(True)).otherwise(element & value)


def utc_day(seconds: Column | str) -> Column:
    """UTC calendar date of Unix seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_c(seconds) / F.lit(86400)).cast("int"))


def tokens_text(base_units: Column | str, decimals: int = TOKEN_DECIMALS) -> Column:
    """Base units as exact whole-token text: sign, integer part, point, ``decimals`` digits.

    Division by 10^18 on decimals keeps only six places, so the point is placed in the digit
    string instead.
    """
    v = _c(base_units)
    digits = F.regexp_replace(v.cast("string"), "^-", "")
    # lpad also cuts longer text, so pad only what is short.
    padded = F.when(F.length(digits) > decimals, digits).otherwise(
        F.lpad(digits, decimals + 1, "0")
    )
    int_part = F.regexp_replace(padded, f".{{{decimals}}}$", "")
    frac_part = F.regexp_extract(padded, f"(.{{{decimals}}})$", 1)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, int_part, F.lit("."), frac_part)

