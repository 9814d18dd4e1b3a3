"""Locale-aware parsing of amounts and whole numbers written as text.

Exports write numbers in one of two styles: ``comma`` (``1.234,50``: dots group
thousands, the comma is the decimal point) and ``dot`` (``1234.5``, used by
workbooks and snapshots). Each value is parsed on its own; a malformed value
becomes NULL instead of failing the run.

Parsing is split in two steps so that a projection can compute the canonical
text once and reuse it: :func:`canonical_number` rewrites the cell as
``-digits.digits`` ('' when malformed), then :func:`amount_of` or
:func:`whole_of` read that canonical text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from procura.functions.text import strip_ws

_CANONICAL = r"^(-?[0-9]+(?:\.[0-9]+)?)$"


def canonical_number(c: Column, style: Column | str, trimmed: bool = False) -> Column:
    """``-digits[.digits]`` for a well-formed number, '' when malformed, NULL for NULL.

    The cell is trimmed (unless ``trimmed`` says it already is) and loses an
    optional leading ``S/.`` currency mark. In comma style every ``.`` is
    deleted and ``,`` becomes the decimal point; in dot style a ``,`` makes the
    value malformed.
    """
    style_col = F.lit(style) if isinstance(style, str) else style
    s = c if trimmed else strip_ws(c)
    s = F.when(s.startswith("S/."), strip_ws(F.substring(s, 4, 1 << 30))).otherwise(s)
    s = F.when(style_col == "comma", F.translate(F.translate(s, ".", ""), ",", ".")).when(style_col == "dot", s)
    return F.regexp_extract(s, _CANONICAL, 1)


def amount_of(canonical: Column, precision: int = 18, scale: int = 2) -> Column:
    """Canonical text to ``decimal(precision, scale)``, rounded half away from zero.

    Rounding at ``scale`` places depends only on the next digit, so the fraction
    is cut to ``scale + 1`` digits before an exact decimal cast. Overflow is NULL.
    """
    whole = F.substring_index(canonical, ".", 1)
    frac = F.when(canonical.contains("."), F.substring_index(canonical, ".", -1)).otherwise(F.lit(""))
    frac = F.rpad(F.substring(frac, 1, scale + 1), scale + 1, "0")
    exact = F.when(canonical != "", F.concat(whole, F.lit("."), frac).try_cast(f"decimal(38,{scale + 1})"))
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def whole_of(canonical: Column, dtype: str = "bigint") -> Column:
    """Canonical text to an integer type; a non-zero fraction or overflow is NULL."""
    whole = F.substring_index(canonical, ".", 1)
    frac = F.when(canonical.contains("."), F.substring_index(canonical, ".", -1)).otherwise(F.lit(""))
    return F.when((canonical != "") & (F.btrim(frac, F.lit("0")) == ""), whole.try_cast(dtype))


def parse_amount(c: Column, style: Column | str, precision: int = 18, scale: int = 2) -> Column:
    return amount_of(canonical_number(c, style), precision, scale)


def parse_whole(c: Column, style: Column | str, dtype: str = "bigint") -> Column:
    return whole_of(canonical_number(c, style), dtype)
