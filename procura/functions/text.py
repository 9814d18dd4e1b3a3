"""Column expressions for raw export cells and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from procura.config import NULL_TOKENS, TEXT_PLACEHOLDERS

# Characters with the Unicode White_Space property (tabs, no-break spaces, ...).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def null_tokens(c: Column, tokens: list[str] = NULL_TOKENS) -> Column:
    """Null a cell that is exactly one of the export's "no value" tokens."""
    return F.when(~c.isin(tokens), c)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def rstrip_ws(c: Column) -> Column:
    return F.rtrim(c, F.lit(WHITE_SPACE))


def normalise_text(c: Column, placeholders: list[str] = TEXT_PLACEHOLDERS) -> Column:
    """Trim, upper-case (full Unicode mapping) and null blank or placeholder text."""
    u = F.upper(strip_ws(c))
    return F.when(~u.isin(placeholders), u)
