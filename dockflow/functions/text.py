"""Reading numbers from text the way a request parser does.

A numeric text is an optionally signed decimal number with an optional
exponent, or nan, inf or infinity in any letter case, with surrounding white
space ignored. Anything else (``n/a``, ``abc``, ``1_0``, ``0x10``) is not
numeric.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed decimal with optional exponent, or a special value; white
# space around it is allowed.
NUMERIC_TEXT = (r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
                r"|(?i:nan|inf|infinity))\s*$")


def is_numeric_text(text: Column) -> Column:
    """True when ``text`` reads as a number; NULL when ``text`` is NULL."""
    return text.rlike(NUMERIC_TEXT)


def numeric_text_to_double(text: Column) -> Column:
    """The double a numeric text denotes, else NULL."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(is_numeric_text(text), trimmed.try_cast("double"))
