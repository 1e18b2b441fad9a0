"""Normalization of inconsistently formatted source strings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, translate, trim


def upper_code(text: Column | str) -> Column:
    """Trim ``text`` and uppercase its ASCII letters, returning null if the result is empty."""
    return nullif(translate(trim(text), ascii_lowercase, ascii_uppercase), lit(""))


def lower_code(text: Column | str) -> Column:
    """Trim ``text`` and lowercase its ASCII letters, returning null if the result is empty."""
    return nullif(translate(trim(text), ascii_uppercase, ascii_lowercase), lit(""))
