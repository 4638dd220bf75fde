"""Column expressions for cleaning and parsing strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from starmart.functions.columns import ColumnOrName, as_column


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or contains only spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n")) == ""


def normalise_text(text: ColumnOrName) -> Column:
    """Lowercase, trim and collapse repeated spaces. Accents are preserved."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def or_unknown(text: ColumnOrName) -> Column:
    """Replace null or empty strings with ``unknown``."""
    value = as_column(text)
    return when(value != "", value).otherwise("unknown")


def client_platform(user_agent: ColumnOrName) -> Column:
    """Extract the text after a user agent's first ``(``, up to the next ``;`` or ``)``; empty if there is no match."""
    return regexp_extract(user_agent, r"\(([^;)]*)", 1)
