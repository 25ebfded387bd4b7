"""Text cleaning."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, ltrim, regexp_replace, translate, when

# All Unicode whitespace characters. Spark's trim only removes U+0020 by default.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a markup tag in store descriptions.
HTML_TAG = "<[^>]+>"
# Matches from an unclosed "<" to the end of the string. Consuming it in one match avoids
# rescanning the remaining text for every subsequent "<".
_UNCLOSED_TAG_PATTERN = r"(<[^>]*+\z)"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Return whether a string contains a non-whitespace character, or null for null input."""
    return ltrim(text, lit(WHITE_SPACE)) != ""


def strip_html(text: Column) -> Column:
    """Remove HTML tags and trim whitespace, without decoding entities or replacing tags with spaces."""
    return strip(regexp_replace(text, f"{HTML_TAG}|{_UNCLOSED_TAG_PATTERN}", "$1"))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
