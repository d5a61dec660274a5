"""Name cleaning and display helpers for school names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schemas import NAME_ENDINGS, NAME_SUFFIX

# Characters at or below U+0020: space, tab and the other control characters.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020.

    Spark's ``trim`` removes only spaces, so tabs and other control characters
    need a regular expression.
    """
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def trimmed(c: Column | str) -> Column:
    """The value without surrounding white space of any kind Unicode knows."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def folded(c: Column | str) -> Column:
    """The value without surrounding white space of any kind Unicode knows, in lower case."""
    return F.lower(trimmed(c))


def has_edge_control(c: Column | str) -> Column:
    """True when the value starts or ends with a character at or below U+0020."""
    return _col(c).rlike(r"^[\x00-\x20]|[\x00-\x20]\z")


def clean_school_name(
    c: Column | str,
    endings: Sequence[str] = NAME_ENDINGS,
    suffix: str = NAME_SUFFIX,
) -> Column:
    """Roster name as used for lookup: no ``*``, no edge padding, a ` School` suffix.

    The suffix is appended when the stripped name ends with one of ``endings``
    (case-sensitive).  Cleaning a cleaned name returns it unchanged.
    """
    stripped = strip_control(F.translate(_col(c), "*", ""))
    ends = F.lit(False)
    for ending in endings:
        ends = ends | stripped.endswith(ending)
    return F.when(ends, F.concat(stripped, F.lit(suffix))).otherwise(stripped)


def display_name(c: Column | str) -> Column:
    """Replace only the first ``/`` with a space, as the comparison page shows names."""
    return F.regexp_replace(_col(c), r"^([^/]*)/", "$1 ")


def encode_uri_component(c: Column | str) -> Column:
    """Percent-encode UTF-8 text the way a browser's ``encodeURIComponent`` does.

    Spark's ``url_encode`` follows HTML form encoding: it writes a space as
    ``+`` and escapes ``! ' ( ) ~``.  A literal ``+`` is escaped as ``%2B``, so
    any ``+`` left in the output stands for a space.
    """
    encoded = F.url_encode(_col(c))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    for escaped, plain in (("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(escaped), F.lit(plain))
    return encoded
