"""Split one CSV line held in a string column into an array of fields.

Raw extract lines are read as text so that lines a fixed-schema CSV reader
would reject (unquoted commas in a vendor name, too few fields) can be repaired
or quarantined row by row, in the JVM, with no Python code per row.

Quoting rules: fields are separated by commas.  A field that starts with a
double quote runs to the next quote that is not doubled (or to the end of the
line), may hold commas, has ``""`` turned into ``"`` and loses its outer quotes.
A quote inside an unquoted field is an ordinary character.  Empty fields are
empty strings, and a trailing comma gives a final empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match, each after a comma; the line gets one in front, so that an
# empty first field is matched like any other.  Alternatives, in order: a closed quoted field that ends
# at a comma or the end of the line (group 1); a quoted field left open to the
# end of the line (group 2); a plain field (group 3).  The first two groups
# include their quotes, so a non-empty group tells which alternative matched.
# Possessive quantifiers keep the JVM regex engine from deep backtracking.
_FIELD = (
    r',(?:("(?:[^"]++|"")*+")(?=,|\z)|("(?:[^"]++|"")*+)\z|([^,]*+))'
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_csv_fields(line: Column | str) -> Column:
    """``array<string>`` of the unquoted fields of a CSV line."""
    line = F.concat(F.lit(","), _col(line))
    closed = F.regexp_extract_all(line, F.lit(_FIELD), 1)
    opened = F.regexp_extract_all(line, F.lit(_FIELD), 2)
    plain = F.regexp_extract_all(line, F.lit(_FIELD), 3)
    zipped = F.arrays_zip(closed.alias("c"), opened.alias("o"), plain.alias("p"))

    def one(z: Column) -> Column:
        c, o, p = z["c"], z["o"], z["p"]
        unclosed = F.substring(c, 2, F.length(c) - 2)
        unopened = F.substring(o, 2, F.length(o))
        return (
            F.when(c != "", F.replace(unclosed, F.lit('""'), F.lit('"')))
            .when(o != "", F.replace(unopened, F.lit('""'), F.lit('"')))
            .otherwise(p)
        )

    return F.transform(zipped, one)


def fields_through_last_value(fields: Column | str) -> Column:
    """Number of fields up to and including the last non-empty one."""
    fields = _col(fields)
    from_end = F.array_position(F.transform(F.reverse(fields), lambda x: x != F.lit("")), True)
    return F.when(from_end > 0, F.size(fields) - from_end + 1).otherwise(F.lit(0)).cast("int")
