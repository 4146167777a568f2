"""Column-level helpers with the catalog's own rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space of any script (Java's Unicode classes).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_num(year: Column | str) -> Column:
    """Integer value of the leading ASCII digits of a year string.

    '' and other strings without leading digits give 0, '201?' gives 201 and
    NULL stays NULL, the way an unsigned SQL cast of a year string behaves.
    """
    y = _c(year)
    digits = F.regexp_extract(y, r"^[0-9]+", 0)
    value = F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))
    return F.when(y.isNull(), F.lit(None).cast("bigint")).otherwise(value)


def four_digit_year(year: Column | str) -> Column:
    """The year as int when it is exactly four ASCII digits, else NULL."""
    y = _c(year)
    return F.when(y.rlike(r"^[0-9]{4}\z"), y.cast("int"))


def exact_mean(x: Column | str) -> Column:
    """Mean of the non-NULL values as double, from an exact sum.

    The catalog's numbers have at most two decimal places, so sums of
    hundredths are whole numbers.  One division then gives equal means the
    same double, however many values each has.  No values gives NULL.
    """
    v = _c(x)
    return F.try_divide((F.sum(v) * 100).cast("double"), F.count(v) * 100)


def trim_space(s: Column | str) -> Column:
    """Strip surrounding white space (any Unicode white space)."""
    return F.regexp_replace(_c(s), _EDGE_SPACE, "")


def split_list(s: Column | str) -> Column:
    """Split a comma-joined list into trimmed, non-empty pieces.

    Every ',' splits, so a name such as 'Name, Jr.' becomes two pieces.  NULL
    gives an empty array.
    """
    parts = F.split(F.coalesce(_c(s), F.lit("")), ",")
    trimmed = F.transform(parts, lambda p: F.regexp_replace(p, _EDGE_SPACE, ""))
    return F.filter(trimmed, lambda p: p != "")


def normalize_text(s: Column | str) -> Column:
    """Lower-case, trim and collapse runs of white space to one space."""
    return F.regexp_replace(F.regexp_replace(F.lower(_c(s)), _EDGE_SPACE, ""), _INNER_SPACE, " ")


def identifier_elements(s: Column | str) -> Column:
    """Identifier elements of a stored identifier list.

    Returns array<struct<id_type, id_value>>: the pieces between commas, each
    split at its first ':'.  Empty pieces are dropped; a piece without ':' has
    itself as type and a NULL value.
    """
    parts = F.filter(F.split(F.coalesce(_c(s), F.lit("")), ","), lambda p: p != "")

    def element(p: Column) -> Column:
        pos = F.instr(p, ":")
        return F.struct(
            F.when(pos > 0, F.substring_index(p, ":", 1)).otherwise(p).alias("id_type"),
            F.when(pos > 0, F.substr(p, pos + 1)).alias("id_value"),
        )

    return F.transform(parts, element)


def utf8_bytes(s: Column | str) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_c(s))
