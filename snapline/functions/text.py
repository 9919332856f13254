"""Text and number cleaning for provider payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_double(c: Column | str) -> Column:
    """A score sent as text to a double; '', 'NaN', 'n/a', infinities and other non-numbers give null."""
    c = _col(c).cast("string")
    d = F.trim(c).try_cast("double")
    return F.when(F.trim(c).rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$") & ~F.isnan(d) & (F.abs(d) < float("inf")), d)


def join_distinct(arr: Column | str, sep: str = ",") -> Column:
    """Join an array of strings without nulls or repeats, first-seen order kept.

    ``[b, a, null, b]`` gives ``'b,a'``; a null or empty array gives ``''``.
    """
    return F.concat_ws(sep, F.array_distinct(F.filter(_col(arr), lambda x: x.isNotNull())))


def strip_spaces(c: Column | str) -> Column:
    """Remove surrounding white space, including tabs, line breaks and non-breaking spaces."""
    return F.regexp_replace(_col(c), r"^[\s ]+|[\s ]+$", "")


# Named and numeric HTML entities decoded in table cells (the ones web tables commonly carry).
_ENTITIES = [
    ("&nbsp;", " "),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&apos;", "'"),
    ("&#44;", ","),
    ("&minus;", "-"),
]


def decode_entities(c: Column | str) -> Column:
    """Decode common HTML entities; ``&amp;`` is decoded last so that ``&amp;lt;`` stays ``&lt;``."""
    out = _col(c)
    for entity, char in _ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


def accounting_number(c: Column | str, decimal_type: str = "decimal(18,1)") -> Column:
    """Accounting text to a decimal: '(95.1)' is -95.1, ',' separators are dropped, '-' is null."""
    t = F.regexp_replace(_col(c), r"^[\s\u00a0]+|[\s\u00a0]+$|,", "")
    inner = F.regexp_extract(t, r"^\(\s*(.*?)\s*\)$", 1)
    number = F.when(t.startswith("("), F.concat(F.lit("-"), inner)).otherwise(t)
    return F.when(number.rlike(r"^[+-]?\d+(\.\d+)?$"), number.try_cast(decimal_type))
