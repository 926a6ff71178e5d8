"""Campaign labels such as ``camp 12``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"
_WHOLE_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_numbered(label: Column | str) -> Column:
    """Whether the second white-space token is an integer of any length."""
    return F.coalesce(F.get(F.split(trim_space(label), _SPACE_RUN), 1).rlike(_WHOLE_INTEGER), F.lit(False))


def label_number(label: Column | str) -> Column:
    """The number in a label: its second white-space token as an integer.

    ``camp 12``, `` camp 12`` and ``camp  12`` give 12; ``brand`` (no second
    token) and ``camp x`` (not an integer) give NULL, so such labels sort
    after numbered ones instead of failing.
    """
    token = F.get(F.split(trim_space(label), _SPACE_RUN), 1)
    return F.when(token.rlike(_WHOLE_INTEGER), token.try_cast("bigint"))
