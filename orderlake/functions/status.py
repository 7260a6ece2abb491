"""Order-status predicates.

Daily files are matched exactly (case- and blank-sensitive): only ``returned`` is a
return and only ``cancelled`` is a cancellation. The flat feed flags returns ignoring
case but not blanks. Reports that profile statuses normalise by trimming and
lower-casing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three statuses a daily file is expected to hold.
KNOWN_STATUSES = ("completed", "returned", "cancelled")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_returned_exact(status) -> Column:
    """True only for exactly ``returned``; null gives false."""
    return _col(status).eqNullSafe("returned")


def is_returned_any_case(status) -> Column:
    """True when the lower-cased (untrimmed) status is ``returned``; null gives false."""
    return F.lower(_col(status)).eqNullSafe("returned")


def is_cancelled_exact(status) -> Column:
    """True only for exactly ``cancelled``; null gives false."""
    return _col(status).eqNullSafe("cancelled")


def is_completed_exact(status) -> Column:
    return _col(status).eqNullSafe("completed")


def normalised(text) -> Column:
    """Trimmed, lower-cased text (null stays null)."""
    return F.lower(F.trim(_col(text)))
