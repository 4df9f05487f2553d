"""Column expressions shared by every operator.

The source databases these extracts come from compare identifiers and flags
without regard to letter case or trailing blanks, and store dates as
``yyyyMMdd`` text. Spark compares strings exactly, so every comparison in the
library goes through one of the normalizers below. All of them are built-in
Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical GUID text: 8-4-4-4-12 upper-case hexadecimal digits.
GUID_PATTERN = r"^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}$"


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def key_norm(c: str | Column) -> Column:
    """Key as compared: GUID text ignoring letter case."""
    return F.upper(col_of(c))


def name_norm(c: str | Column) -> Column:
    """Table, column or flag text as compared: no case, no trailing blanks."""
    return F.lower(F.rtrim(col_of(c)))


def code_norm(c: str | Column) -> Column:
    """Codes such as practice ids: trailing blanks ignored, case kept."""
    return F.rtrim(col_of(c))


def strict_yyyymmdd(c: str | Column) -> Column:
    """Parse ``yyyyMMdd`` text into a date.

    Anything that is not exactly eight digits forming a real calendar date
    (empty text, ``UNKNOWN``, ``00000000``, ``19650230``, ``1975-03-02``)
    becomes NULL instead of failing the job.
    """
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def is_canonical_guid(c: str | Column) -> Column:
    """True for 8-4-4-4-12 upper-case hexadecimal GUID text."""
    return col_of(c).rlike(GUID_PATTERN)

