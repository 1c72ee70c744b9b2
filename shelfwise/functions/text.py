"""Text cleaning expressions (JVM-side, codegen friendly)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits, with any surrounding white space.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def trim_spaces(col: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and case are kept."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def parse_int(col: str | Column) -> Column:
    """Int value of text that is a signed integer within int range, else null."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, _INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("int"))
