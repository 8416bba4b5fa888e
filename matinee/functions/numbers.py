"""Column expressions for parsing, sorting and scaling numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(column: str) -> Column:
    """Return false for NaN and infinite values, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"abs({column}) < double('infinity')")


def parse_integer(column: str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer string, returning null if it is malformed or overflows ``data_type``."""
    return F.when(
        F.col(column).rlike(_INTEGER_PATTERN), F.col(column).try_cast(data_type)
    )


def parse_double(column: str) -> Column:
    """Parse a string as a double, or return null. Unlike a plain cast, this rejects forms such as ``4d`` or ``NaN``."""
    return F.when(
        F.col(column).rlike(_DECIMAL_PATTERN), F.col(column).try_cast("double")
    )


def score_sort_key(column: str) -> Column:
    """Quantize a score into a sort key so that floating-point summation error does not affect the ordering."""
    return F.expr(f"rint({column} * 1e{SCORE_DECIMALS}) + 0D")


def order_by_scores_desc(*scores: str, tie: str = "movie_id") -> list[Column]:
    """Return a deterministic sort order: each score descending, with ties broken by ``tie`` ascending."""
    return [*(score_sort_key(score).desc() for score in scores), F.col(tie)]


def min_max_scale(column: str, low: str, high: str, has_range: Column) -> Column:
    """Scale a value linearly so that ``low`` maps to 0 and ``high`` to 1. Returns 0 unless ``has_range`` is true."""
    return F.when(
        has_range, F.expr(f"({column} - {low}) / ({high} - {low})")
    ).otherwise(0.0)


def round_half_even(column: str, places: int) -> Column:
    """Round a value for display using half-to-even (banker's) rounding."""
    return F.expr(f"rint({column} * 1e{places}) / 1e{places}")
