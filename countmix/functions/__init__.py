"""Column expressions shared by the operators; all are JVM-side built-ins.

PySpark talks to the JVM several times for every function and operator of a column. Plans that are
built again and again, as for every batch of a stream, are therefore written as SQL text, which Spark
takes whole; the helpers named ``*_sql`` give such text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal places scores are rounded to before ranking or ordering, so that the order in which
#: partial sums were added can never split a tie.
RANK_DECIMALS = 12

#: The twelve counts a pitch can be thrown in: balls 0-3 by strikes 0-2.
MAX_BALLS = 3
MAX_STRIKES = 2


def count_label(balls: Column, strikes: Column) -> Column:
    """``'<balls>-<strikes>'``; NULL parts are skipped, as ``concat_ws`` does."""
    return F.concat_ws("-", balls.cast("string"), strikes.cast("string"))


def rank_key(score: Column) -> Column:
    """A score rounded for ranking and ordering."""
    return F.round(score, RANK_DECIMALS)


def flag_count(condition: Column) -> Column:
    """Number of rows where ``condition`` holds, as a bigint."""
    return F.count_if(condition).cast("bigint")


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, NULL instead of an error when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def share_sql(part: str, whole: str) -> str:
    """:func:`share` as SQL text."""
    return f"try_divide(CAST({part} AS DOUBLE), CAST({whole} AS DOUBLE))"


def ordered_sum(value: Column, order: Column) -> Column:
    """Aggregate: the sum of ``value`` added in ascending ``order``, NULL values skipped.

    Floating-point addition depends on its order, and the order rows reach an aggregate after a
    shuffle varies from run to run; adding in a fixed order makes a score bit-for-bit
    reproducible. Meant for small groups (a pitcher's at most twelve count cells), since the
    group's terms are gathered into one array.
    """
    term = F.struct(order.alias("k"), value.cast("double").alias("v"))
    terms = F.array_sort(F.collect_list(F.when(value.isNotNull(), term)))
    total = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t["v"])
    return F.when(F.count(value) > 0, total)


def ordered_sum_sql(value: str, order: str) -> str:
    """:func:`ordered_sum` as SQL text."""
    term = f"named_struct('k', {order}, 'v', CAST({value} AS DOUBLE))"
    terms = f"array_sort(collect_list(CASE WHEN {value} IS NOT NULL THEN {term} END))"
    return f"CASE WHEN count({value}) > 0 THEN aggregate({terms}, 0D, (acc, t) -> acc + t.v) END"


def viewer_fill(share_col: Column) -> Column:
    """Viewer heatmap fill: yellow at 0, orange at 0.5, red at 1, blended per RGB channel.

    Only green varies: 255 -> 165 -> 0, rounded half up, written as ``#ffGG00``.
    """
    green = F.when(share_col <= 0.5, F.round(F.lit(255.0) - F.lit(90.0) * share_col / 0.5)).otherwise(
        F.round(F.lit(165.0) - F.lit(165.0) * (share_col - 0.5) / 0.5)
    )
    return F.format_string("#ff%02x00", green.cast("int"))


__all__ = [
    "MAX_BALLS",
    "MAX_STRIKES",
    "RANK_DECIMALS",
    "count_label",
    "flag_count",
    "ordered_sum",
    "ordered_sum_sql",
    "rank_key",
    "share",
    "share_sql",
    "viewer_fill",
]
