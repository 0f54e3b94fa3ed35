"""One-to-one matching of left and right records by rank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.ordered import OrderedGroups


def pair_by_rank(
    df: DataFrame, keys: Sequence[str], is_left_col: str, item_col: str
) -> DataFrame:
    """Pair the n-th smallest distinct `item_col` values of the left and right sides within each key.

    Returns `keys`, `left` and `right`, with null where one side has fewer items. A thousand items per side with
    the same key produce a thousand pairs, whereas a many-to-many join would produce a million.
    """
    return (
        OrderedGroups.of(
            df.select(*keys, is_left_col, item_col), keys, order=[item_col, is_left_col]
        )
        .distinct()
        .running_sum(
            lefts=F.expr(f"int({is_left_col})"),
            rights=F.expr(f"int(NOT {is_left_col})"),
        )
        .rows.groupBy(*keys, F.expr(f"IF({is_left_col}, lefts, rights) AS turn"))
        .agg(
            F.expr(f"max(IF({is_left_col}, {item_col}, NULL)) AS left"),
            F.expr(f"max(IF({is_left_col}, NULL, {item_col})) AS right"),
        )
        .drop("turn")
    )
