"""Helpers to union DataFrames, duplicate rows under aliases, and expand arrays into columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Like `union_all`, with each DataFrame's mapping key in a leading `tag_col` column."""
    return union_all(
        *(df.select(F.lit(key).alias(tag_col), "*") for key, df in dfs.items())
    )


def add_alias_rows(df: DataFrame, column: str, aliases: Mapping[str, str]) -> DataFrame:
    """Keep all rows, and for each row whose `column` value has an alias, add a copy that uses the alias."""
    alias_cases = (
        F.when(F.col(column) == value, F.lit([value, alias]))
        for value, alias in aliases.items()
    )
    return df.withColumn(column, F.explode(F.coalesce(*alias_cases, F.array(column))))


def array_to_columns(array_col: ColumnOrName, names: Sequence[str]) -> list[Column]:
    """Expand an array into named columns by position. Missing elements are null and extra ones are dropped."""
    return [F.get(array_col, index).alias(name) for index, name in enumerate(names)]
