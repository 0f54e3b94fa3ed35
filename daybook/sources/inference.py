"""Schema inference for CSV files that have no declared layout."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import is_number, is_integer, null_if_na, strip_thousands
from daybook.operators.reuse import evaluate_once
from daybook.sources.csv_files import read_fields
from daybook.sources.layouts import GROUPED_NUMBER, NUMBER, TEXT, WHOLE_NUMBER

# Ordered from narrowest to widest: each type accepts all values of the types before it.
COLUMN_TYPES = {
    "empty": TEXT,
    "integer": WHOLE_NUMBER,
    "decimal": NUMBER,
    "grouped": GROUPED_NUMBER,
    "text": TEXT,
}
# Values that would not round-trip through a numeric type: leading zeros, or commas that are not thousands separators.
_CODE_PATTERN = r"\A-?0[0-9,]|\A-?,|[0-9]{4},|\..*,|,(?![0-9]{3}(?![0-9]))"


def infer_column_types(files_df: DataFrame, keep_codes: bool = False) -> DataFrame:
    """Return the position (`place`), `value_count` and narrowest `inferred_type` of each column in each inspected file.

    With `keep_codes`, values such as `007` are inferred as text.
    """
    type_rank = (
        F.when(F.isnull("value"), 0)
        .when(F.lit(keep_codes) & F.col("value").rlike(_CODE_PATTERN), 4)
        .when(is_integer("value"), 1)
        .when(is_number("value"), 2)
        .when(is_number(strip_thousands("value")), 3)
        .otherwise(4)
    )
    # Keep the header as an all-null record, so that the columns of a header-only file are still reported.
    value = F.when(F.col("record_no") > 0, null_if_na("field"))
    return (
        read_fields(files_df, keep_header=True)
        .selectExpr(
            "file_id",
            "feed",
            "header",
            "record_no",
            "posexplode(fields) AS (place, field)",
        )
        .withColumns({"column_name": F.expr("header[place]"), "value": value})
        .where("array_position(header, column_name) = place + 1")
        .groupBy("file_id", "feed", "column_name", "place")
        .agg(F.max(type_rank).alias("type_rank"), F.count("value").alias("value_count"))
        .withColumn("inferred_type", F.get(F.lit(list(COLUMN_TYPES)), "type_rank"))
    )


def read_with_inferred_schema(
    files_df: DataFrame, headers: Sequence[str], *file_columns: str
) -> DataFrame:
    """Parse the records of one feed's inspected files, with a column for each of the expected `headers`.

    Each column gets the narrowest lossless type. All other fields, regardless of how many distinct names they have,
    are kept as strings in the `other_fields` map, where duplicate names are keyed as `<name>#<1-based position>`.
    """
    types_df = infer_column_types(files_df, keep_codes=True).where(
        F.col("column_name").isin(*headers)
    )
    widest_types = dict(
        types_df.groupBy("column_name")
        .agg(F.max_by("inferred_type", "type_rank"))
        .collect()
    )
    used_names = [*file_columns, "other_fields"]
    columns = []
    for header in headers:
        name = "_".join(re.findall(r"\w+", header.lower())) or "unnamed"
        while name in used_names:
            name += "_"
        used_names.append(name)
        value = F.get("fields", F.array_position("header", header).cast("int") - 1)
        columns.append(
            COLUMN_TYPES[widest_types.get(header, "empty")].parse(value).alias(name)
        )

    def make_unique_key(name: Column, index: Column) -> Column:
        is_available = (F.array_position("header", name) > index) & ~name.rlike(
            r"#[0-9]+\z"
        )
        return F.when(is_available, name).otherwise(F.concat_ws("#", name, index + 1))

    keyed_df = evaluate_once(files_df, keys=F.transform("header", make_unique_key))
    extra = F.map_filter(
        F.map_from_arrays("keys", "fields"), lambda key, _: ~key.isin(*headers)
    )
    records_df = read_fields(keyed_df)
    return evaluate_once(records_df, fields=F.col("fields")).select(
        *file_columns, *columns, extra.alias("other_fields")
    )
