"""Map file fields to table columns by header name or by position."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName
from daybook.functions.headers import clean_headers
from daybook.functions.numbers import (
    MONEY_TYPE,
    null_if_na,
    strip_thousands,
    to_decimal,
    to_whole_number,
)


class FieldType(NamedTuple):
    sql: str
    parse: Callable[[str], Column] | None


VERBATIM = FieldType("string", None)
TEXT = FieldType("string", null_if_na)
WHOLE_NUMBER = FieldType("bigint", to_whole_number)
NUMBER = FieldType(MONEY_TYPE, to_decimal)
GROUPED_NUMBER = FieldType(MONEY_TYPE, lambda text: to_decimal(strip_thousands(text)))


class Field(NamedTuple):
    """A target column with its type and normalized header name."""

    column: str
    type: FieldType = TEXT
    header: str | None = None
    required: bool = False

    @property
    def position(self) -> str:
        """The name of the column in which `Layout.locate` stores this field's index in the header."""
        return f"_{self.column}_at"


@dataclass(frozen=True)
class Layout:
    """The field definitions for one file type.

    `noise` specifies what to strip from header names before matching. A `strict` layout rejects a header
    with duplicate or unknown names; otherwise unknown names are ignored and the first occurrence is used.
    """

    fields: tuple[Field, ...]
    noise: str | None = None
    strict: bool = True

    @classmethod
    def positional(cls, columns: Iterable[str]) -> Layout:
        return cls(tuple(Field(column) for column in columns))

    @classmethod
    def named(
        cls, columns: Mapping[str, str], field_type: FieldType = TEXT, **options
    ) -> Layout:
        """Build a layout of same-typed fields from a mapping of header names to column names."""
        return cls(
            tuple(
                Field(column, field_type, header) for header, column in columns.items()
            ),
            **options,
        )

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.column} {field.type.sql}" for field in self.fields)

    def header_fault(self, header: ColumnOrName) -> Column:
        """Validate an array of raw header names and return the rejection reason, or null if it is valid."""
        names = clean_headers(header, self.noise)
        checks = {}
        if self.strict:
            checks["repeated_column"] = F.size(F.array_distinct(names)) < F.size(header)
            checks["unknown_column"] = (
                F.size(F.array_except(names, self._header_names())) > 0
            )
        if required := [field.header for field in self.fields if field.required]:
            checks["missing_column"] = (
                F.size(F.array_except(F.lit(required), names)) > 0
            )
        return first_failed_check(**checks)

    def locate(self, files: DataFrame, header: ColumnOrName) -> DataFrame:
        """Add each field's `position` column: its zero-based index in the header, or null if it is missing."""
        positions = {
            f.position: F.nullifzero(F.array_position("_names", f.header)).cast("int")
            - 1
            for f in self.fields
        }
        return (
            files.withColumn("_names", clean_headers(header, self.noise))
            .withColumns(positions)
            .drop("_names")
        )

    def typed(self, df: DataFrame) -> DataFrame:
        """Parse the layout's string columns into their declared types."""
        return df.withColumns(
            {f.column: f.type.parse(f.column) for f in self.fields if f.type.parse}
        )

    def _header_names(self) -> Column:
        return F.lit([field.header for field in self.fields])


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first failure condition that is true, or null. Later conditions are not evaluated."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in checks.items()),
        F.lit(None).cast("string"),
    )


def mark_rejected(files: DataFrame, reason: Column) -> DataFrame:
    """Set the rejection `reason` for files that do not already have one."""
    return files.withColumn("reason", F.coalesce("reason", reason))


def filter_accepted(files: DataFrame) -> DataFrame:
    return files.where("reason IS NULL")
