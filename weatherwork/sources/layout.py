"""Declarative schemas for parsing text lines into typed records.

Spark's CSV reader isn't sufficient here: it doesn't support fixed-width fields, it accepts
"NaN" and "1e3" as numbers, and it doesn't report a rejected record's line number or reason.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.functions.text import characters
from weatherwork.sources.lines import LINE_POSITION

Converter = Callable[[Column], Column]
Splitter = Callable[[Column, int], Column]

TOO_FEW_FIELDS = "too few fields"
MISSING_VALUE = "missing value"
UNREADABLE = "unreadable"

# Quotes are escaped by doubling, and a very wide line must not fail the job.
CSV_OPTIONS = {"escape": '"', "maxColumns": "1000000"}


def delimited(separator: str) -> Splitter:
    """Return a splitter for delimited fields, with no quote handling."""
    return lambda line, n_fields: F.split(line, separator, n_fields + 1)


def quoted_csv(line: Column, n_fields: int) -> Column:
    """Split a CSV line with optionally double-quoted fields. Empty fields become null."""
    names = [f"field{index}" for index in range(n_fields)]
    record = F.from_csv(
        line, ", ".join(f"{name} string" for name in names), CSV_OPTIONS
    )
    # Bind the record to a lambda argument so the line is parsed once, not once per field.
    return F.transform(
        F.array(record), lambda row: F.array(*(row[name] for name in names))
    )[0]


def fixed_width(*ranges: tuple[int, int]) -> Splitter:
    """Return a splitter for fixed-width fields at (first, last) character positions."""
    return lambda line, n_fields: F.array(
        *(characters(line, *span) for span in ranges[:n_fields])
    )


def as_written(text: Column) -> Column:
    """Return a field's text unchanged, including padding."""
    return text


@dataclass(frozen=True)
class Field:
    """A typed column parsed from the field at the 1-based `position`.

    A line produces no record if a `required` field is absent, fails to parse, or
    equals `missing_marker`, the file's sentinel for a missing value.
    """

    name: str
    position: int
    convert: Converter
    required: bool = False
    missing_marker: str | None = None


@dataclass(frozen=True)
class ParseResult:
    """Parsed lines with their typed `columns` and a failure `reason`, null for valid records."""

    lines: DataFrame
    columns: list[str]

    @property
    def accepted(self) -> DataFrame:
        """Valid records with their source file name and line number."""
        return self.lines.where(F.col("reason").isNull()).select(
            *LINE_POSITION, *self.columns
        )

    @property
    def records(self) -> DataFrame:
        """Valid records without source metadata."""
        return self.accepted.select(self.columns)

    @property
    def rejected(self) -> DataFrame:
        """Malformed lines with rejection reasons, excluding lines marked as missing a value."""
        malformed = self.lines.where(F.col("reason") != MISSING_VALUE)
        return malformed.select(*LINE_POSITION, "line", "reason")


class Layout:
    """A text file schema that defines how to split lines and which fields to parse."""

    def __init__(self, splitter: Splitter, *fields: Field):
        self._split = splitter
        self._fields = fields
        self._required = [field for field in fields if field.required]

    def plus(self, field: Field) -> "Layout":
        """Return a copy of this layout with `field` appended."""
        return Layout(self._split, *self._fields, field)

    def raw_fields(self, lines: DataFrame) -> DataFrame:
        """Extract each line's fields as raw strings. Absent fields are null."""
        fields = (_get_raw_field(field).alias(field.name) for field in self._fields)
        return self._with_fields(lines).select(*LINE_POSITION, *fields)

    def parse(self, lines: DataFrame) -> ParseResult:
        """Parse every line, ignoring fields that are not in the layout."""
        columns = {
            field.name: field.convert(_get_raw_field(field)) for field in self._fields
        }
        typed = _evaluate_once(self._with_fields(lines), columns)
        return ParseResult(
            typed.withColumn("reason", self._reason()).drop("fields"), list(columns)
        )

    def _with_fields(self, lines: DataFrame) -> DataFrame:
        n_fields = max(field.position for field in self._fields)
        return _evaluate_once(lines, {"fields": self._split(F.col("line"), n_fields)})

    def _reason(self) -> Column:
        min_fields = max((field.position for field in self._required), default=0)
        reason = F.when(F.size("fields") < min_fields, TOO_FEW_FIELDS)
        for field in self._required:
            if field.missing_marker is not None:
                reason = reason.when(
                    _get_raw_field(field) == field.missing_marker, MISSING_VALUE
                )
        for field in self._required:
            reason = reason.when(
                F.col(field.name).isNull(), f"{UNREADABLE} {field.name}"
            )
        return reason


def _get_raw_field(field: Field) -> Column:
    return F.get("fields", field.position - 1)


def _evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns through a single-row generator so each is evaluated only once.

    With a plain projection, Spark would inline the split and regex expressions into
    every downstream filter and re-evaluate them for each condition.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(record)))


def skip_headers(lines: DataFrame, marker: str | None) -> DataFrame:
    """Drop lines containing `marker`, or the first line of each file if `marker` is None."""
    if marker is None:
        return lines.where(~F.col("line_no").eqNullSafe(1))
    return lines.where(~F.col("line").contains(marker))
