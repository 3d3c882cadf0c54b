"""Declarative validation rules that split raw string records into typed rows and rejected records."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.convert import CONVERTERS
from tablewright.functions.text import trim_text
from tablewright.operators.frames import with_columns_evaluated_once
from tablewright.runtime import materialize

MALFORMED = "malformed_value"


@dataclass(frozen=True)
class Conversion:
    """A conversion from the string column ``source`` to ``target``, of type ``kind`` (a key of ``CONVERTERS``)."""

    source: str
    target: str
    kind: str

    def value(self) -> Column:
        return CONVERTERS[self.kind](self.source)


@dataclass(frozen=True)
class ValidationResult:
    """The ``accepted`` and ``rejected`` records of one materialized pass, plus the ``carried`` columns of both."""

    accepted: DataFrame
    rejected: DataFrame
    carried: DataFrame


@dataclass(frozen=True)
class RecordRules:
    """Validation rules that accept a record if no ``required`` column is null and all conversions succeed."""

    conversions: tuple[Conversion, ...]
    required: tuple[str, ...] = ()
    trimmed: tuple[str, ...] = ()

    def judged(self, records: DataFrame) -> DataFrame:
        """Add a rejection ``reason``: the first ``missing_<column>``, else ``malformed_value``, or null if valid."""
        return self._converted(records).select(
            *records.columns, self._reason().alias("reason")
        )

    def accepted(self, records: DataFrame) -> DataFrame:
        """Return the valid records, trimmed and converted. Other columns pass through unchanged."""
        for column in self.required:
            records = records.filter(F.isnotnull(column))
        return (
            self._converted(records)
            .filter(~self._is_malformed())
            .drop(*(conversion.source for conversion in self.conversions))
            .withColumnsRenamed(
                {
                    _converted_column_name(conversion): conversion.target
                    for conversion in self.conversions
                }
            )
            .withColumns({column: trim_text(column) for column in self.trimmed})
        )

    def rejected(self, records: DataFrame) -> DataFrame:
        """Return the invalid records unchanged, with their rejection ``reason``."""
        return self.judged(records).filter(F.isnotnull("reason"))

    def split(self, records: DataFrame, *passthrough: str) -> ValidationResult:
        """Validate in one materialized pass. Accepted rows keep only the converted and ``passthrough`` columns."""
        converted = self._converted(records).withColumn("reason", self._reason())
        validated = materialize(
            converted.select(
                *(
                    (
                        trim_text(column).alias(column)
                        if column in self.trimmed
                        else column
                    )
                    for column in passthrough
                ),
                *(
                    F.col(_converted_column_name(conversion)).alias(conversion.target)
                    for conversion in self.conversions
                ),
                F.when(
                    F.isnotnull("reason"), F.struct(*records.columns, "reason")
                ).alias("_rejected"),
                F.isnull("reason").alias("_accepted"),
            )
        )
        accepted = validated.filter("_accepted").drop("_rejected", "_accepted")
        return ValidationResult(
            accepted,
            validated.filter("NOT _accepted").select("_rejected.*"),
            validated.select(*passthrough),
        )

    def malformed_cells(self, records: DataFrame, *id_columns: str) -> DataFrame:
        """Return one row per cell that fails conversion, whether or not the rest of its record is valid."""

        def build_error_struct(conversion: Conversion) -> Column:
            error = F.struct(
                F.lit(conversion.source).alias("column_name"),
                F.col(conversion.source).alias("raw_value"),
                F.lit(conversion.kind).alias("expected_type"),
            )
            return F.when(_conversion_failed(conversion), error)

        errors = F.inline(F.array(*map(build_error_struct, self.conversions)))
        return (
            self._converted(records)
            .select(*id_columns, errors)
            .filter(F.isnotnull("column_name"))
        )

    def _converted(self, records: DataFrame) -> DataFrame:
        return with_columns_evaluated_once(
            records,
            {
                _converted_column_name(conversion): conversion.value()
                for conversion in self.conversions
            },
        )

    def _is_malformed(self) -> Column:
        return reduce(operator.or_, map(_conversion_failed, self.conversions))

    def _reason(self) -> Column:
        missing_reasons = (
            F.when(F.isnull(column), f"missing_{column}") for column in self.required
        )
        return F.coalesce(*missing_reasons, F.when(self._is_malformed(), MALFORMED))


def _converted_column_name(conversion: Conversion) -> str:
    return f"_converted_{conversion.source}"


def _conversion_failed(conversion: Conversion) -> Column:
    return F.isnotnull(conversion.source) & F.isnull(_converted_column_name(conversion))
