"""Validation and parsing of delimited text lines."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, is_valid_utf8, lit, nullif, size, split, when

# Declared type -> (Spark type, regex that non-empty values must match).
# Lines are validated in both Java and Python, so the patterns must behave the same in both regex engines.
_FIELD_TYPES = {
    "string": ("string", None),
    "integer": ("bigint", r"-?[0-9]{1,18}"),
    "float": ("double", r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]{1,3})?"),
    "boolean": ("boolean", r"true|false"),
}


@dataclass(frozen=True)
class Field:
    """A field in a line schema. Accepts any text if ``pattern`` is None."""

    name: str
    spark_type: str
    pattern: str | None


@dataclass(frozen=True)
class LineFormat:
    """A delimited text format with no header, quoting or trimming. Empty fields are parsed as null."""

    fields: tuple[Field, ...]
    delimiter: str = ","

    @classmethod
    def declare(cls, schema: str, delimiter: str = ",") -> "LineFormat":
        """Build a format from pairs such as ``name:string,count:integer``. A bare name is a string."""
        if len(delimiter) != 1 or delimiter.isalnum() or delimiter in "\r\n+-.":
            raise ValueError(f"{delimiter!r} cannot separate fields.")
        fields = []
        for field_spec in schema.split(","):
            name, _, type_name = (part.strip() for part in field_spec.partition(":"))
            field_type = _FIELD_TYPES.get(type_name.lower() or "string")
            if not name.isidentifier() or field_type is None:
                raise ValueError(
                    f"{field_spec!r} is no name:type pair. Types: {', '.join(_FIELD_TYPES)}."
                )
            fields.append(Field(name, *field_type))
        if len({field.name.lower() for field in fields}) < len(fields):
            raise ValueError(f"{schema!r} names a field twice.")
        return cls(tuple(fields), delimiter)

    @property
    def names(self) -> list[str]:
        """The field names, in order."""
        return [field.name for field in self.fields]

    @property
    def pattern(self) -> str:
        """An unanchored regex that matches one valid line."""
        delimiter = re.escape(self.delimiter)
        any_text = rf"[^{delimiter}\n]*"
        return delimiter.join(
            f"(?:{field.pattern})?" if field.pattern else any_text
            for field in self.fields
        )

    def fault(self, line: Column) -> Column:
        """Return the first validation error ('encoding', 'field_count' or 'bad_<field>'), or null for a valid line."""
        parts = self._split(line)
        error = (
            when(~is_valid_utf8(line), "encoding")
            .when(line.rlike(rf"\A{self.pattern}\z"), None)
            .when(size(parts) != len(self.fields), "field_count")
        )
        for index, field in enumerate(self.fields):
            if field.pattern:
                error = error.when(
                    ~get(parts, index).rlike(rf"\A(?:{field.pattern})?\z"),
                    f"bad_{field.name}",
                )
        return error

    def values(self, line: Column) -> list[Column]:
        """Parse a valid line into typed columns."""
        parts = self._split(line)
        return [
            nullif(get(parts, index), lit(""))
            .try_cast(field.spark_type)
            .alias(field.name)
            for index, field in enumerate(self.fields)
        ]

    def _split(self, line: Column) -> Column:
        return split(line, re.escape(self.delimiter))
