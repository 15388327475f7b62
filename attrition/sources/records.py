"""Comma-separated records as text: split into values, typed, and judged one by one.

A value may stand in double quotes. Commas and line breaks inside then belong to it, and a doubled
quote means one. Empty values and those that say NA, NaN or null are missing, quoted or not; other
text is kept exactly. Numbers are digits only. Times are ``YYYY-MM-DD HH:MM:SS`` in UTC, with a blank
or T between, and may end in a fraction of up to six digits and a Z; dates are ``YYYY-MM-DD``.

A record that breaks these rules gets a reason and stops nothing else. Everything here is a column
expression, so records are judged where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = ("", "NA", "NaN", "null")

#: A comma and the value behind it. Possessive repeats keep long values off the matcher's stack.
VALUE = r',(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|(?!")[^,]*+)'
WHOLE_NUMBER = r"\A[0-9]+\z"
DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"


def present(text: Column) -> Column:
    """The text, or null where it says that the value is missing."""
    return F.when(~text.isin(*MISSING), text)


def split_record(record: Column) -> Column:
    """The values of a record as text, missing ones null; null if its quotes don't pair up."""
    whole = F.concat(F.lit(","), record)
    parts = F.regexp_extract_all(whole, F.lit(VALUE), F.lit(0))

    def value(part: Column) -> Column:
        quoted = F.replace(part.substr(F.lit(3), F.length(part) - 3), F.lit('""'), F.lit('"'))
        return present(F.when(part.startswith(',"'), quoted).otherwise(part.substr(F.lit(2), F.length(part))))

    # A value with stray quotes matches nowhere, so the parts no longer add up to the record.
    return F.when(F.array_join(parts, "") == whole, F.transform(parts, value))


def typed(value: Column, data_type: T.DataType) -> Column:
    """The value in its type, or null if it doesn't fit."""
    if isinstance(data_type, T.StringType):
        return value
    if isinstance(data_type, T.TimestampType):
        in_utc = F.concat(F.rtrim(value, F.lit("Z")), F.lit("Z"))
        return F.when(value.rlike(TIME), in_utc.try_cast(data_type))
    return F.when(value.rlike(DATE if isinstance(data_type, T.DateType) else WHOLE_NUMBER), value.try_cast(data_type))


def typed_columns(values: Column, schema: T.StructType) -> list[Column]:
    """A column for each field of ``schema``, from the values in its order."""
    return [typed(F.get(values, F.lit(i)), field.dataType).alias(field.name) for i, field in enumerate(schema)]


def damage(values: Column, schema: T.StructType) -> Column:
    """What keeps a record's values from being a row of ``schema``, or null."""
    reason = F.when(values.isNull(), F.lit("unpaired quotes")).when(
        F.size(values) != len(schema), F.concat(F.size(values), F.lit(f" values instead of {len(schema)}")))
    for i, field in enumerate(schema):
        value = F.get(values, F.lit(i))
        reason = reason.when(value.isNotNull() & typed(value, field.dataType).isNull(), F.lit(f"malformed {field.name}"))
    return reason
