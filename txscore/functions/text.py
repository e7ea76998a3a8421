"""Column expressions for parsing CSV fields and file paths. Malformed fields yield null instead of an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    url_decode,
    when,
)

DECIMAL_PATTERN = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
# Matches a CSV field and its trailing comma. The field is either quoted, with inner quotes doubled, or has no quotes.
CSV_FIELD_PATTERN = r'(?:[ \r]*+"(?:[^"]++|"")*+"[ \r]*+|[^",]*+),'


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if it has a stray or unclosed quote."""
    terminated_line = concat(line, lit(","))

    def unquote(match: Column) -> Column:
        content = regexp_replace(match, r'\A[ \r]*+"|("[ \r]*+)?,\z', "")
        return replace(content, lit('""'), lit('"'))

    matches = regexp_extract_all(terminated_line, lit(CSV_FIELD_PATTERN), 0)
    return when(
        terminated_line.rlike(rf"\A(?:{CSV_FIELD_PATTERN})++\z"),
        transform(matches, unquote),
    )


def field(fields: Column, index: int) -> Column:
    """Return the field at the zero-based `index`, trimmed of spaces and carriage returns."""
    return btrim(get(fields, index), lit(" \r"))


def parse_unsigned_int(text: Column, max_digits: int, data_type: str) -> Column:
    """Parse an unsigned integer of 1 to `max_digits` ASCII digits."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast(data_type))


def parse_signed_long(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional minus sign."""
    return when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a double from an ASCII decimal number with an optional sign and exponent."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def unescaped_path(uri: Column) -> Column:
    """Percent-decode a file URI reported by Spark. Plus signs are preserved, as they do not encode spaces there."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))
