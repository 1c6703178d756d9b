"""Column expressions for parsing the CSV dialect of trip files.

Spark's CSV reader assumes one header and one encoding per scan, and it tolerates malformed
quotes. Headers, encodings and quoting all vary between files, so lines are parsed here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from molinete.columns import DAY, QUANTITY, RAW_TRIP_COLUMNS
from molinete.sources.status import OK

UTF8 = "utf-8"
LATIN1 = "latin1"
EXTRAS = "extras"

# Field values parsed as null. They are matched exactly, without trimming.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^;]*+'
_FIELD_IN_TEXT = rf'(?:"{_QUOTED_CONTENT}"?)?+(?:[^;\r\n]++|\r(?!\n))*+'
_LINE_IN_TEXT = rf"(?!\r?\n|\z){_FIELD_IN_TEXT}(?:;{_FIELD_IN_TEXT})*+"
_QUOTED_PARTS = rf'(?s)^"({_QUOTED_CONTENT})"(.*)'


def detect_encoding(is_valid_utf8: Column) -> Column:
    """Return utf-8, falling back to latin1 for the whole file if any byte is invalid UTF-8."""
    return F.when(is_valid_utf8, UTF8).when(~is_valid_utf8, LATIN1)


def strip_byte_order_mark(content: Column) -> Column:
    has_bom = F.substring(content, 1, len(_BYTE_ORDER_MARK)) == F.lit(_BYTE_ORDER_MARK)
    return F.when(
        has_bom, F.substr(content, F.lit(len(_BYTE_ORDER_MARK) + 1))
    ).otherwise(content)


def decode(content: Column, encoding: Column) -> Column:
    as_latin1 = F.decode(content, "ISO-8859-1")
    return F.when(encoding == UTF8, content.cast("string")).otherwise(as_latin1)


def split_lines(text: Column) -> Column:
    """Split text into non-empty lines, preserving line breaks inside quoted fields."""
    quote_aware_lines = F.regexp_extract_all(text, F.lit(_LINE_IN_TEXT), 0)
    plain_lines = F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    return F.when(text.contains('"'), quote_aware_lines).otherwise(plain_lines)


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Only a leading quote starts a quoted field."""
    pattern = F.lit(rf'((?:"{_QUOTED_CONTENT}")?+[^;]*+);')
    quote_aware_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(";")), pattern, 1), _unquote
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ";"))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_PARTS, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(unescaped, F.regexp_extract(field, _QUOTED_PARTS, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_header(line: Column) -> Column:
    return split_fields(F.lower(line))


def has_unclosed_quote(line: Column) -> Column:
    return line.rlike(rf'^(?:{_FIELD};)*+"{_QUOTED_CONTENT}\z')


def find_column_index(header: Column, name: str | Column) -> Column:
    """Return the zero-based index of a column in the header, or -1 if it is absent."""
    return (F.array_position(header, name) - 1).cast("int")


def get_field_value(fields: Column, position: Column) -> Column:
    """Return the field at `position`, or null for an absent column, short line or null token."""
    value = F.get(fields, position)
    return F.when(~value.isin(*MISSING_TOKENS), value)


def is_bad_quantity(value: Column) -> Column:
    return F.coalesce(~value.rlike(_NUMBER), F.lit(False))


def get_file_status(
    header: Column,
    n_lines: Column,
    open_quote: Column,
    long_row: Column,
    bad_quantity: Column,
) -> Column:
    """Return the first validation error for a file with `n_lines` data lines, or 'ok'."""
    has_duplicate_columns = F.size(F.array_distinct(header)) < F.size(header)
    return (
        F.when(n_lines < 1, "empty")
        .when(~F.array_contains(header, DAY) | has_duplicate_columns, "bad_header")
        .when(open_quote, "bad_quote")
        .when(long_row, "long_row")
        .when(bad_quantity, "bad_quantity")
        .otherwise(OK)
    )


def build_column_layout(header: Column) -> Column:
    """Map each trip column and each extra column to its position in a valid header."""

    def build_entry(name: Column, position: Column) -> Column:
        placeholder = F.concat(F.lit("unnamed: "), position.cast("string"))
        # On a name collision, pad the placeholder beyond the longest header name to make it unique.
        padded_placeholder = F.rpad(
            placeholder, F.array_max(F.transform(header, F.length)) + 1, "_"
        )
        unique_placeholder = F.when(
            F.array_contains(header, placeholder), padded_placeholder
        ).otherwise(placeholder)
        column_name = F.when(name == "", unique_placeholder).otherwise(name)
        return F.struct(column_name.alias("name"), position.alias("position"))

    extra_entries = F.filter(
        F.transform(header, build_entry),
        lambda entry: ~entry["name"].isin(*RAW_TRIP_COLUMNS),
    )
    trip_column_positions = [
        find_column_index(header, name).alias(name) for name in RAW_TRIP_COLUMNS
    ]
    return F.struct(*trip_column_positions, extra_entries.alias(EXTRAS))


def build_record_columns(fields: Column, layout: Column) -> list[Column]:
    """Return a line's nine trip columns plus `extras`, the (name, value) pairs of other columns."""
    values = {name: get_field_value(fields, layout[name]) for name in RAW_TRIP_COLUMNS}
    values[QUANTITY] = values[QUANTITY].try_cast("double")
    values[EXTRAS] = F.transform(
        layout[EXTRAS],
        lambda entry: F.struct(
            entry["name"].alias("name"),
            get_field_value(fields, entry["position"]).alias("value"),
        ),
    )
    return [value.alias(name) for name, value in values.items()]
