"""Text parsing: code page decoding, strict numeric parsing and quoted CSV."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfurrow.functions.values import ColumnOrName, column, finite_or_null

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Maps each byte to the same code point, so any single-byte encoding can be read losslessly.
BYTE_CHARSET = "ISO-8859-1"

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD = rf"(?!\r?\n|\z){_CSV_FIELD}(?:,{_CSV_FIELD})*+"


def decode_code_page(text: ColumnOrName, encoding: str) -> Column:
    """Decode text that was read as `BYTE_CHARSET` using its actual single-byte encoding.

    Spark natively supports only a few charsets, and Windows-1251 is not among them. Undefined
    bytes become U+FFFD. Pure ASCII, the common case, skips the translation.
    """
    non_ascii_bytes = bytes(range(128, 256))
    translated = F.translate(
        text,
        non_ascii_bytes.decode(BYTE_CHARSET),
        non_ascii_bytes.decode(encoding, errors="replace"),
    )
    return F.when(F.octet_length(text) == F.length(text), column(text)).otherwise(
        translated
    )


def is_numeric_string(text: ColumnOrName) -> Column:
    """Return whether the text is ASCII digits with an optional sign, fraction and exponent."""
    return column(text).rlike(_DECIMAL)


def parse_value(text: ColumnOrName, data_type: str) -> Column:
    """Parse a field as ``string``, ``double`` or an integer type; null if empty or malformed.

    Stricter than a cast, which would accept padding, ``NaN``, ``Infinity`` and ``1d``.
    """
    field = column(text)
    if data_type == "string":
        return F.when(field != "", field)
    if data_type == "double":
        return finite_or_null(
            F.when(is_numeric_string(field), field.try_cast(data_type))
        )
    return F.when(field.rlike(_INTEGER), field.try_cast(data_type))


def csv_records(text: ColumnOrName) -> Column:
    """Split CSV text into non-empty records, preserving line breaks inside quoted fields."""
    without_bom = F.regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")
    return F.regexp_extract_all(without_bom, F.lit(_CSV_RECORD), 0)


def ends_in_quotes(line: ColumnOrName) -> Column:
    """Return whether the first line of a CSV record ends inside an unclosed quoted field."""
    balanced_quotes = r'(?:"[^"]*+")*+'
    return column(line).rlike(
        rf'\A(?:{balanced_quotes}(?!")[^,]*+,)*+{balanced_quotes}"[^"]*+\z'
    )


def csv_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into fields and unquote them."""
    text = column(record)
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )
    return F.when(text.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(text, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"')
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
