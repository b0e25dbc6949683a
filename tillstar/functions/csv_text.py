"""Parse CSV text stored in a column.

`from_csv` parses a single record with a fixed schema. Delivered files each contain many records and their
own header, so they are split with regular expressions instead. All quantifiers are possessive, which keeps
matching time linear and stack depth constant regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions._columns import column_function
from tillstar.functions.text import snake_case

# A quote is special only at the start of a cell. An unterminated quoted cell extends to the end of the text.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,\r\n]*+'
_CLOSED_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_RECORD_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_SKIP_PATTERN = r"\A\x{FEFF}|[ \t]*+(?:[\r\n]++|\z)"
_NEXT_RECORD_PATTERN = rf"(?:{_SKIP_PATTERN})*+({_RECORD_PATTERN})"


@column_function
def records(text: Column) -> Column:
    """Split a file into records, including the header, skipping the byte order mark and blank lines."""
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(_NEXT_RECORD_PATTERN), 1), ""
    )


@column_function
def first_record(text: Column) -> Column:
    """Return the header record of a file, or an empty string if the file has no records."""
    return F.regexp_extract(text, _NEXT_RECORD_PATTERN, 1)


@column_function
def is_blank(line: Column) -> Column:
    return line.rlike(r"\A[ \t]*+\z")


@column_function
def opens_quote(line: Column) -> Column:
    """Check whether a line that starts outside quotes ends inside a quoted cell."""
    return line.contains('"') & ~line.rlike(
        rf"\A{_CLOSED_CELL_PATTERN}(?:,{_CLOSED_CELL_PATTERN})*+\z"
    )


@column_function
def closes_quote(line: Column) -> Column:
    """Check whether a line that starts inside a quoted cell ends outside quotes.

    Text after the closing quote is allowed only if the line has an odd number of quotes. Otherwise every ordinary
    line with a quoted cell would match.
    """
    trailing_text_pattern = r'(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)[^,]*+'
    return line.contains('"') & line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}"(?:{trailing_text_pattern})?+(?:,{_CLOSED_CELL_PATTERN})*+\z'
    )


@column_function
def written_cells(record: Column) -> Column:
    """Split a record into raw cells, preserving any enclosing quotes."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_cells).otherwise(
        F.split(record, ",")
    )


@column_function
def unquote(cell: Column) -> Column:
    """Remove enclosing quotes and unescape doubled quotes. A cell not fully enclosed in quotes is unchanged."""
    content = F.substring(cell.cast("binary"), 2, F.octet_length(cell) - 2).cast(
        "string"
    )
    return F.when(
        cell.like('"%"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


@column_function
def cells(record: Column) -> Column:
    """Split a record into unquoted, untrimmed cells."""
    return F.transform(written_cells(record), unquote)


def resolve_header_positions(headers: Column, wanted: Column) -> Column:
    """Return the 1-based position of the matching header for each column name in `wanted`, or null if none matches.

    Identical headers are deduplicated to the leftmost. If distinct headers normalise to one name, the rightmost is used.
    """

    def find_position(name: Column) -> Column:
        matching_headers = F.filter(
            F.array_distinct(headers), lambda header: snake_case(header) == name
        )
        return F.array_position(
            headers, F.try_element_at(matching_headers, F.lit(-1))
        ).cast("int")

    return F.transform(wanted, find_position)
