"""Text cleaning: missing values, whitespace, casing, match keys and header names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions._columns import column_function

# Null markers written by spreadsheets and DataFrame libraries. Matched exactly, without trimming.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Code points with the Unicode White_Space property. Spark's built-in `trim` removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED_CHAR_CLASS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


@column_function
def null_if_missing(cell: Column) -> Column:
    """Replace empty strings and null markers with null, leaving other values unchanged."""
    return F.when(~cell.isin("", *NULL_MARKERS), cell)


@column_function
def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking and wide spaces."""
    # Fast path: trimming by a character set is slow, and most cells begin and end with visible ASCII.
    is_trimmed = text.between("!", "~") & text.cast("binary").substr(-1, 1).between(
        b"!", b"~"
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


@column_function
def lower_label(text: Column) -> Column:
    """Trim whitespace and convert to lowercase."""
    return F.lower(strip(text))


@column_function
def title_label(text: Column) -> Column:
    """Trim, then capitalise each run of cased letters: "north-east" becomes "North-East" and "b2b" becomes "B2B"."""
    segments = F.regexp_extract_all(
        strip(text), F.lit(f"[{_CASED_CHAR_CLASS}]+|[^{_CASED_CHAR_CLASS}]+"), 0
    )
    return F.array_join(F.transform(segments, F.initcap), "")


@column_function
def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


@column_function
def last_word(text: Column) -> Column:
    """Return the last whitespace-separated word, or null if there is none."""
    return F.try_element_at(words(text), F.lit(-1))


@column_function
def match_key(text: Column) -> Column:
    """Build a key that ignores case, spacing and word order by sorting the lowercased words by code point.

    Punctuation and accents are preserved. Null and blank text both produce an empty key.
    """
    return F.concat_ws(" ", F.sort_array(words(F.lower(text))))


@column_function
def snake_case(header: Column) -> Column:
    """Normalise a CSV header: "CustomerID" and "Customer ID" both become "customer_id".

    Spaces are removed and only capitals mark a new word, so "registration date" becomes "registrationdate".
    """
    name = F.replace(header, F.lit(" "))
    # Word boundaries: before a capitalised word, and between a lowercase letter or digit and an uppercase letter.
    for boundary_pattern in (r"(?d)(.)([A-Z][a-z]+)", r"([a-z0-9])([A-Z])"):
        name = F.regexp_replace(name, boundary_pattern, "$1_$2")
    return F.lower(F.regexp_replace(name, r"(?U)[\s-]+", "_"))
