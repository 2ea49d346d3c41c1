"""Text expressions on built-in Spark functions (JVM side, inside whole-stage code generation)."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: Java's (?U)\s plus the file, group, record and unit separators.
_WS = r"[\s\x1c-\x1f]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, CR, LF, Unicode)."""
    return F.regexp_replace(col, rf"(?U)^{_WS}+|{_WS}+$", "")


def extracted_title(title: Column) -> Column:
    """The text before the first space-pipe-space separator, else the whole title."""
    return F.substring_index(title, " | ", 1)


def description_markers(brand: str) -> list[str]:
    """Promotional tails a trailer description is cut at: they follow two line feeds (or two CRLFs)."""
    return ["\n\nSUBSCRIBE", f"\n\nWatch on {brand}", f"\n\nAbout {brand}", f"\r\n\r\nAbout {brand}"]


def clean_description(description: Column, brand: str = "Streamside") -> Column:
    """Cut before the earliest promotional marker (case-sensitive), then strip white space."""
    def java_literal(marker: str) -> str:
        lead = len(marker) - len(marker.lstrip("\r\n"))
        breaks = marker[:lead].replace("\r", r"\r").replace("\n", r"\n")
        return breaks + r"\Q" + marker[lead:] + r"\E"

    alternatives = "|".join(java_literal(m) for m in description_markers(brand))
    cut = F.regexp_replace(description, f"(?s)(?:{alternatives}).*$", "")
    return strip_ws(cut)


def _strip_quotes(col: Column) -> Column:
    return F.regexp_replace(col, r"""^['"]+|['"]+$""", "")


def flatten_list_text(value: Column, values_only: bool = False) -> Column:
    """Turn list-like text into space-joined words; null gives ''.

    Brackets at either end are removed, the rest is split on commas, and each piece loses its
    surrounding white space and then its surrounding quotes. With ``values_only`` a piece is
    first reduced to the text after its last colon (the ``key: value`` form of records).
    """
    inner = F.regexp_replace(value, r"^[\[\]]+|[\[\]]+$", "")
    pieces = F.split(inner, ",", -1)
    if values_only:
        pieces = F.transform(pieces, lambda p: F.substring_index(p, ":", -1))
    words = F.transform(pieces, lambda p: _strip_quotes(strip_ws(p)))
    return F.coalesce(F.array_join(words, " "), F.lit(""))


def join_names(items: Column, sep: str, field: str | None = None) -> Column:
    """Non-null entries (or a field of struct entries) joined in list order; null or empty list gives ''."""
    values = F.transform(items, lambda x: x.getField(field)) if field else items
    return F.coalesce(F.array_join(values, sep), F.lit(""))


def title_label(title: Column, year: Column) -> Column:
    """'Title (year)'; the title alone without a year; null without a title."""
    return (F.when(title.isNull(), F.lit(None).cast("string"))
             .when(year.isNull(), title)
             .otherwise(F.concat(title, F.lit(" ("), year.cast("string"), F.lit(")"))))


TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(text: Column) -> Column:
    """Lower-cased maximal runs of letters, digits and underscores of two or more characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def normalized_key(text: Column) -> Column:
    """Matching key of free text: white space stripped at both ends, lower-cased; '' becomes null."""
    key = F.lower(strip_ws(text))
    return F.when(key != "", key)
