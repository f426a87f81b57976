"""Expressions for parsing simple HTML tables.

Tag names are case-insensitive and attributes are ignored. Nested tables and spanning cells get no
special handling, but these expressions never fail on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrotide.functions.labels import lookup

# The rest of a tag after its name. A quoted attribute value may contain '>'.
_TAG_REST = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_ANY_TAG = rf"<[/!?]?[A-Za-z]{_TAG_REST}"
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_SPACES = r"(?U)\s+"
_TRIMMED_TEXT = r"([^ ](?:.*[^ ])?)"

# Supported named entities and the characters they decode to.
_NAMED_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "nbsp": " ",
}
_LEADING_ENTITY = (
    rf"\A&({'|'.join(_NAMED_ENTITIES)}|#\d{{1,12}}|#[xX][0-9A-Fa-f]{{1,12}});"
)
_REPLACEMENT_CHARACTER = "�"
_UTF32_BYTE_ORDER_MARK = "0000FEFF"


def _element_pattern(tag_name: str) -> str:
    """Build a regex that captures an element's content, up to the next tag of the same name."""
    tag_pattern = rf"{tag_name}[\s/>]"
    return rf"(?i)<(?={tag_pattern}){_TAG_REST}((?:[^<]++|<(?!/?{tag_pattern}))*+)"


def extract_first_table_rows(html: Column) -> Column:
    """Extract each row's inner HTML from the first table outside comments, header row first."""
    table = F.regexp_extract(
        F.regexp_replace(html, _COMMENT, ""), _element_pattern("table"), 1
    )
    return F.regexp_extract_all(table, F.lit(_element_pattern("tr")))


def extract_row_cells(row: Column) -> Column:
    """Extract the inner HTML of each ``th`` or ``td`` cell in a row."""
    return F.regexp_extract_all(row, F.lit(_element_pattern("t[dh]")))


def cell_text(cell: Column) -> Column:
    """Strip a cell's tags, decode entities and normalize whitespace. Return null if empty."""
    stripped = F.regexp_replace(cell, _ANY_TAG, "")
    text = F.when(cell.contains("&"), _decode_entities(stripped)).otherwise(stripped)
    # Unlike ``nullif`` after ``trim``, this evaluates the text only once.
    return F.get(
        F.regexp_extract_all(
            F.regexp_replace(text, _SPACES, " "), F.lit(_TRIMMED_TEXT)
        ),
        0,
    )


def _decode_entities(text: Column) -> Column:
    """Decode each entity only once by splitting before every '&', so '&amp;lt;' becomes '&lt;'."""
    return F.array_join(F.transform(F.split(text, "(?=&)"), _decode_leading_entity), "")


def _decode_leading_entity(piece: Column) -> Column:
    entity = F.regexp_extract(piece, _LEADING_ENTITY, 1)
    digits = F.regexp_replace(entity, "[#xX]", "")
    code_point = F.when(entity.rlike("[xX]"), F.conv(digits, 16, 10)).otherwise(digits)
    character = F.when(
        entity.startswith("#"), _code_point_to_char(code_point.try_cast("bigint"))
    ).otherwise(lookup(entity, _NAMED_ENTITIES))
    rest = F.regexp_replace(piece, _LEADING_ENTITY, "")
    return F.when(piece.rlike(_LEADING_ENTITY), F.concat(character, rest)).otherwise(
        piece
    )


def _code_point_to_char(code_point: Column) -> Column:
    """Convert any Unicode code point to a character; ``F.char`` only supports values up to 255."""
    encoded = F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), F.lpad(F.hex(code_point), 8, "0"))
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return F.when(is_valid, F.decode(F.unhex(encoded), "UTF-32")).otherwise(
        _REPLACEMENT_CHARACTER
    )
