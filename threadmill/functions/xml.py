"""Grammar of an XML export, and expressions for parsing it line by line.

An export consists of a declaration, an opening root tag, one ``<row Id="1" ... />`` per line and a
closing root tag. Parsing each line independently lets Spark split a file across tasks, and prevents
a malformed row from affecting adjacent rows.

Rows are parsed with regular expressions. ``from_xml`` rejects values over 512 KiB and elements with over
1,000 attributes, and neither limit is configurable. The public patterns work in both Java and Python.

Java matches a greedy quantifier on one character class in a tight loop, but needs several calls per
character for a possessive one, and it tests a class range by range. Long matches therefore use greedy
quantifiers where backtracking is impossible, and the most common range comes first as a separate alternative.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, size, substr

from threadmill.functions.values import literal

ATTRIBUTE_PREFIX = "_"

# Sentinel key present in every attribute map. Attribute names are never empty, so it cannot
# collide with one. Counting it gives the row count, including rows with no attributes.
ROW_MARKER = ATTRIBUTE_PREFIX

# Character classes and predefined entities of XML 1.0, fifth edition.
FORBIDDEN_CHARACTERS = r"\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF"
_NAME_START = (
    r"A-Za-z_:\xC0-\xD6\xD8-\xF6\xF8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C\u200D\u2070-\u218F"
    r"\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD" + "\U00010000-\U000effff"
)
_NAME_CHARACTER = rf"[{_NAME_START}0-9.\xB7\u0300-\u036F\u203F\u2040-]"
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}
_IS_VALID_CODE_POINT = "code IN (9, 10, 13) OR code BETWEEN 32 AND 55295 OR code BETWEEN 57344 AND 65533 OR code BETWEEN 65536 AND 1114111"

# Opening and closing delimiters of comments, processing instructions and CDATA sections.
SECTION_DELIMITERS = {"<!--": "-->", "<?": "?>", "<![CDATA[": "]]>"}

SPACE = r"[ \t\r\n]"
NAME = rf"(?>[A-Z]|[{_NAME_START}])(?:[a-z]+|[A-Z]|(?!=){_NAME_CHARACTER})*+"
REFERENCE = r"&(?:lt|gt|amp|quot|apos|#[0-9]++|#x[0-9a-fA-F]++);"
_VALUE = "|".join(rf"{quote}(?:[^{quote}<&]+|{REFERENCE})*+{quote}" for quote in "\"'")
ATTRIBUTES = rf"(?:{SPACE}++{NAME}{SPACE}*+={SPACE}*+(?:{_VALUE}))*+{SPACE}*+"
ROW_ELEMENT = rf"<row{ATTRIBUTES}/>"

# Captures an attribute's name and its single- or double-quoted value. Assumes well-formed input.
NAME_AND_VALUE = (
    rf"""{SPACE}++([^=/ \t\r\n]+){SPACE}*+={SPACE}*+(?:"([^"]*)"|'([^']*)')"""
)

_ONLY_LEGAL_CHARACTERS = rf"^(?:[\x20-퟿]+|[^{FORBIDDEN_CHARACTERS}])*+\z"
_LINE_START = rf"^\x{{FEFF}}?{SPACE}*+"
_LINE_END = rf"{SPACE}*+\z"
_ROOT_NAME = rf"(?!row(?!{_NAME_CHARACTER})){NAME}"
_DECLARATION = rf"<\?xml{SPACE}[^<>]*\?>"
_OPENING_ROOT_TAG = rf"<{_ROOT_NAME}{ATTRIBUTES}>"
_CLOSING_ROOT_TAG = rf"</{_ROOT_NAME}{SPACE}*+>"

# XML forbids these characters, so they can safely flag an invalid reference and delimit attributes.
_ILLEGAL = "\x01"
_BEFORE_NAME = "\x02"
_BEFORE_VALUE = "\x03"


def extract_attributes(line: str) -> str:
    """Build SQL that extracts a line's attributes as a delimited string, or null unless it is one valid ``row``.

    Only numeric character references and ampersands remain escaped in the result.
    """
    is_row = f"{line} RLIKE {literal(_LINE_START + ROW_ELEMENT + _LINE_END)}"
    has_valid_chars = (
        f"is_valid_utf8({line}) AND {line} RLIKE {literal(_ONLY_LEGAL_CHARACTERS)}"
    )
    # The end of the tag also matches, and becomes the ROW_MARKER entry.
    pattern = literal(rf"\G(?:^[^<]*+<row)?(?:{NAME_AND_VALUE}|[^=]++)")
    delimited = f"regexp_replace({line}, {pattern}, {literal(f'{_BEFORE_NAME}{ATTRIBUTE_PREFIX}$1{_BEFORE_VALUE}$2$3')})"
    whitespace_map = {
        "\r\n": " ",
        "\r": " ",
        "\n": " ",
        "\t": " ",
        "&#xA;": "\n",
        "&#xD;": "\r",
    }
    decoded = reduce(
        lambda acc, pair: _replace(acc, *pair),
        (whitespace_map | _ENTITIES).items(),
        delimited,
    )
    return f"CASE WHEN {is_row} AND {has_valid_chars} THEN {decoded} END"


def resolve_character_references(attributes: str) -> str:
    """Build SQL that decodes numeric character references in the output of :func:`extract_attributes`."""
    digits = "substring_index(piece, ';', 1)"
    from_hex = "conv(regexp_extract(piece, '^x0*([0-9a-fA-F]{1,6});'), 16, 10)"
    code_point = f"try_cast(if(startswith(piece, 'x'), {from_hex}, {digits}) AS int)"
    # Prepend a byte order mark so that the decoder does not strip a U+FEFF that is part of the data.
    decoded = "decode(unhex('0000FEFF' || lpad(hex(code), 8, '0')), 'UTF-32')"
    character = f"CASE WHEN code = 38 THEN '&amp;' WHEN {_IS_VALID_CODE_POINT} THEN {decoded} ELSE {literal(_ILLEGAL)} END"
    resolved = f"transform(array({code_point}), code -> {character})[0] || substr(piece, length({digits}) + 2)"
    segments = f"transform(split({attributes}, '&#'), (piece, place) -> if(place = 0, piece, {resolved}))"
    return f"if(contains({attributes}, '&#'), array_join({segments}, ''), {attributes})"


def attribute_map(attributes: str) -> str:
    """Build SQL that parses the output of :func:`resolve_character_references` into a map.

    Keys are prefixed names such as ``_Id``, plus :data:`ROW_MARKER`. The map is null if an attribute
    name is duplicated or a character reference was invalid.
    """
    names = f"regexp_extract_all({attributes}, {literal(f'([^{_BEFORE_VALUE}]+)[^{_BEFORE_NAME}]*')})"
    entry_count = f"octet_length({attributes}) - octet_length({_replace(attributes, _BEFORE_NAME, '')})"
    is_valid = f"NOT contains({attributes}, {literal(_ILLEGAL)}) AND size(array_distinct({names})) = {entry_count}"
    unescaped = _replace(f"string(substr(binary({attributes}), 2))", "&amp;", "&")
    return f"CASE WHEN {is_valid} THEN str_to_map({unescaped}, {literal(_BEFORE_NAME)}, {literal(_BEFORE_VALUE)}) END"


def _replace(text: str, old: str, new: str) -> str:
    return f"replace({text}, {literal(old)}, {literal(new)})"


def attribute_count(attributes: Column | str) -> Column:
    """Count the attributes in an :func:`attribute_map`, excluding the row marker."""
    return size(attributes) - 1


def attribute_name(field: Column | str) -> Column:
    """Convert an attribute map key to its XML attribute name, e.g. ``_Id`` to ``Id``."""
    return substr(field, lit(len(ATTRIBUTE_PREFIX) + 1))


def is_envelope(line: Column) -> Column:
    """Check whether a line is blank, an XML declaration or a standalone root tag."""
    return line.rlike(
        rf"{_LINE_START}(?:{_DECLARATION}|{_OPENING_ROOT_TAG}|{_CLOSING_ROOT_TAG})?{_LINE_END}"
    )


def is_blank(line: Column) -> Column:
    """Check whether a line contains only whitespace."""
    return line.rlike(_LINE_START + _LINE_END)


def is_closing_root_tag(line: Column) -> Column:
    """Check whether a line is a closing root tag, which ends a complete export."""
    return line.rlike(_LINE_START + _CLOSING_ROOT_TAG + _LINE_END)
