"""Column expressions for parsing dump file lines, where each record is one `<row ... />` element."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_xml,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    translate,
    when,
)

from threadmill.schema import QUESTION, STRING, TIME, Field

# Strict integer and timestamp formats. Spark's casts alone would also accept " 7" or a date with no time.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

# Content that XML allows after the root element: whitespace, comments and processing instructions.
_EPILOGUE = (
    r"(?<=>)(?:[ \t\r\n]"
    r"|<!--(?:[^-\x00-\x08\x0b\x0c\x0e-\x1f]|-(?!-))*+-->"
    r"|<\?(?![xX][mM][lL][\s?])[\p{L}_:][-\p{L}\w.:]*+(?:\s(?:[^?\x00-\x08\x0b\x0c\x0e-\x1f]|\?(?!>))*+)?\?>"
    r")++\z"
)
_NAME = r"""[^\s=/<>"']++"""
_ATTRIBUTE = rf"""\s++{_NAME}\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""
_EMPTY_ROW = rf"^[ \t]*+(<row(?:{_ATTRIBUTE})*+\s*+)(?:/>|></row>)[ \t]*+\z"

# Spark's XML parser rejects attribute values of about this length, but accepts them as element text.
_MAX_ATTRIBUTE_LENGTH = 500_000
_SHORT_ATTRIBUTE = rf"""\s++{_NAME}\s*+=\s*+(?:"[^"]{{0,{_MAX_ATTRIBUTE_LENGTH}}}+"|'[^']{{0,{_MAX_ATTRIBUTE_LENGTH}}}+')"""
_UP_TO_OVERSIZED_VALUE = rf"""\G((?:^\s*+<{_NAME})?+(?:{_SHORT_ATTRIBUTE})*+\s++({_NAME})\s*+=\s*+)(?:"([^"<]*+)"|'([^'<]*+)')"""

_KEY_PREFIX = "_"
_PARSER_OPTIONS = {
    "attributePrefix": _KEY_PREFIX,
    "columnNameOfCorruptRecord": "#corrupt",
    "ignoreSurroundingSpaces": "false",
}


def is_row_line(line: Column) -> Column:
    """Check whether a line looks like a record rather than a declaration, root tag, comment or blank line."""
    return ltrim(line, lit(" \t")).startswith("<row")


def is_closing_line(line: Column) -> Column:
    """Check whether a line is the closing root tag, such as `</posts>`, that ends a complete file."""
    return line.rlike(r"^[ \t]*+</[A-Za-z]++>[ \t]*+\z")


def may_have_attribute(line: Column, field: Field) -> Column:
    """Prefilter for an attribute. XML names cannot be escaped, so a substring search has no false negatives."""
    return reduce(operator.or_, map(line.contains, field.spellings))


def may_be_question(line: Column) -> Column:
    """Prefilter for questions. False only if `PostTypeId` is absent or always has another single-digit value."""
    return line.rlike(rf'PostTypeId(?!="[\d&&[^{QUESTION}]]")')


def parse_attributes(line: Column) -> Column:
    """Parse a row line into a map of decoded attributes for use with `attribute`, or null if the XML is malformed.

    Unlike a struct schema, a map keeps names case-sensitive. It also leaves values as strings, so an invalid
    number does not mark the whole line as corrupt. Spark only populates a map from a nested element that
    has a child, so the start tag is given a wrapper element and a dummy child.
    """
    has_noncharacter = line.contains("\ufffe") | line.contains("\uffff")
    wrapped = when(
        ~has_noncharacter,
        concat(lit("<frame>"), _extract_start_tag(line), lit("<end/></row></frame>")),
    )
    return from_xml(wrapped, "row map<string, string>", _PARSER_OPTIONS)["row"]


def _extract_start_tag(line: Column) -> Column:
    """Extract the start tag of a row line using the cheapest of three strategies that applies.

    The two fast paths handle lines that contain only that tag, so parsing it also validates the whole line.
    """
    is_short = octet_length(line) < _MAX_ATTRIBUTE_LENGTH
    has_one_bracket = (
        octet_length(substring_index(line, ">", 1)) == octet_length(line) - 1
    )
    is_simple_row = (
        ltrim(line, lit(" \t")).startswith("<row ")
        & line.endswith("/>")
        & has_one_bracket
    )
    return (
        when(is_short & is_simple_row, concat(substring_index(line, "/>", 1), lit(">")))
        .when(
            is_short & line.rlike(_EMPTY_ROW), regexp_replace(line, _EMPTY_ROW, "$1>")
        )
        .when(is_row_line(line), _extract_validated_start_tag(line))
    )


def _extract_validated_start_tag(line: Column) -> Column:
    """Extract the start tag of any well-formed line, appending oversized attribute values as child elements."""
    attrs_pattern = rf"^\s*+<{_NAME}((?:{_ATTRIBUTE})*+)"
    stripped_line = regexp_replace(line, _UP_TO_OVERSIZED_VALUE, '$1""')
    # Unlike an attribute value, element text preserves tabs and cannot contain `]]>`.
    attrs_text = replace(
        translate(regexp_extract(line, attrs_pattern, 1), "\t\r", "  "),
        lit(">"),
        lit("&gt;"),
    )
    children = regexp_replace(
        attrs_text, rf"(?s){_UP_TO_OVERSIZED_VALUE}|.++", _child_element("$2", "$3$4")
    )
    oversized_elements = replace(children, lit(_child_element("", "")))
    start_tag = concat(
        lit("<row"), regexp_extract(stripped_line, attrs_pattern, 1), lit(">")
    )
    return when(
        _is_single_element(stripped_line), concat(start_tag, oversized_elements)
    )


def _child_element(name: str, text: str) -> str:
    """Build a child element that replaces the attribute `name` in the parsed map."""
    return f"<{_KEY_PREFIX}{name}>{text}</{_KEY_PREFIX}{name}>"


def _is_single_element(line: Column) -> Column:
    """Check whether a line is a single well-formed element with no invalid trailing content.

    Spark stops parsing at the end of the first element, so it would accept two concatenated rows. Ignoring the
    epilogue, the element spans the whole line if and only if removing the last character makes parsing fail.
    """

    def is_parseable(text: Column) -> Column:
        return from_xml(text, "`#corrupt` string", _PARSER_OPTIONS)["#corrupt"].isNull()

    return is_parseable(line) & ~is_parseable(
        regexp_replace(regexp_replace(line, _EPILOGUE, ""), r"(?s).\z", "")
    )


def attribute(attributes: Column, name: str) -> Column:
    return attributes[_KEY_PREFIX + name]


def attribute_name(key: Column) -> Column:
    """Return the attribute name for a key of the parsed map. Exactly one key in every map yields null."""
    return when(key.startswith(_KEY_PREFIX), substr(key, lit(len(_KEY_PREFIX) + 1)))


def try_cast_attribute(value: Column, data_type: str) -> Column:
    """Cast an attribute value to `data_type`, returning null if it is invalid for that type."""
    if data_type == STRING:
        return value
    return when(
        value.rlike(_TIMESTAMP_PATTERN if data_type == TIME else _INTEGER_PATTERN),
        value.try_cast(data_type),
    )


def extract_raw_id(line: Column) -> Column:
    """Extract the `Id` from a malformed line on a best-effort basis."""
    return regexp_extract(line, r' Id="(-?[0-9]{1,18})"', 1).try_cast("bigint")
