"""Track XML tag nesting within one block of a document, independently of the preceding blocks.

A block is a sequence of *fragments*, produced by splitting the document text on ``<``. Each block is
summarized by its *outline*: unmatched end tags, unclosed start tags, and one entry for each span of
content between them. Outlines of consecutive blocks are merged using the same tag-matching rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

from threadmill.functions.xml import (
    ATTRIBUTES,
    FORBIDDEN_CHARACTERS,
    NAME,
    NAME_AND_VALUE,
    REFERENCE,
    SECTION_DELIMITERS,
    SPACE,
)

# Outline entries other than "name" and "/name": exactly one complete element, and any other content.
ELEMENT, CONTENT = "<>", "..."

# Parser states: in plain text, or inside a section identified by its closing delimiter. The last is an inline DTD.
IN_TEXT = ""
STATES = (IN_TEXT, *SECTION_DELIMITERS.values(), "]>")

_START_TAG = re.compile(rf"({NAME})({ATTRIBUTES})(/?)>")
_END_TAG = re.compile(rf"(/{NAME}){SPACE}*+>")
_NAME_AND_VALUE = re.compile(NAME_AND_VALUE)
_INSTRUCTION = re.compile(rf"\?({NAME})(?:{SPACE}|\?>)")
_DOCTYPE = re.compile(rf"!DOCTYPE{SPACE}[^\[>]*+([\[>])")
_TEXT = re.compile(rf"(?:[^&\]]++|{REFERENCE}|\](?!\]>))*+")
_FORBIDDEN = re.compile(rf"[{FORBIDDEN_CHARACTERS}\uD800-\uDFFF]")
_NUMERIC_REFERENCE = re.compile(r"&#(x?)0*([0-9a-fA-F]+);")


@dataclass
class BlockScan:
    """Parser state for one scan of a block. ``state`` is the expected closing delimiter, if any."""

    state: str = IN_TEXT
    outline: list[str] = field(default_factory=list)
    is_flawed: bool = False
    start_tags: int = 0

    def read(self, fragment: str, is_document_start: bool = False) -> str | None:
        """Parse the next fragment, without its ``<``. If it starts a ``row``, return that as a self-closing element."""
        if self.state != IN_TEXT:
            self._skip(fragment)
        elif tag := _START_TAG.match(fragment):
            name, attributes, is_self_closing = tag.groups()
            attr_names = [match[0] for match in _NAME_AND_VALUE.findall(attributes)]
            self.is_flawed |= len(set(attr_names)) < len(
                attr_names
            ) or not _has_legal_references(attributes)
            self.start_tags += 1
            self.extend([ELEMENT if is_self_closing else name])
            self.read_text(fragment[tag.end() :])
            return f"<row{attributes}/>" if name == "row" else None
        elif tag := _END_TAG.match(fragment):
            self.extend([tag[1]])
            self.read_text(fragment[tag.end() :])
        else:
            self._open_section(fragment, is_document_start)
        return None

    def read_text(self, text: str) -> None:
        """Validate the character data between two tags and record it as content, unless it is blank."""
        if text.strip(" \t\r\n"):
            self.is_flawed |= not (
                _TEXT.fullmatch(text) and _has_legal_references(text)
            )
            self.extend([CONTENT])

    def extend(self, entries: Iterable[str]) -> None:
        """Append entries to the outline, collapsing each element as it closes. Stop once the input is malformed."""
        outline = self.outline
        for entry in entries:
            if entry.startswith("/"):
                if outline and outline[-1] in (ELEMENT, CONTENT):
                    outline.pop()
                if outline and not outline[-1].startswith("/"):
                    self.is_flawed |= outline.pop() != entry[1:]
                    entry = ELEMENT
            if self.is_flawed:
                return
            if (
                entry in (ELEMENT, CONTENT)
                and outline
                and outline[-1] in (ELEMENT, CONTENT)
            ):
                outline[-1] = CONTENT
            else:
                outline.append(entry)

    def is_whole_document(self) -> bool:
        """Return whether the input so far forms exactly one well-formed document."""
        return (
            not self.is_flawed and self.state == IN_TEXT and self.outline == [ELEMENT]
        )

    def _open_section(self, fragment: str, is_document_start: bool) -> None:
        if fragment.startswith("?"):
            target = _INSTRUCTION.match(fragment)
            self.is_flawed |= not target or (
                target[1].lower() == "xml" and not is_document_start
            )
        elif fragment.startswith("![CDATA["):
            self.extend([CONTENT])
        if start_delimiter := next(
            (delim for delim in SECTION_DELIMITERS if fragment.startswith(delim[1:])),
            None,
        ):
            self.state = SECTION_DELIMITERS[start_delimiter]
            self._skip(fragment[len(start_delimiter) - 1 :])
        elif (doctype := _DOCTYPE.match(fragment)) and not self.outline:
            self.state = STATES[-1] if doctype[1] == "[" else IN_TEXT
            (self._skip if self.state else self.read_text)(fragment[doctype.end() :])
        else:
            self.is_flawed = True

    def _skip(self, text: str) -> None:
        section_body, end_delimiter, remainder = text.partition(self.state)
        self.is_flawed |= (
            self.state == "-->" and "--" in section_body + end_delimiter[:1]
        )
        if end_delimiter:
            self.state = IN_TEXT
            self.read_text(remainder)


def has_forbidden_character(text: str) -> bool:
    """Return whether the text contains a character that is illegal in XML, such as an invalid UTF-8 byte."""
    return bool(_FORBIDDEN.search(text))


def _has_legal_references(text: str) -> bool:
    code_points = (
        int(digits[:8], 16 if is_hex else 10)
        for is_hex, digits in set(_NUMERIC_REFERENCE.findall(text))
    )
    return all(
        code_point <= 0x10FFFF and not has_forbidden_character(chr(code_point))
        for code_point in code_points
    )
