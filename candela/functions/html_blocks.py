"""Text of ``div`` elements with a given class, from HTML, using the standard library parser.

A small per-page helper: Spark distributes pages over tasks, this module turns
one page into its matching blocks. Matching is on the class attribute split on
white space (exact, case-sensitive). A block's text is all text inside it,
nested elements included, with character references decoded and white space
kept. ``script`` and ``style`` content is text, never markup. Matching blocks
nested in each other each give their own row.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Python refuses to read decimal numbers of many thousand digits; no character has one.
ENDLESS_REFERENCE = re.compile(r"&#[0-9]{1000,};?")


class _DivBlocks(HTMLParser):
    def __init__(self, class_name: str):
        super().__init__(convert_charrefs=True)
        self.class_name = class_name
        self.blocks: list[list[str]] = []  # text parts per matching div, in start-tag order
        self.divs: list[int | None] = []  # open divs: index into blocks, or None
        self.open_blocks: list[int] = []
        self.sections_end = True  # whether a marked section may still be closed further on

    def handle_starttag(self, tag, attrs):
        if tag != "div":
            return
        classes = []
        for name, value in attrs:
            if name == "class" and value:
                classes.extend(value.split())
        if self.class_name in classes:
            self.blocks.append([])
            idx = len(self.blocks) - 1
            self.divs.append(idx)
            self.open_blocks.append(idx)
        else:
            self.divs.append(None)

    def handle_startendtag(self, tag, attrs):
        # <div class="x"/> opens and closes an empty block.
        if tag == "div":
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def parse_marked_section(self, i, report=1):
        # A declaration such as <![foo]> is no markup; browsers skip it like a comment.
        if self.sections_end:
            try:
                end = super().parse_marked_section(i, report)
                if end >= 0:
                    return end
                self.sections_end = False  # so that the rest of the page isn't searched again
            except AssertionError:
                pass
        return self.parse_bogus_comment(i, 0)

    def parse_comment(self, i, report=1):
        # As in browsers, a comment that is never closed takes the rest of the page.
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def handle_endtag(self, tag):
        if tag != "div" or not self.divs:
            return
        idx = self.divs.pop()
        if idx is not None:
            self.open_blocks.remove(idx)

    def handle_data(self, data):
        for idx in self.open_blocks:
            self.blocks[idx].append(data)


def div_blocks(html: str | None, class_name: str) -> list[str]:
    """Texts of the ``div`` elements of ``html`` whose class list holds ``class_name``."""
    if html is None:
        return []
    html = ENDLESS_REFERENCE.sub("\ufffd", html)
    parser = _DivBlocks(class_name)
    # Nothing behind the last ">" can be a tag. The parser would look for one's end at every "<" there.
    end = html.rfind(">") + 1
    parser.feed(html[:end] + html[end:].replace("<", "&lt;"))
    parser.close()
    return ["".join(parts) for parts in parser.blocks]
