"""Regular expressions and literal markers of the wiki-dump format.

The patterns are Java regular expressions, as Spark's ``rlike`` and
``regexp_extract_all`` evaluate them.  They are passed to Spark as literals
so that each is compiled once per task rather than once per row.
"""

import re

# Title element: the text between <title> and the next </title>, possibly
# spanning lines.  The last complete pair of a record is its title.
TITLE = r"(?s)<title>(.*?)</title>"

# Wiki link body: the text between "[[" and the nearest following "]]".
LINK = r"(?s)\[\[(.*?)\]\]"

# Target of a redirect page: the title attribute of its first redirect element.
REDIRECT = r'<redirect title="([^"]*)"'

# Navigation keyword, matched with ASCII-only case folding (Java's default
# for (?i)), anywhere in the record.
KEYWORD = "taxonavigation"

# Section headings.  Only these two exact spellings open a section.
NAVIGATION_HEADING = "Taxonavigation"
NAME_HEADING = "Name"

# Title substrings that mark pages outside the taxonomy namespace.
NAMESPACE_MARKERS = ("Category:", "Template:")

# Titles hidden from the popularity ranking after scoring.
DEFAULT_HIDDEN_TITLES = ("articles", "EDL933", "section", "Apocynaceae)")

# Characters of a link body that become "_" in a page id.
LINK_SEPARATORS = " :"


def keyword_pattern(keyword: str = KEYWORD) -> str:
    """Case-insensitive (ASCII only) substring test for ``keyword``."""
    return "(?i)" + re.escape(keyword)


def _heading_alternatives(heading: str) -> str:
    h = re.escape(heading)
    return f"(?:== {h} ==|=={h}==)"


def section_pattern(heading: str) -> str:
    """A heading plus the run of characters up to the first '(', ')' or '='.

    The run must hold at least one character, so a heading followed directly
    by one of those characters, or by the end of the record, is no section.
    """
    return _heading_alternatives(heading) + r"[^()=]+"


def full_section_pattern(heading: str) -> str:
    """A heading plus everything up to the next line that starts with '='.

    Parentheses and '=' inside lines do not end the section; the end of the
    record does.  The lazy dot-star keeps Java's matcher iterative on long
    sections.
    """
    return r"(?s)" + _heading_alternatives(heading) + r".*?(?=\n=|\z)"


# Finite decimal number, optionally signed, with an optional exponent
# ("1", "-0.0", ".5", "7.10e+03").  Text outside this form is unreadable.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Non-negative base-10 integer, leading zeros allowed.
NON_NEGATIVE_INTEGER = r"^[0-9]+$"
