"""Column-expression builders for capture text.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so the work stays on the JVM inside whole-stage code
generation (array lambdas are evaluated by the interpreter but still run on
the executors, row by row, without a Python round trip).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
WS_CLASS = r"[\s\x1C-\x1F]"
# The same characters as a plain string, for trim and translate (derived from
# str.isspace over the Basic Multilingual Plane, where all of them lie).
WS_CHARS = "".join(ch for ch in map(chr, range(0x10000)) if ch.isspace())

# Line boundaries as Python's str.splitlines() sees them; CR LF counts twice, which adds a blank line only.
LINE_BREAK = r"[\n\r\x0B\x0C\x1C\x1D\x1E\u0085\u2028\u2029]"


def literal(text: str) -> str:
    """A Java regex matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (scanning only the ends)."""
    return F.trim(col, F.lit(WS_CHARS))


def has_text(col: Column) -> Column:
    """True when the string holds at least one non-white-space character."""
    return col.rlike(rf"(?U)[^\s\x1C-\x1F]")


def first_rule(text: Column, rules: tuple[tuple[str, str], ...], flags: str = "(?iUd)") -> Column:
    """The code of the first rule (in list order) whose pattern occurs in ``text``."""
    return F.coalesce(*[F.when(text.rlike(flags + pattern), F.lit(code)) for pattern, code in rules])


def first_rule_index(text: Column, rules: tuple[tuple[str, str], ...], flags: str = "(?iUd)") -> Column:
    """The 0-based index of the first matching rule, or null."""
    return F.coalesce(*[F.when(text.rlike(flags + pattern), F.lit(i)) for i, (pattern, _) in enumerate(rules)])


def excerpt(text: Column, pattern: str, radius: int) -> Column:
    """The first match of ``pattern`` with up to ``radius`` code points on each side.

    The lazy prefix makes the regex engine settle on the leftmost match of the
    rule itself, preceded by as many characters as are available (up to
    ``radius``); '.' counts code points, so surrogate pairs are one character.
    """
    regex = rf"(?isUd)(.{{0,{radius}}}?(?:{pattern}).{{0,{radius}}})"
    return F.regexp_extract(text, regex, 1)


def upto_first(text: Column, marker: str) -> Column:
    """``text`` up to the first case-insensitive occurrence of ``marker``, or all of it."""
    return F.regexp_replace(text, "(?isUd)" + literal(marker) + ".*$", "")


def _escape(ch: str) -> str:
    return "\\" + ch if not ch.isalnum() else ch


def _trie_regex(words: list[str]) -> str:
    """A regex matching any of ``words``, shaped as a prefix tree.

    At each text position only the branch of the next character is tried,
    instead of every word in turn; a word that ends where a longer one
    continues is the greedy optional tail, so the longest word wins.
    """
    ends = "" in words
    heads: dict[str, list[str]] = {}
    for w in words:
        if w:
            heads.setdefault(w[0], []).append(w[1:])
    if not heads:
        return ""
    branches = [_escape(ch) + _trie_regex(rest) for ch, rest in sorted(heads.items())]
    body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
    if ends:
        return "(?:" + body + ")?"
    return body


def vendor_alternation(vendors: tuple[str, ...]) -> str:
    """A regex capturing the leftmost vendor named in a text, then the longest."""
    return "(" + _trie_regex(sorted(set(vendors))) + ")"


def normalise_for_vendor(line: Column) -> Column:
    """Lower case with every white-space character removed."""
    return F.translate(F.lower(line), WS_CHARS, "")


def vendor_text(line: Column, vendors: tuple[str, ...]) -> Column:
    """The vendor named on ``line`` (leftmost, then longest), or ''."""
    return F.regexp_extract(normalise_for_vendor(line), vendor_alternation(vendors), 1)


def filled(text: Column) -> Column:
    """``text``, or null if it is ''."""
    return F.when(text != "", text)


def price_text(line: Column, price_pattern: str) -> Column:
    """The digits and commas of the first ``R$`` match on ``line``, with commas as decimal points."""
    raw = F.regexp_extract(line, price_pattern, 1)
    return F.translate(F.regexp_replace(raw, r"(?U)[^\d,]", ""), ",", ".")


def price_value(number: Column) -> Column:
    """A price text as a number; null unless it is digits with at most one point."""
    valid = number.rlike(r"^[0-9]*\.?[0-9]*$") & number.rlike(r"[0-9]")
    return F.when(valid, number.try_cast("double"))


def route_from_name(file_name: Column) -> Column:
    """The file name up to its first '_', '.' or '-', upper-cased."""
    return F.upper(F.regexp_extract(file_name, r"^[^_.\-]*", 0))


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def split_lines(text: Column) -> Column:
    """Split at every line boundary, strip each piece and drop blank ones."""
    pieces = F.split(text, LINE_BREAK, -1)
    return F.filter(F.transform(pieces, strip_ws), lambda s: s != "")
