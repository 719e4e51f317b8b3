"""The prefix-tree vendor pattern picks the leftmost name, then the longest."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.functions.text import vendor_alternation

NAMES = st.lists(st.text(alphabet="abc.1", min_size=1, max_size=5), min_size=1, max_size=8, unique=True)
TEXT = st.text(alphabet="abc.1xy", max_size=30)


def leftmost_longest(text: str, names: list[str]):
    best = None
    for n in names:
        pos = text.find(n)
        if pos >= 0 and (best is None or (pos, -len(n)) < (best[0], -len(best[1]))):
            best = (pos, n)
    return best[1] if best else None


@settings(max_examples=400, deadline=None)
@given(NAMES, TEXT)
def test_matches_leftmost_then_longest(names, text):
    found = re.search(vendor_alternation(tuple(names)), text)
    assert (found.group(1) if found else None) == leftmost_longest(text, names)
