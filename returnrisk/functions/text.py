"""Text functions: Unicode-aware trimming, title casing and multi-keyword search."""

import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"
# The lookbehind ensures each whitespace run is tried once, so long inner runs take linear time.
_OUTER_SPACE = rf"^{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"
_CASED_RUN = r"([\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]++)"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` misses tabs and no-break spaces."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters: ``a&b o'CD`` becomes ``A&B O'Cd``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    spaced = F.regexp_replace(text, _CASED_RUN, " $1")
    return F.regexp_replace(F.initcap(spaced), f" {_CASED_RUN}", "$1")


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """Return whether the text contains any word as a literal substring, or null for null text."""
    unique_words = sorted(set(words))
    return text.rlike(_build_trie_pattern(unique_words) if unique_words else "(?!)")


def _build_trie_pattern(words: list[str]) -> str:
    """Build a trie regex from sorted words, so one prefix mismatch rules out many alternatives."""
    if words[0] == "":
        return ""
    if len(words) == 1:
        return re.escape(words[0])
    branches = [
        re.escape(first_char) + _build_trie_pattern([word[1:] for word in group])
        for first_char, group in groupby(words, key=lambda word: word[0])
    ]
    return f"(?:{'|'.join(branches)})"
