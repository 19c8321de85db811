"""Text cleaning and tokenising as native column expressions (no Python per row).

All rules are chains of ``regexp_replace`` / ``replace`` so they run inside
whole-stage code generation.  Character classes are spelled out, because
Java's ``\\s`` is narrower than the whitespace the rules are defined with.
Java finds characters that a class names one by one in a single lookup, but
tests its ranges one after the other; classes that most characters of a text
are tested against therefore avoid long lists of ranges.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the four information separators U+001C-U+001F.
WHITESPACE = (r"\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
# ASCII whitespace: space, TAB, LF, VT, FF, CR and U+001C-U+001F.
ASCII_WHITESPACE = r"\t\n\x0B\f\r \x1C\x1D\x1E\x1F"
ASCII_ALPHANUMERIC = string.ascii_letters + string.digits

# Characters the stream cleaning keeps besides word characters and whitespace.
STREAM_KEPT_SYMBOLS = r"@#$%^*()<>/|{}~:"

# Emoji: the code points U+1F000-U+1FAFF, U+2600-U+27BF, U+FE0F and U+200D.
EMOJI_CLASS = r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}\x{200D}]"

# A scoring token: a whitespace-delimited chunk trimmed to its first and last
# letter or digit.  One match per chunk that holds a letter or digit: runs of
# these, with runs of other symbols only between them.  Every character is read
# about once, as no run can be split differently, and ASCII is tested first.
_LETTERS = r"[A-Za-z0-9[\p{L}\p{Nd}]]+"
_SYMBOLS = r"[!-/:-@\[-`{-~[^!-~\p{L}\p{Nd}" + WHITESPACE + r"]]+"
TOKEN_PATTERN = _LETTERS + "(?:" + _SYMBOLS + _LETTERS + ")*+"

# The rest of a link: all up to the next whitespace.  Visible ASCII is tested first.
LINK_REST = r"[!-~[^" + WHITESPACE + r"]]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_stream_text(c) -> Column:
    """The stream cleaning rule applied to comment bodies and post titles.

    In order: delete ``http`` and the non-whitespace run after it (anywhere);
    delete non-ASCII characters; CR and LF become spaces; delete ``@`` plus
    word characters; delete every ``#``, then every upper-case ``RT`` (also
    inside words), then every ``:``, then every ``<a href="``; runs of tabs
    become a space; anything but word characters, whitespace and
    ``@#$%^*()<>/|{}~:`` becomes a space; runs of spaces become one space.
    Case is kept and nothing is trimmed.  Null stays null.
    """
    c = _col(c)
    c = F.regexp_replace(c, "http" + LINK_REST, "")
    c = F.regexp_replace(c, r"[^\x00-\x7F]+", "")
    # Replacing one character at a time is far faster than translating, which looks up every character.
    for line_end in "\r\n":
        c = F.replace(c, F.lit(line_end), F.lit(" "))
    c = F.regexp_replace(c, r"@[A-Za-z0-9_]+", "")
    for literal in ("#", "RT", ":", '<a href="'):
        c = F.replace(c, F.lit(literal), F.lit(""))
    # Each tab becomes a space; runs of spaces collapse below, as runs of tabs would.
    c = F.replace(c, F.lit("\t"), F.lit(" "))
    # Only ASCII is left here.
    c = F.regexp_replace(c, "[^" + ASCII_ALPHANUMERIC + "_" + ASCII_WHITESPACE + STREAM_KEPT_SYMBOLS + "]", " ")
    return F.regexp_replace(c, r" {2,}", " ")


def clean_training_text(c) -> Column:
    """The training cleaning rule: lower-case ASCII letters, digits and whitespace.

    In order: delete ``http://``, ``https://`` or ``www.`` with the
    non-whitespace run after it; delete everything but ASCII letters, digits
    and ASCII whitespace; lower-case; delete LF (gluing lines); runs of tabs
    become a space; runs of spaces become one space.  CR survives, nothing is
    trimmed, null stays null.
    """
    c = _col(c)
    c = F.regexp_replace(c, r"(?:https?://|www\.)" + LINK_REST, "")
    c = F.regexp_replace(c, "[^" + ASCII_ALPHANUMERIC + ASCII_WHITESPACE + "]", "")
    c = F.lower(c)
    c = F.replace(c, F.lit("\n"), F.lit(""))
    c = F.regexp_replace(c, r"\t+", " ")
    return F.regexp_replace(c, r" {2,}", " ")


def strip_emoji(c) -> Column:
    """Delete emoji code points (see ``EMOJI_CLASS``)."""
    return F.regexp_replace(_col(c), EMOJI_CLASS, "")


def strip_suffixes_and_amounts(c) -> Column:
    """Delete an apostrophe plus the word characters after it, then ``$`` plus digits or dots.

    Word characters are letters of any script, digits and underscore.  A lone
    apostrophe or dollar sign stays.
    """
    c = F.regexp_replace(_col(c), r"'[\p{L}\p{Nd}_]+", "")
    return F.regexp_replace(c, r"\$[0-9.]+", "")


def split_words(c) -> Column:
    """Split on runs of ASCII whitespace, dropping empty pieces; order kept."""
    return F.array_remove(F.split(_col(c), "[" + ASCII_WHITESPACE + "]+"), "")


def split_single_spaces(c) -> Column:
    """Split on single spaces, dropping empty pieces."""
    return F.array_remove(F.split(_col(c), " "), "")


def drop_words(words: Column, stop_words: list[str]) -> Column:
    """Drop array elements whose lower-case form is in ``stop_words``.

    The list is inlined as an ``IN`` test, which the optimizer turns into a
    hash-set lookup, so the cost per word does not grow with the list.
    """
    if not stop_words:
        return words
    literals = [F.lit(w) for w in sorted(set(stop_words))]
    return F.filter(words, lambda w: ~F.lower(w).isin(literals))


def remove_stop_words(c, stop_words: list[str]) -> Column:
    """Split on ASCII whitespace, drop stop words ignoring case, rejoin with one space."""
    return F.array_join(drop_words(split_words(c), stop_words), " ")


def scoring_tokens(c) -> Column:
    """Tokens for tone scoring: whitespace chunks trimmed to letters/digits, empties dropped."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def char_length(c) -> Column:
    """Length in code points."""
    return F.char_length(_col(c))


def count_char(c, ch: str) -> Column:
    """Occurrences of the single character ``ch``."""
    c = _col(c)
    return F.char_length(c) - F.char_length(F.replace(c, F.lit(ch), F.lit("")))
