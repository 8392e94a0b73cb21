"""Counts over whole texts that rules and classifiers work on."""

from __future__ import annotations

import numpy as np

from feedcraft.llm.texts import windows

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
MARKS = b"!?"
STOPS = b".,;:"
NOT_FIRST = bytes(range(0x80, 0xC0))  # later bytes of a UTF-8 character
REPEAT_WORDS = 5

NAMES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_capitals", "n_digits", "n_marks", "n_stops", "n_lines", "n_distinct", "n_same_next",
)


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts of ``NAMES`` for one UTF-8 text.

    ``n_dup_lines`` are lines with a word that equal an earlier line,
    ``n_repeat_words`` words in five-word windows found twice or more in the text,
    and ``n_same_next`` words equal to the word before.
    """
    words = text.split()
    seen: set[bytes] = set()
    lines = repeated = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated += 1
            lines += 1
        elif line.strip():
            seen.add(line)
            lines += 1
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    return (
        len(words), len(text.translate(None, SPACES + NOT_FIRST)), _count(text, SYMBOLS), repeated, repeat_words(hashes),
        _count(text, CAPITALS), _count(text, DIGITS), _count(text, MARKS), _count(text, STOPS), lines, len(set(words)),
        int((hashes[1:] == hashes[:-1]).sum()),
    )


def repeat_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of five which occurs more than once."""
    runs = windows(hashes, REPEAT_WORDS)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs, kind="stable")
    equal = runs[order[1:]] == runs[order[:-1]]
    if not equal.any():
        return 0
    again = np.zeros(len(runs), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    places = np.flatnonzero(again)
    np.add.at(edges, places, 1)
    np.add.at(edges, places + REPEAT_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


def ratios(counts: np.ndarray) -> np.ndarray:
    """Counts of many texts as shares that do not depend on a text's length; one row per text."""
    c = dict(zip(NAMES, counts.astype(np.float64).T, strict=True))
    words, chars, lines = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1), np.maximum(c["n_lines"], 1)
    return np.stack([
        c["n_symbols"] / words, c["n_dup_lines"] / lines, c["n_repeat_words"] / words, c["n_capitals"] / chars,
        c["n_digits"] / chars, c["n_marks"] / words, c["n_stops"] / words, c["n_same_next"] / words, c["word_chars"] / words,
    ], axis=1)
