"""Quality rules from how well a public tokeniser's vocabulary fits a text.

Running text needs few tokens for its characters, seldom falls back to single
bytes and spreads over many different tokens.  Symbol soup, encoded data and
endless repeats leave the bands that are usual for their script.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
REPEAT_WINDOW = 8


class Band(NamedTuple):
    """Limits within which a text of a script is kept."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


BANDS = {
    "latin": Band(2.0, 8.0, 0.20, 0.60),
    "greek": Band(0.8, 6.0, 0.60, 0.55),
    "cyrillic": Band(0.8, 6.0, 0.60, 0.55),
    "arabic": Band(0.6, 6.0, 0.80, 0.50),
    "hebrew": Band(0.8, 6.0, 0.40, 0.55),
    "devanagari": Band(0.45, 6.0, 0.55, 0.45),
    "thai": Band(0.5, 6.0, 0.45, 0.50),
    "kana": Band(0.55, 6.0, 0.45, 0.55),
    "han": Band(0.45, 4.0, 0.60, 0.55),
    "hangul": Band(0.7, 6.0, 0.40, 0.55),
    "other": Band(0.4, 6.0, 0.80, 0.45),
}
"""Characters per token, share of byte tokens, and evenness of the tokens, by script."""

SCRIPT_RANGES = [
    ("latin", 0x41, 0x24F),
    ("greek", 0x370, 0x3FF),
    ("cyrillic", 0x400, 0x52F),
    ("hebrew", 0x590, 0x5FF),
    ("arabic", 0x600, 0x6FF),
    ("devanagari", 0x900, 0x97F),
    ("thai", 0xE00, 0xE7F),
    ("kana", 0x3040, 0x30FF),
    ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF),
]
"""First and last character of each script."""

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    "base_failed boolean, script string, chars_per_token double, byte_share double,"
    "token_entropy double, kept boolean"
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of eight words that occurs more than once in the text."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    width = 1
    while width < REPEAT_WINDOW:  # number the distinct windows of double the width
        ids = np.unique(ids[:-width] * (ids.max() + 1) + ids[width:], return_inverse=True)[1]
        width *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    covered[starts] += 1
    covered[starts + REPEAT_WINDOW] -= 1
    return int((np.cumsum(covered) > 0).sum())


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def main_script(text: str) -> str:
    """The script that holds most of the letters."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if codes.max(initial=0) <= SCRIPT_RANGES[0][2]:
        return "latin"
    counts = {name: int(((codes >= low) & (codes <= high)).sum()) for name, low, high in SCRIPT_RANGES}
    later = [name for name, low, _ in SCRIPT_RANGES if low > 0x6FF]
    counts["other"] = int((codes > 0x6FF).sum()) - sum(counts[name] for name in later)
    return max(counts, key=counts.get)


class Fertility:
    """Measures texts with one vocabulary."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._part = np.zeros(max(ranks.values()) + 1, bool)
        for piece, rank in ranks.items():
            self._part[rank] = len(piece) == 1 and piece[0] > 127

    def measure(self, text: str) -> tuple[float, float, float]:
        """Characters per token, share of tokens that are one byte of a longer
        character, and entropy of the tokens as a share of the most possible.

        White space counts as single spaces.
        """
        plain = " ".join(text.split())
        tokens = np.asarray(self._encoding.encode_ordinary(plain), np.int64)
        if not len(tokens):
            return 0.0, 0.0, 0.0
        counts = np.unique(tokens, return_counts=True)[1]
        shares = counts / len(tokens)
        evenness = -(shares * np.log(shares)).sum() / np.log(max(2, len(tokens)))
        return len(plain) / len(tokens), float(self._part[tokens].mean()), float(evenness)


def quality(text: Column, folder: str | None = None) -> Column:
    """Struct of the counts, the tokeniser's measures and the verdict `kept`.

    A null counts as an empty text.  A text fails outright with under 20 words,
    or when over 30 % of its words lie in repeated windows; the others are kept
    if all three measures lie in the band of their script.  The tokeniser's
    files must be in `folder` (default: the TOKENIZER_DIR of the executor).
    """

    @F.pandas_udf(SCHEMA)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fertility = Fertility(folder or os.environ["TOKENIZER_DIR"])
        for texts in batches:
            yield pd.DataFrame(
                [judge_text(fertility, text or "") for text in texts],
                columns=[field.split()[0] for field in SCHEMA.split(",")],
            )

    return judge(text)


def judge_text(fertility: Fertility, text: str) -> tuple:
    """One row of `quality`."""
    counts = base_counts(text)
    failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
    script = main_script(text)
    band = BANDS[script]
    chars, byte_share, entropy = fertility.measure(text)
    fits = (
        band.least_chars <= chars <= band.most_chars
        and byte_share <= band.most_bytes
        and entropy >= band.least_entropy * min(1.0, np.log(200) / np.log(max(200, counts[0])))
    )
    return *counts, failed, script, chars, byte_share, entropy, not failed and bool(fits)
