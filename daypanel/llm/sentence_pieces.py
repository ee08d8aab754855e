"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

A text starts as single characters.  An agenda holds every adjacent pair of symbols
that is a piece of the vocabulary; the pair with the best score is merged first, the
leftmost of equals, and its new neighbours join the agenda.  Characters that are no
piece become their UTF-8 bytes.  Normalisation and decoding are the library's own.

Usual pieces hold no blank after their start and don't mix letters with other signs, so
words are merged apart from each other, and the ids of frequent words are remembered.  Each Arrow batch is also
encoded by the sentencepiece library, and the result says whether both agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
"""The sign that stands for a space inside pieces."""

KEPT_WORDS = 200_000
"""Words whose ids a Python worker remembers; beyond that it starts anew."""

SHORT = 40
"""Words of up to so many characters are merged many at once, and remembered."""

NO_PIECE = float("-inf")
"""Score of a pair that is no piece."""

NO_PAIR = np.iinfo(np.int64).max

GONE = -1
"""Stands where a symbol was merged into the one before it."""

BATCH_CHARS = 500_000
"""Characters that are encoded at a time."""

ENCODED = "struct<ids:array<int>,agrees:boolean>"


def _word_pattern(pieces: Iterable[str]) -> str:
    """A pattern that splits a text where no piece can continue.

    Characters that are neighbours in some piece belong to one group, and so do their
    other neighbours; a word is a run of one group, with the blanks before it.
    """
    neighbours = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
    if any(right == BLANK != left for left, right in neighbours):
        return "(?s:.+)"
    group: dict[str, set[str]] = {}
    for left, right in neighbours:
        if left != BLANK:
            joined = group.get(left, {left}) | group.get(right, {right})
            group |= dict.fromkeys(joined, joined)
    runs = sorted({"".join(sorted(chars)) for chars in group.values()}, key=len, reverse=True)
    return f"{BLANK}*(?:{''.join(f'[{re.escape(run)}]+|' for run in runs)}[^{BLANK}])|{BLANK}+"


class MergeEncoder:
    """Ids of texts by a merge-type model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        numbers = range(self.library.get_piece_size())
        special = lambda i: self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
        self.ids = {self.library.id_to_piece(i): i for i in numbers if not special(i)}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.unused = {piece for piece, i in self.ids.items() if self.library.is_unused(i)}
        self.bytes = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.words = re.compile(_word_pattern(self.ids))
        # The ids of a word as the bytes of an int32 array: small, and quickly joined to those of a text.
        self.known: dict[str, bytes] = {}
        # Every way to join two symbols into a piece, sorted by the two symbols' numbers.
        self.symbols = {symbol: i for i, symbol in enumerate(self.ids.keys() | set("".join(self.ids)))}
        joins = sorted(
            (self.symbols[piece[:cut]] << 32 | self.symbols[piece[cut:]], self.symbols[piece], self.scores[piece])
            for piece in self.ids
            for cut in range(1, len(piece))
            if piece[:cut] in self.symbols and piece[cut:] in self.symbols
        )
        self.pairs, self.joined = (np.array([join[i] for join in joins] + [-1], np.int64) for i in (0, 1))
        self.pair_scores = np.array([join[2] for join in joins] + [NO_PIECE])
        self.pairs[-1] = NO_PAIR
        known = [self._ids(symbol, {}) for symbol in self.symbols]
        self.id_counts = np.array(list(map(len, known)), np.int64)
        self.symbol_ids = np.array(list(chain(*known)), np.int64)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, with the end id."""
        split = [self.words.findall(self.library.normalize(text)) for text in texts]
        found = set(chain.from_iterable(split))
        new = found.difference(self.known)
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = found
        long = {word for word in new if len(word) > SHORT or self.unused}
        self.known |= {word: ids.tobytes() for word, ids in self._merged_words(list(new - long)).items()}
        for word in long:
            parts: dict[str, tuple[str, str]] = {}
            merged = self._merged(list(word), parts)
            self.known[word] = np.array([i for symbol in merged for i in self._ids(symbol, parts)], np.int32).tobytes()
        end = np.int32(self.library.eos_id()).tobytes()
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)) + end, np.int32)
        for word in long:
            del self.known[word]

    def _merged_words(self, words: list[str]) -> dict[str, np.ndarray]:
        """Ids of short words; those of one length are merged together."""
        if not words:
            return {}
        words = sorted(words, key=len)
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        kinds, place = np.unique(chars, return_inverse=True)
        # Characters outside the vocabulary get numbers after those of all symbols.
        others = [chr(kind) for kind in kinds if chr(kind) not in self.symbols]
        numbers = self.symbols | {char: len(self.symbols) + i for i, char in enumerate(others)}
        symbols = np.array([numbers[chr(kind)] for kind in kinds])[place]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        start = 0
        for size, count in zip(*np.unique(sizes, return_counts=True)):
            alike = symbols[start : start + size * count].reshape(count, size)
            alike[:] = self._merged_rows(alike)
            start += alike.size
        left = symbols != GONE
        word, symbols = np.repeat(np.arange(len(words)), sizes)[left], symbols[left]
        known = [self._ids(char, {}) for char in others]
        size = np.concatenate([self.id_counts, np.array(list(map(len, known)), np.int64)])
        ids = np.concatenate([self.symbol_ids, np.array(list(chain(*known)), np.int64)])
        first = np.cumsum(size) - size
        count = size[symbols]
        ends = np.cumsum(count)
        flat = ids[np.repeat(first[symbols] - ends + count, count) + np.arange(ends[-1])].astype(np.int32)
        ends = ends[np.cumsum(np.bincount(word)) - 1].tolist()
        return {text: flat[start:end] for text, start, end in zip(words, [0, *ends], ends)}

    def _merged_rows(self, words: np.ndarray) -> np.ndarray:
        """Words of one length, a row each, after all merges: in each round, the best pair of every word."""
        # A column of GONE parts the words, so that one flat array holds them all.
        table = np.pad(words, ((0, 0), (0, 1)), constant_values=GONE)
        symbols, width = table.reshape(-1), table.shape[1]
        after, before = (np.roll(np.arange(len(symbols)), step) for step in (-1, 1))

        def offers(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The piece and its score that each symbol makes with the next one."""
            pair = symbols[left] << 32 | symbols[after[left]]
            at = np.searchsorted(self.pairs, pair)
            return self.joined[at], np.where(self.pairs[at] == pair, self.pair_scores[at], NO_PIECE)

        joined, score = offers(np.arange(len(symbols)))
        rows = np.arange(len(words))
        while len(rows):
            left = rows * width + score.reshape(-1, width)[rows].argmax(1)  # the leftmost of equals
            found = score[left] != NO_PIECE
            rows, left = rows[found], left[found]
            right = after[left]
            symbols[left], symbols[right], score[right] = joined[left], GONE, NO_PIECE
            after[left] = after[right]
            before[after[left]] = left
            for changed in (left, before[left]):
                joined[changed], score[changed] = offers(changed)
        return table[:, :-1]

    def _merged(self, symbols: list[str], parts: dict) -> list[str]:
        """Symbols left after all merges of a word of any length, with a heap as agenda."""
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                pair = symbols[left] + symbols[right]
                if pair in self.scores:
                    heappush(agenda, (-self.scores[pair], left, pair))

        for left in before[1:]:
            offer(left, left + 1)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            # Merges since then may have used up or lengthened either symbol.
            if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != pair:
                continue
            if pair in self.unused:
                parts[pair] = symbols[left], symbols[right]
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [symbol for symbol in symbols if symbol]

    def _ids(self, symbol: str, parts: dict[str, tuple[str, str]]) -> list[int]:
        """A symbol's id, those of the parts of an unused piece, or those of its bytes."""
        if symbol in parts:
            return [i for part in parts[symbol] for i in self._ids(part, parts)]
        if symbol in self.ids:
            return [self.ids[symbol]]
        if self.bytes[0] == self.library.unk_id():  # the model has no pieces for bytes
            return [self.library.unk_id()]
        return [self.bytes[byte] for byte in symbol.encode()]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> MergeEncoder:
    """The encoder that a Python worker keeps from task to task, with the words it knows."""
    return MergeEncoder(model)


def encode(spark: SparkSession, model: bytes, text: Column) -> Column:
    """Ids of a text with the end id, and whether the library finds the same.

    A null text counts as an empty one, which has the end id only.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf(ENCODED)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(sent.value)
        for batch in batches:
            for texts in _parts(batch):
                own = list(encoder.encode(texts))
                theirs = encoder.library.encode_as_numpy(texts, add_eos=True, num_threads=1)
                agrees = pa.array(map(np.array_equal, own, theirs), pa.bool_())
                ends = np.cumsum([0, *map(len, own)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate([*own, np.zeros(0, np.int32)]))
                yield pa.StructArray.from_arrays([lists, agrees], ["ids", "agrees"])

    return encoded(F.coalesce(text, F.lit("")))


def _parts(batch: pa.Array) -> Iterator[list[str]]:
    """The texts of a batch in parts with a bounded number of characters, or one text."""
    start = chars = 0
    for i, size in enumerate(pc.utf8_length(batch).to_pylist()):
        if i > start and chars + size > BATCH_CHARS:
            yield batch[start:i].to_pylist()
            start, chars = i, 0
        chars += size
    yield batch[start:].to_pylist()


def decode(spark: SparkSession, model: bytes, ids: Column) -> Column:
    """The text of an array of ids; null for a null array."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = SentencePieceProcessor(model_proto=sent.value)
        for batch in batches:
            yield _decoded(library, batch)

    return decoded(ids)


def _decoded(library: SentencePieceProcessor, batch: pa.ListArray) -> pa.Array:
    """The texts of a batch; ids stay in arrays, as an Arrow scalar for each costs more than the decoding."""
    return pa.array((library.decode(row.values.to_numpy()) if row.is_valid else None for row in batch), pa.string())
