"""Stretches of a text in which the same few words repeat over and over.

A run is a stretch of words with a smallest period q (words q apart are equal) that no
neighbouring word extends; it counts if it is long and holds its period three times.

Runs are found on a grammar of the texts (Re-Pair): pairs of neighbouring symbols that
occur often are replaced by new symbols, until a text is a single one.  Each run lies
across the middle of the smallest symbol that holds it whole.  So every symbol is
searched once, at its middle, and what is found there holds wherever the symbol stands;
at the end, pieces of longer runs are merged into them.

All texts of a batch share a grammar, whose rounds replace many pairs at once.  A text in
which no stretch of WINDOW words comes twice holds no run and is left out of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from daypanel.llm.words import spaced_hashes, word_hashes

LEAST_WORDS = 24
LEAST_PERIODS = 3

SEED = 4
"""Words that any such run repeats on one side of a place inside it, one period apart."""

WINDOW = 16
"""Words in a row that any run holds twice, one period apart: two thirds of LEAST_WORDS."""

BATCH_WORDS = 1_000_000
"""Words searched at a time, to bound the memory; a longer text is searched by itself."""

BATCH_TESTS = 4_000_000

PRIMES = (2_147_483_629, 2_147_483_587)
"""Moduli of the two hashes that tell whether stretches of words are equal."""

FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


class Stretches:
    """Compares stretches of numbered words by hashes of their prefixes."""

    def __init__(self, words: np.ndarray):
        draw = np.random.default_rng(7)
        self.tables = []
        for prime in PRIMES:
            base = int(draw.integers(1 << 20, prime))
            powers = np.ones(len(words) + 1, np.int64)
            done = 1
            while done < len(powers):  # powers of the base, twice as many each time
                part = powers[: min(done, len(powers) - done)]
                powers[done : done + len(part)] = part * pow(base, done, prime) % prime
                done += len(part)
            values = draw.integers(1, prime, int(words.max(initial=0)) + 1)[words]
            sums = np.concatenate([[0], np.cumsum(values * powers[:-1] % prime) % prime])
            self.tables.append((prime, powers, sums))

    def equal(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from `at` on equal those `shift` further, for `length` words."""
        out = np.ones(len(at), bool)
        for prime, powers, sums in self.tables:
            first = (sums[at + length] - sums[at]) % prime
            second = (sums[at + shift + length] - sums[at + shift]) % prime
            out &= first * powers[shift] % prime == second
        return out

    def extended(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """The greatest `length`, up to `most`, for which these words are equal.

        With `back`, the words before `at` are compared, from right to left.
        """
        length = np.zeros(len(at), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            longer = length + step
            fits = np.flatnonzero(longer <= most)
            start = at[fits] - longer[fits] if back else at[fits] + length[fits]
            same = self.equal(start, shift[fits], np.full(len(fits), step))
            length[fits[same]] += step
        return length


def find_runs(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run, by start, then period.

    `words` numbers the words of one or more texts in a row, `texts` says which text
    each word belongs to.
    """
    if len(words) < LEAST_WORDS:
        return (np.zeros(0, np.int64),) * 3
    finder = _Crossings(words)
    symbols = words
    start, size = np.arange(len(words)), np.ones(len(words), np.int64)
    found, frequent = [], True
    known = int(words.max()) + 1
    while True:
        near = np.flatnonzero(texts[1:] == texts[:-1])
        if not len(near):
            break
        pairs, number, count = np.unique(
            symbols[near] * known + symbols[near + 1], return_inverse=True, return_counts=True
        )
        if frequent:
            chosen = _best_pairs(near, number, count)
            # The rest hardly repeats and is paired off as it stands.
            frequent = len(chosen) * 50 > len(near)
        if not frequent:
            chosen = _every_other(near)
        left, number = near[chosen], number[chosen]
        new, one, number = np.unique(number, return_index=True, return_inverse=True)
        right = left + 1
        inside = finder.runs(start[left[one]], start[right[one]], start[right[one]] + size[right[one]])
        found.append(_translated(inside, start[left], start[left[one]], number))
        symbols = symbols.copy()
        symbols[left] = known + number
        size[left] += size[right]
        known += len(new)
        rest = np.ones(len(symbols), bool)
        rest[right] = False
        symbols, texts, start, size = symbols[rest], texts[rest], start[rest], size[rest]
    return _maximal(*map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def _every_other(near: np.ndarray) -> np.ndarray:
    """Indexes of pairs that don't overlap: every second one of each row of neighbours."""
    first = np.flatnonzero(np.diff(near, prepend=-2) != 1)
    place = np.arange(len(near)) - np.repeat(first, np.diff(first, append=len(near)))
    return np.flatnonzero(place % 2 == 0)


def _best_pairs(near: np.ndarray, number: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Indexes of the repeated pairs that are more frequent than those overlapping them."""
    rank = np.where(count > 1, count * len(count) + np.arange(len(count)), 0)[number]
    # In a row of one symbol, the same pair overlaps itself; such pairs go together.
    first = np.flatnonzero((np.diff(near, prepend=-2) != 1) | (np.diff(rank, prepend=-1) != 0))
    length = np.diff(first, append=len(near))
    joined = np.concatenate([[False], np.diff(near)[first[1:] - 1] == 1, [False]])
    ranks = np.concatenate([[0], rank[first], [0]])
    best = (ranks[1:-1] > 0) & ~(joined[:-1] & (ranks[:-2] > ranks[1:-1]))
    best &= ~(joined[1:] & (ranks[2:] > ranks[1:-1]))
    place = np.arange(len(near)) - np.repeat(first, length)
    return np.flatnonzero(np.repeat(best, length) & (place % 2 == 0))


def _translated(inside, starts: np.ndarray, origin: np.ndarray, number: np.ndarray):
    """The runs inside symbols, at every place where the symbols stand."""
    symbol, start, end, period = inside
    if not len(symbol):
        return start, end, period
    order = np.argsort(number, kind="stable")
    first = np.searchsorted(number[order], symbol, "left")
    times = np.searchsorted(number[order], symbol, "right") - first
    run, place = _expanded(times)
    moved = starts[order[first[run] + place]] - origin[symbol[run]]
    return start[run] + moved, end[run] + moved, period[run]


def _expanded(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as `times` says, with a number from 0 for each repeat."""
    index = np.repeat(np.arange(len(times)), times)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(times) - times, times)


def _maximal(start: np.ndarray, end: np.ndarray, period: np.ndarray):
    """Runs that are no part of a longer one with the same period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    span = int(end.max(initial=0)) + 1
    reached = np.maximum.accumulate(period * span + end)  # the farthest end so far, by period
    new = np.concatenate([[True], period[1:] * span + end[1:] > reached[:-1]])[: len(start)]
    order = np.flatnonzero(new)[np.lexsort((period[new], start[new]))]
    return start[order], end[order], period[order]


class _Crossings:
    """Finds the runs that cross the middle of a symbol."""

    def __init__(self, words: np.ndarray):
        self.stretches = Stretches(words)
        seeds = words
        for width in (1, 2):  # number the windows of two, then of four words
            seeds = np.unique(seeds[:-width] * (int(seeds.max()) + 1) + seeds[width:], return_inverse=True)[1]
        self.seeds = seeds
        self.reach = len(words) + 1
        self.places = np.sort(seeds * self.reach + np.arange(len(seeds)))

    def _before(self, seed: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Number of listed places before the given one, in the order of seeds."""
        return np.searchsorted(self.places, seed * self.reach + place)

    def runs(self, lo: np.ndarray, mid: np.ndarray, hi: np.ndarray):
        """Symbol, start, end and period of the runs across each middle, within the symbol."""
        symbol = np.flatnonzero(hi - lo >= LEAST_WORDS)
        longest = (hi - lo) // LEAST_PERIODS
        out = []
        # A run repeats the seed right after the middle one period later, or the seed
        # right before the middle one period earlier.
        for side in (1, -1):
            some = symbol[(hi[symbol] - mid[symbol] if side > 0 else mid[symbol] - lo[symbol]) >= LEAST_WORDS // 2]
            at = mid[some] if side > 0 else mid[some] - SEED
            seed, place = self.seeds[at], self._before(self.seeds[at], at)
            if side > 0:
                first = place + 1
                last = self._before(seed, np.minimum(at + longest[some], hi[some] - SEED) + 1)
            else:
                first = self._before(seed, np.maximum(at - longest[some], lo[some]))
                last = place
            times = np.maximum(last - first, 0)
            cuts = np.flatnonzero(np.diff(np.cumsum(times) // BATCH_TESTS, prepend=0)) + 1
            for part in np.split(np.arange(len(some)), cuts):
                index, number = _expanded(times[part])
                index = part[index]
                period = np.abs(self.places[first[index] + number] % self.reach - at[index])
                out.append(self._tested(some[index], side, period, lo, mid, hi))
        symbol, start, end, period = map(np.concatenate, zip(*out))
        # Multiples of a run's period give the same stretch: the smallest counts.
        order = np.lexsort((period, end, start, symbol))
        symbol, start, end, period = symbol[order], start[order], end[order], period[order]
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(symbol) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0)
        return symbol[new], start[new], end[new], period[new]

    def _tested(self, symbol, side, period, lo, mid, hi):
        """Those periods that make a run, with its extent."""
        lo, mid, hi = lo[symbol], mid[symbol], hi[symbol]
        need = np.maximum(LEAST_WORDS // 2 - period, (period + 1) // 2)
        at = mid if side > 0 else mid - period - need
        fits = np.flatnonzero((at >= lo) & (at + period + need <= hi))
        fits = fits[self.stretches.equal(at[fits], period[fits], need[fits])]
        at, period, lo, hi, symbol = at[fits], period[fits], lo[fits], hi[fits], symbol[fits]
        end = at + period + self.stretches.extended(at, period, hi - at - period)
        start = at - self.stretches.extended(at, period, at - lo, back=True)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        return symbol[long], start[long], end[long], period[long]


def may_repeat(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which words belong to a text that holds some stretch of WINDOW words twice.

    `texts` numbers the text of each word, in ascending order.  Stretches are told apart
    by hashes, so a few texts without such a stretch may be among them.
    """
    width = 1
    while width < WINDOW:
        hashes = spaced_hashes(hashes, (0, width))
        width *= 2
    first, last = texts[: len(hashes)], texts[len(texts) - len(hashes) :]
    # The text in the upper half, so that its stretches are neighbours once sorted.
    places = np.sort(((first.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))[first == last])
    found = np.zeros(int(texts.max(initial=0)) + 1, bool)
    found[places[1:][places[1:] == places[:-1]] >> np.uint64(32)] = True
    return found[texts]


def _search(texts: list[list[bytes]]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Runs (start, length, period) of each text, and its words without the repeats."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)), sizes)
    hashes = word_hashes([word for words in texts for word in words])
    searched = np.flatnonzero(may_repeat(hashes, owner))
    numbers = np.unique(hashes[searched], return_inverse=True)[1]
    del hashes  # the search needs the memory
    start, end, period = find_runs(numbers, owner[searched])
    start, end = searched[start], searched[end - 1] + 1
    dropped = np.zeros(len(owner) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, end, -1)
    kept = np.cumsum(dropped[:-1]) == 0
    first = np.concatenate([[0], np.cumsum(sizes)])
    bounds = np.searchsorted(start, first)
    for i, words in enumerate(texts):
        runs = []
        if bounds[i] < bounds[i + 1]:
            own = slice(bounds[i], bounds[i + 1])
            found = np.stack([start[own] - first[i], end[own] - start[own], period[own]], axis=1)
            runs = list(map(tuple, found.tolist()))
            words = [words[k] for k in np.flatnonzero(kept[first[i] : first[i + 1]])]
        yield runs, b" ".join(words).decode()


def repeats(text: Column) -> Column:
    """Runs of a text, and the text without their repeats (words joined by one space).

    Words are separated by ASCII white space and numbered from 0.  Each run is kept up
    to the end of its first period.  A null text counts as an empty one: no runs and an
    empty text.
    """

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, held, count = [], [], 0
            for value in batch:
                words = (value or "").encode().split()
                if held and count + len(words) > BATCH_WORDS:
                    out += _search(held)
                    held, count = [], 0
                held.append(words)
                count += len(words)
            out += _search(held)
            yield pd.DataFrame(out, columns=["runs", "collapsed"])

    return found.asNondeterministic()(text)  # so that later steps do not repeat it
