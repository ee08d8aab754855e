"""Secrets in texts, found with patterns and with a battery of randomness tests.

Everything is built from SQL functions, so a scan needs no Python on the executors
and no shuffle.

The patterns find assignments to names such as `password`, access keys and long
hexadecimal numbers.  Beside them, every long run of letters and digits is tested:
ordinary words and names use their alphabet unevenly, generated keys evenly.  A
run's alphabet is inferred, and chi-squared uniformity gives the probability of so
even a spread in ordinary text.  Words in a single case spread too evenly for that
over the small alphabets of base 32 and 36; there, the probability is that of so few
common letters, and base 64 takes the mean of both.  Runs and serial-correlation
tests must agree that the order is random.  Within a text, a false-discovery rate over all tested runs,
weighted by their length, decides which are reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daypanel.llm.columns import blocks, bound, running

ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
KINDS = ["assign", "access", "hex", "random"]
"""Kinds of spans, in the order in which those with the same start are listed."""

LEAST_RUN = 20
FALSE_DISCOVERY_RATE = 0.01
RANDOM_ORDER_Z = 3.0
UNIFORM_Z = 3.0

ALPHABETS = {
    "[0-9A-Fa-f]+": "0123456789ABCDEF",
    "([A-Z2-7]+|[a-z2-7]+)": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "([A-Z0-9]+|[a-z0-9]+)": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    ".+": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
"""Alphabet of each encoding by the pattern that a run of it matches: base 16, 32, 36, 64."""

TEXT_COINCIDENCE = 0.065
"""Chance that two letters of ordinary text are the same."""

HEX_TEXT_COINCIDENCE = 0.26
"""The same for text of the letters A to F only."""

COMMON = "ETAOINSRHLDCU+/"
"""Letters that ordinary words mostly consist of, and the signs that join words."""

COMMON_SHARE = 0.80
"""Share of them in ordinary long words and names."""

SPAN = "struct<start:int,kind:int,end:int>"


def _later(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def find_spans(text: Column) -> Column:
    """Array of structs (start, kind, end), ordered by start, then kind.

    `kind` is an index into KINDS; places count code points from 0, with the end
    exclusive.  A null and an empty text have no spans.  Spans of different kinds
    may overlap, but a random run never overlaps a span of a pattern.
    """
    text = F.coalesce(text, F.lit(""))
    assign = _matches(text, ASSIGN, 0, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 12)
    access = _matches(text, "AKIA[A-Z0-9]{14,}", 1)
    hexes = _matches(text, "[0-9a-f]{16,}", 2)
    return bound(
        F.concat(assign, access, hexes),
        lambda base: F.array_sort(F.concat(base, _random_runs(text, base))),
    )


def span_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
        ),
        ",",
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every stretch of overlapping spans replaced by the mark.

    `spans` is a column of an earlier step: both expressions in one are too deep for
    Spark's analysis.
    """

    def kept(spans: Column) -> Column:
        """The stretches between the marks, without the last one."""
        reached = running(F.transform(spans, lambda s: s["end"]), _later)
        gaps = F.zip_with(spans, reached, lambda s, at: F.struct(at.alias("start"), s["start"].alias("end")))
        # Finding a place in a text takes time with its distance from the start.  So
        # neighbouring stretches are first cut out together, and then one by one.
        return F.flatten(
            F.transform(blocks(F.filter(gaps, lambda gap: gap["start"] <= gap["end"])), lambda part: _cut(text, part))
        )

    def cut(spans: Column) -> Column:
        last = F.aggregate(spans, F.lit(0), lambda end, s: F.greatest(end, s["end"]))
        rest = F.substring(text, last + 1, F.length(text))
        return F.when(F.size(spans) > 0, F.concat(F.array_join(kept(spans), mark), F.lit(mark), rest)).otherwise(text)

    return bound(spans, cut)


def _cut(text: Column, stretches: Column) -> Column:
    """The texts of stretches (start, end) that follow each other."""
    first = F.get(stretches, F.lit(0))["start"]
    whole = F.substring(text, first + 1, F.element_at(stretches, -1)["end"] - first)
    return bound(
        F.struct(whole.alias("text"), first.alias("start")),
        lambda part: F.transform(
            stretches, lambda s: F.substring(part["text"], s["start"] - part["start"] + 1, s["end"] - s["start"])
        ),
    )


def _located(text: Column, pattern: str) -> Column:
    """Start, end and text of a pattern's matches from left to right."""

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        pieces = F.zip_with(gaps, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

        def moved(pieces: Column) -> Column:
            before = running(F.transform(pieces, lambda p: p["gap"] + F.length(p["match"])), lambda a, b: a + b)
            return F.zip_with(
                pieces,
                before,
                lambda p, at: F.struct(
                    (at + p["gap"]).alias("start"),
                    (at + p["gap"] + F.length(p["match"])).alias("end"),
                    p["match"].alias("match"),
                ),
            )

        return F.when(F.size(found) > 0, bound(pieces, moved)).otherwise(
            F.array().cast("array<struct<start:int,end:int,match:string>>")
        )

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _span(found: Column, kind: int) -> Column:
    return F.struct(found["start"].alias("start"), F.lit(kind).alias("kind"), found["end"].alias("end"))


def _matches(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Spans of a pattern's matches from left to right, without those that fail `keep`."""
    found = _located(text, pattern)
    found = F.filter(found, lambda m: keep(m["match"])) if keep else found
    return F.transform(found, lambda m: _span(m, kind))


def _random_runs(text: Column, base: Column) -> Column:
    """Spans of long runs that pass as random and overlap no span in `base`."""

    def free(runs: Column) -> Column:
        """Runs that begin after the farthest end of all base spans that start before their end."""
        event = lambda at, order, end, run: F.struct(
            at.alias("at"), F.lit(order).alias("order"), end.alias("end"), run.alias("run")
        )
        ends = F.transform(runs, lambda r, i: event(r["end"], 0, F.lit(0), i))
        starts = F.transform(base, lambda b: event(b["start"], 1, b["end"], F.lit(-1)))

        def apart(events: Column) -> Column:
            reached = running(F.transform(events, lambda e: e["end"]), _later)
            judged = F.zip_with(events, reached, lambda e, end: F.struct(F.get(runs, e["run"]).alias("run"), end.alias("end")))
            alone = F.filter(judged, lambda j: j["run"].isNotNull() & (j["end"] <= j["run"]["start"]))
            return F.transform(alone, lambda j: j["run"])

        return F.when(F.size(base) > 0, bound(F.array_sort(F.concat(ends, starts)), apart)).otherwise(runs)

    def tested(runs: Column) -> Column:
        judged = F.transform(
            free(runs), lambda r: F.struct(_chance_in_text(r["match"]).alias("p"), _span(r, 3).alias("span"))
        )
        return F.when(F.size(runs) > 0, bound(judged, _discoveries)).otherwise(F.array().cast(f"array<{SPAN}>"))

    return bound(_located(text, f"[A-Za-z0-9+/_-]{{{LEAST_RUN},}}"), tested)


def _discoveries(judged: Column) -> Column:
    """Spans accepted by the step-up rule, where long runs get a larger share of the errors."""
    count = F.size(judged)
    length = lambda j: j["span"]["end"] - j["span"]["start"]
    weighted = bound(
        F.aggregate(judged, F.lit(0), lambda n, j: n + length(j)),
        lambda total: F.array_sort(
            F.transform(
                judged,
                lambda j: F.struct((j["p"] * total / (count * length(j))).alias("p"), j["span"].alias("span")),
            )
        ),
    )

    def accepted(ranked: Column) -> Column:
        passed = F.transform(
            ranked,
            lambda r, i: F.when(r["p"] <= (i + 1) * FALSE_DISCOVERY_RATE / count, i + 1).otherwise(0),
        )
        last = F.coalesce(F.array_max(passed), F.lit(0))
        return F.transform(F.slice(ranked, F.lit(1), last), lambda r: r["span"])

    return bound(weighted, accepted)


def _chance_in_text(run: Column) -> Column:
    """Chance that ordinary text uses its alphabet so evenly; 1 if the order isn't random."""
    plain = F.translate(run, "-_", "+/")
    choice = None
    for pattern, alphabet in ALPHABETS.items():
        fits = plain.rlike(f"^{pattern}$")
        choice = (
            F.when(fits, F.lit(alphabet)) if choice is None else choice.when(fits, F.lit(alphabet))
        )

    def measured(alphabet: Column) -> Column:
        known = F.when(F.length(alphabet) < 64, F.upper(plain)).otherwise(plain)
        places = F.transform(F.split(known, ""), lambda c: F.instr(alphabet, c).cast("double"))
        return bound(
            F.struct(
                places.alias("at"),
                F.length(alphabet).cast("double").alias("size"),
                F.length(F.translate(F.upper(plain), COMMON, "")).alias("seldom"),
            ),
            _tests,
        )

    return bound(choice, measured)


def _tests(run: Column) -> Column:
    at, size = run["at"], run["size"]
    n = F.size(at).cast("double")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    counts = F.transform(
        F.array_distinct(at), lambda v: F.pow(F.size(F.filter(at, lambda w: w == v)), F.lit(2))
    )
    chi = size / n * total(counts) - n
    coincidence = F.when(size == 16, HEX_TEXT_COINCIDENCE).otherwise(TEXT_COINCIDENCE)
    excess = (n - 1) * (size * coincidence - 1)
    z_even = (chi - (size - 1 + excess)) / F.sqrt(2 * (size - 1) + 4 * excess)
    z_common = (n * (1 - COMMON_SHARE) - run["seldom"]) / F.sqrt(n * COMMON_SHARE * (1 - COMMON_SHARE))
    one_case = size.isin(32.0, 36.0)
    z_text = F.when(size == 16, z_even).when(one_case, z_common).otherwise((z_even + z_common) / 2)
    uneven = one_case & (chi > size - 1 + UNIFORM_Z * F.sqrt(2 * (size - 1)))
    after = F.slice(at, F.lit(2), F.size(at) - 1)
    before = F.slice(at, F.lit(1), F.size(at) - 1)
    half = lambda x: x > size / 2
    turns = total(
        F.zip_with(before, after, lambda a, b: F.when(half(a) != half(b), 1.0).otherwise(0.0))
    )
    z_runs = (turns - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    mean = (size + 1) / 2
    variance = (size * size - 1) / 12
    products = total(F.zip_with(before, after, lambda a, b: (a - mean) * (b - mean)))
    z_serial = products / (variance * F.sqrt(n - 1))
    ordered = (F.abs(z_runs) > RANDOM_ORDER_Z) | (F.abs(z_serial) > RANDOM_ORDER_Z)
    return F.when(ordered | uneven, 1.0).otherwise(1 / (1 + F.exp(-1.702 * z_text)))
