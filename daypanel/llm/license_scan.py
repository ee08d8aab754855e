"""Licences of texts, recognised by their sentences.

Each known licence sentence has an identifier.  A text's sentences are normalised and
searched for the known ones, wherever punctuation cuts them, and the sequence of
identifiers is matched against ordered rules: the longest rule that fits at a place
wins, so a whole licence beats a mention of it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

GNU = {
    "GPL": ("gnu general public license", ["2.0", "3.0"]),
    "LGPL": ("gnu lesser general public license", ["2.1", "3.0"]),
    "AGPL": ("gnu affero general public license", ["3.0"]),
}
"""Full name and versions of the GNU licences by their short name."""


CREATIVE_COMMONS = {
    "by": ["attribution"],
    "by sa": ["attribution sharealike"],
    "by nd": ["attribution noderivatives", "attribution noderivs"],
    "by nc": ["attribution noncommercial"],
    "by nc sa": ["attribution noncommercial sharealike"],
    "by nc nd": ["attribution noncommercial noderivatives", "attribution noncommercial noderivs"],
}
LATER = ["or later", "or any later version", "or at your option any later version"]


def _gnu_titles() -> dict[str, list[str]]:
    found = {}
    for short, (full, versions) in GNU.items():
        for version in versions:
            spaced = version.replace(".", " ")
            titles = [
                title
                for n in dict.fromkeys([spaced.removesuffix(" 0"), spaced])
                for name in (full, short.lower(), f"gnu {short.lower()}")
                for title in (
                    *(f"{name}{between}{n}" for between in (" version ", " v", " v ", "v", " ")),
                    f"version {n} of the {name}",
                )
            ]
            found[f"{short}-{version}"] = titles
            found[f"{short}-{version}-or-later"] = [f"{title} {later}" for title in titles for later in LATER]
    return found


def _creative_commons_titles() -> dict[str, list[str]]:
    starts = ["creative commons", "creative commons legal code"]
    return {
        f"CC-{kind.upper().replace(' ', '-')}-{n}.0": [
            f"cc {kind} {n} 0",
            f"creativecommons org licenses {kind} {n} 0",
            *(f"{start} {name} {n} 0" for start in starts for name in names),
        ]
        for kind, names in CREATIVE_COMMONS.items()
        for n in (2, 3, 4)
    }


CLEAR_TITLES = {
    "MIT": ["mit license"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache 2 0 license"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v 2 0"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "ISC": ["isc license"],
    "Unlicense": ["the unlicense"],
    "EPL-1.0": ["eclipse public license 1 0", "eclipse public license v 1 0", "eclipse public license version 1 0"],
    "EPL-2.0": ["eclipse public license 2 0", "eclipse public license v 2 0", "eclipse public license version 2 0"],
    "OFL-1.1": ["sil open font license", "open font license 1 1", "open font license version 1 1"],
    "CC0-1.0": ["cc0 1 0", "creative commons zero v1 0", "creativecommons org publicdomain zero 1 0"],
} | _gnu_titles() | _creative_commons_titles()
"""Normalised names that mean the licence wherever they stand, by its SPDX identifier."""

TITLES = CLEAR_TITLES | {
    licence: CLEAR_TITLES[licence] + more
    for licence, more in {
        "MIT": ["mit"],
        "Apache-2.0": ["apache 2 0", "apache 2"],
        "MPL-2.0": ["mpl 2 0"],
        "BSD-2-Clause": ["bsd 2 clause"],
        "BSD-3-Clause": ["bsd 3 clause"],
        "ISC": ["isc"],
        "Unlicense": ["unlicense"],
    }.items()
}
"""All names, with those that mean the licence only after words such as `licensed under`."""

LEAD = (
    r"(?:spdx license identifier"
    r"|(?:licensed|released|distributed|available|published|provided) under(?: the terms of)?)(?: the| an?)?"
)
"""Words after which every title names a licence, even one as short as MIT."""

SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies "
    "or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice and this permission notice "
    "appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with "
    "the distribution.",
    "bsd-names": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-use": "you may not use this file except in compliance with the License.",
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-domain": "This is free and unencumbered software released into the public domain.",
    "apache-definition": '"License" shall mean the terms and conditions for use, reproduction, and distribution '
    "as defined by Sections 1 through 9 of this document.",
    "apache-grant": "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, "
    "royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of",
    "mpl-grant": "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license:",
    "mpl-secondary": '"Secondary License" means either the GNU General Public License, Version 2.0, the GNU '
    "Lesser General Public License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any "
    "later versions of those licenses.",
    "gpl-2-run": "The act of running the Program is not restricted, and the output from the Program is covered "
    "only if its contents constitute a work based on the Program",
    "gpl-2-modify": "You may modify your copy or copies of the Program or any portion of it, thus forming a work "
    "based on the Program",
    "gpl-3-preamble": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "gpl-3-affero": "combine any covered work with a work licensed under version 3 of the GNU Affero General "
    "Public License into a single combined work",
    "agpl-3-preamble": "The GNU Affero General Public License is a free, copyleft license for software and other "
    "kinds of works, specifically designed to ensure cooperation with the community",
    "agpl-3-network": "your modified version must prominently offer all users interacting with it remotely "
    "through a computer network",
    "agpl-3-source": "Corresponding Source for any work covered by version 3 of the GNU General Public License",
    "agpl-3-gpl": "combine any covered work with a work licensed under version 3 of the GNU General Public "
    "License into a single combined work",
    "agpl-3-governed": "will remain governed by version 3 of the GNU General Public License",
    "lgpl-2-run": "The act of running a program using the Library is not restricted",
    "lgpl-2-modify": "You may modify your copy or copies of the Library or any portion of it, thus forming a work "
    "based on the Library",
    "lgpl-2-convert": "so that they refer to the ordinary GNU General Public License, version 2, instead of to this License.",
    "lgpl-3-terms": "incorporates the terms and conditions of version 3 of the GNU General Public License, "
    "supplemented by the additional permissions listed below.",
    "lgpl-3-definition": 'and the "GNU GPL" refers to version 3 of the GNU General Public License.',
    "cc0-waiver": "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, "
    "and surrenders all of Affirmer's Copyright and Related Rights",
    "cc-by": "produce, reproduce, and Share Adapted Material.",
    "cc-nd": "produce and reproduce, but not Share, Adapted Material.",
    "cc-nc": "produce, reproduce, and Share Adapted Material for NonCommercial purposes only.",
    "cc-nc-nd": "produce and reproduce, but not Share, Adapted Material for NonCommercial purposes only.",
    "cc-sa": "if You Share Adapted Material You produce, the following conditions also apply.",
    "gnu-example": "a pointer to where the full notice is found.",
} | {
    f"{start}:{short}-{version}": f"{full} as published by the Free Software Foundation, {before}version "
    f"{version.removesuffix('.0')} of the License{after}"
    for short, (full, versions) in GNU.items()
    for version in versions
    for start, before, after in (("only", "", ""), ("later", "either ", ", or (at your option) any later version."))
}
"""Sentences of licence texts by identifier."""

RULES = (
    [
        ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
        ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
        ("MIT", ["mit-grant", "mit-notice"]),
        ("Apache-2.0", ["name:Apache-2.0", "apache-use"]),
        ("CC-BY-SA-4.0", ["cc-by", "cc-sa"]),
        ("CC-BY-NC-SA-4.0", ["cc-nc", "cc-sa"]),
    ]
    + [(f"{gnu}-{v}", ["gnu-example", f"later:{gnu}-{v}"]) for gnu, (_, versions) in GNU.items() for v in versions]
    + [
        (licence, [sentence])
        for licence, sentences in {
            "ISC": ["isc-grant"],
            "Unlicense": ["unlicense-domain"],
            "Apache-2.0": ["apache-definition", "apache-grant"],
            "MPL-2.0": ["mpl-form", "mpl-grant", "mpl-secondary"],
            "GPL-2.0": ["gpl-2-run", "gpl-2-modify"],
            "GPL-3.0": ["gpl-3-preamble", "gpl-3-affero"],
            "AGPL-3.0": ["agpl-3-preamble", "agpl-3-network", "agpl-3-source", "agpl-3-gpl", "agpl-3-governed"],
            "LGPL-2.1": ["lgpl-2-run", "lgpl-2-modify", "lgpl-2-convert"],
            "LGPL-3.0": ["lgpl-3-terms", "lgpl-3-definition"],
            "CC0-1.0": ["cc0-waiver"],
            "CC-BY-4.0": ["cc-by"],
            "CC-BY-ND-4.0": ["cc-nd"],
            "CC-BY-NC-4.0": ["cc-nc"],
            "CC-BY-NC-ND-4.0": ["cc-nc-nd"],
        }.items()
        for sentence in sentences
    ]
    + [(f"{gnu}-{v}", [f"only:{gnu}-{v}"]) for gnu, (_, versions) in GNU.items() for v in versions]
    + [(f"{gnu}-{v}-or-later", [f"later:{gnu}-{v}"]) for gnu, (_, versions) in GNU.items() for v in versions]
    + [(name, [f"name:{name}"]) for name in TITLES]
)
"""Licence and its sequence of sentences; of two rules that fit, the earlier one counts."""

MOST_BETWEEN = 3
"""Other sentences that may lie between two of a rule."""

MOST_BEFORE_SHARING = 80
"""The same before `cc-sa`, which stands in a later section than the grant."""

_BREAK = re.compile(r"(?<=[.:;!?])\s+|\n\s*\n")
_OTHER = re.compile(r"[^a-z0-9]+")
_PLUS = re.compile(r"\+(?<=[0-9]\+)")


def normalised(sentence: str) -> str:
    """Lower-case letters and digits with single spaces between the words."""
    return _OTHER.sub(" ", sentence.lower()).strip().replace("licence", "license")


def _any_of(phrases: Iterable[str]) -> str:
    """Pattern of the longest phrase that fits, sorted by first word to fail early."""
    rests = defaultdict(list)
    for phrase in sorted(phrases, key=len, reverse=True):
        first, _, rest = phrase.partition(" ")
        rests[first].append(rest and f" {rest}")
    return "|".join(rf"{first}(?:{'|'.join(rest)})\b" for first, rest in rests.items())


NAMES = {normalised(title): f"name:{licence}" for licence, titles in TITLES.items() for title in [licence, *titles]}
KNOWN = {normalised(text): name for name, text in SENTENCES.items()} | {
    normalised(title): f"name:{licence}" for licence, titles in CLEAR_TITLES.items() for title in titles
}

def _across_breaks(pattern: str) -> re.Pattern:
    """The pattern with sentence breaks allowed for blanks, but not before the number of a list item."""
    return re.compile(re.sub(r"(?<= v) | (?!\d)", r"[ \\n]", pattern))


_TITLE = rf"(?:{_any_of(NAMES)})(?! (?:press|opencourseware)\b)"
_LISTED = rf"{LEAD} (?:{_TITLE})(?: (?:and|or|and or)(?: the)? (?:{_TITLE}))*"
_FIND_TITLE = re.compile(rf"\b(?:{_TITLE})")
_FIND = _across_breaks(rf"\b(?:(?P<denied>not (?:{_LISTED}))|(?P<names>{_LISTED})|{_any_of(KNOWN)})")
_TAGGED = re.compile(r"SPDX-License-Identifier:[ \t(]*+((?:[A-Za-z0-9.+-]+[ \t()]*+)+)")


def sentence_ids(text: str) -> list[tuple[int, int, str]]:
    """Numbers of the first and last sentence that each known one touches, and its
    identifier, in the order of the text.  Line breaks within a sentence count as blanks.
    """
    text = _PLUS.sub(" or later ", text)  # as in GPLv3+
    plain = "\n".join(map(normalised, _BREAK.split(text)))
    found, number, at = [], 0, 0
    for match in _FIND.finditer(plain):
        first = number + plain.count("\n", at, match.start())
        number, at = first + match[0].count("\n"), match.end()
        if match["denied"]:
            continue
        words = match[0].replace("\n", " ")
        names = [NAMES[title] for title in _FIND_TITLE.findall(words)] if match["names"] else [KNOWN[words]]
        found += [(first, number, name) for name in names]
    return found


def licences(text: str | None) -> list[str]:
    """Licences in the order in which they appear, each once; none for a null.

    After an SPDX tag every identifier counts; those without a name here come last.
    """
    ids = sentence_ids(text or "")
    found: dict[str, None] = {}
    at = 0
    while at < len(ids):
        for licence, sentences in RULES:
            part = ids[at : at + len(sentences)]
            most = MOST_BEFORE_SHARING if sentences[-1] == "cc-sa" else MOST_BETWEEN
            close = all(b[0] - a[1] <= most + 1 for a, b in zip(part, part[1:], strict=False))
            if [name for *_, name in part] == sentences and close:
                found[licence] = None
                at += len(sentences) - 1
                break
        at += 1
    for tagged in _TAGGED.findall(text or ""):
        for licence in re.split(r"[ \t()]+(?:AND|OR)[ \t()]+", tagged):
            licence = (licence.strip("( )\t").split() or [""])[0].rstrip(")")
            if re.search(r"[0-9]|-", licence) and not _FIND_TITLE.match(normalised(licence)):
                found[licence] = None
    return list(found)


def scan(text: Column) -> Column:
    """Array of the licences of a text; empty if it has none or is null."""

    @F.pandas_udf("array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([licences(text) for text in texts], dtype=object)

    return find(text)
