"""License notices found by winnowed fingerprints and banded alignment.

Each template's word trigrams are hashed and winnowed into an inverted index.
A text's trigrams that hit the index name candidate templates and places; a
banded alignment of template and text there gives the matched share and span.
Words that name a license, its variant or its version must match exactly.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.common import read_table, with_text_columns

# Notices that declare a license, and the openings of full license texts.  A license may have several wordings.
NOTICES: dict[str, str | list[str]] = {
    "All-rights-reserved": "All rights reserved",
    "Apache-1.1": "Licensed under the Apache Software License, Version 1.1",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "ISC": "Released under the ISC License",
    "BSD": "Released under the BSD License",
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "CC0-1.0": ["Licensed under CC0 1.0", "To the extent possible under law, the author has waived all copyright and "
                "related or neighboring rights to this work"],
    "EPL-1.0": "Made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0": "Made available under the terms of the Eclipse Public License 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                "is hereby granted",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met",
}
for short, kind, versions in (("GPL", "General", "1.0 2.0 3.0"), ("LGPL", "Library General", "2.0"),
                              ("LGPL", "Lesser General", "2.1 3.0"), ("AGPL", "Affero General", "3.0")):
    NOTICES |= {f"{short}-{v}": [
        f"This work is licensed under the GNU {kind} Public License, version {v}",
        f"under the terms of the GNU {kind} Public License as published by the Free Software Foundation, either version "
        f"{v} of the License", f"Licensed under the {short} {v}", f"Licensed under the {short}v{v[0]}"]
        for v in versions.split()}
for short, kinds in {"BY": ["Attribution"], "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
                     "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
                     "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
                     "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"],
                     "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"]}.items():
    NOTICES |= {f"CC-{short}-{v}": [f"Licensed under CC {short} {v}", *(
        f"This work is licensed under a Creative Commons {kind} {v} International License" for kind in kinds)]
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0")}
TOKEN = re.compile(r"[^\W_]+(?:\.\d+)*")
VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")
# Words that tell licenses and their variants apart; so does every word with a digit.
TELLING = set("apache mit isc bsd boost eclipse mozilla gpl lgpl agpl lesser library affero cc by nc sa nd sharealike alike "
              "noncommercial commercial noderivatives noderivs derivative derivatives".split())
GRAM = 3
WINDOW = 3


def plain(token: str) -> str:
    """A token in lower case; versions without a leading v and closing zeros, so that v3 is 3.0."""
    token = token.lower()
    version = VERSION.fullmatch(token) if token[-1].isdigit() else None
    return version[1] if version else token


def telling(words: list[str]) -> list[str]:
    return [w for w in words if w in TELLING or any(map(str.isdigit, w))]


def winnow(hashes: list[int], window: int = WINDOW) -> set[int]:
    """Positions of the least hash of every window (the last one on ties)."""
    if len(hashes) <= window:
        return {min(range(len(hashes)), key=lambda i: (hashes[i], -i))} if hashes else set()
    return {min(range(s, s + window), key=lambda i: (hashes[i], -i)) for s in range(len(hashes) - window + 1)}


def gram_hashes(words: list[str]) -> list[int]:
    return [zlib.crc32(" ".join(words[i:i + GRAM]).encode("utf-8", "replace")) for i in range(len(words) - GRAM + 1)]


def align(template: list[str], words: list[str], shift: int, band: int) -> list[int]:
    """Positions in ``words`` matched by a longest common subsequence with the
    template in which template word i only meets words i + shift +- band."""
    width, lengths = 2 * band + 1, [[0] * (2 * band + 3) for _ in range(len(template) + 1)]
    for i in range(len(template) - 1, -1, -1):
        for k in range(width - 1, -1, -1):
            j = i + shift + k - band
            same = 0 <= j < len(words) and words[j] == template[i]
            lengths[i][k] = max(lengths[i + 1][k] + 1 if same else 0, lengths[i][k + 1],
                                lengths[i + 1][k - 1] if k else 0)
    found, i, k = [], 0, 0
    while i < len(template) and k < width and lengths[i][k]:
        j = i + shift + k - band
        if lengths[i][k] == lengths[i][k + 1]:
            k += 1
        elif 0 <= j < len(words) and words[j] == template[i] and lengths[i][k] == lengths[i + 1][k] + 1:
            found.append(j)
            i += 1
        else:
            i, k = i + 1, k - 1
    return found


def license_finder(templates: dict[str, str | list[str]], least: float):
    """The function from a text to its notices: (license, coverage, start, end, text)."""
    words = {(name, k): [plain(w) for w in TOKEN.findall(text)] for name, texts in templates.items()
             for k, text in enumerate([texts] if isinstance(texts, str) else texts)}
    names = {name: telling(of) for name, of in words.items()}
    index: dict[int, list[tuple[tuple[str, int], int]]] = defaultdict(list)
    for name, of in words.items():
        hashes = gram_hashes(of)
        for at in sorted(winnow(hashes)):
            index[hashes[at]].append((name, at))
    # Only words that begin an indexed trigram need hashing in a text.
    heads = {of[at] for name, of in words.items() for at in winnow(gram_hashes(of))}
    quick = re.compile("|".join(sorted(map(re.escape, heads))))

    def find(text: str | None) -> list[tuple]:
        lower = (text or "").lower()
        if not quick.search(lower):
            return []
        # Lower-casing can change the length; spans refer to the text itself.
        spans = [m.span() for m in TOKEN.finditer(text)]
        tokens = [plain(text[a:b]) for a, b in spans]
        at: dict[tuple[str, int], set[int]] = defaultdict(set)
        for i, word in enumerate(tokens[:len(tokens) - GRAM + 1]):
            if word in heads:
                gram = " ".join(tokens[i:i + GRAM]).encode("utf-8", "replace")
                for name, place in index.get(zlib.crc32(gram), ()):
                    at[name].add(i - place)
        hits = []
        for name, shifts in at.items():
            of, end = words[name], -1
            for shift in sorted(shifts):
                matched = align(of, tokens, shift, max(2, len(of) // 10))
                if len(matched) >= least * len(of) and matched[0] > end and telling(
                        tokens[matched[0]:matched[-1] + 1]) == names[name]:
                    end = matched[-1]
                    hits.append((len(matched) / len(of), len(matched), matched[0], end, name))
        kept: list[tuple] = []
        for share, n, a, b, name in sorted(hits, key=lambda h: (-h[1] * h[0], h[2], h[4])):
            if all(b < x or a > y for _, _, x, y, _ in kept):
                kept.append((share, n, a, b, name))
        return [(name[0], share, spans[a][0], spans[b][1], text[spans[a][0]:spans[b][1]])
                for share, _, a, b, name in sorted(kept, key=lambda h: h[2])]

    return find


def find_licenses(docs: DataFrame, templates: dict[str, str | list[str]] | None = None, least: float = 0.8,
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``notices``: license, matched share of the template, character span and text of each notice.

    Where templates overlap in a text the better match stays.  Null and empty
    texts have an empty list.
    """
    chosen = templates or NOTICES

    def build():
        find = license_finder(chosen, least)
        return lambda texts: [[[dict(zip(("license", "coverage", "start", "end", "found"), n)) for n in find(t)]
                               for t in texts]]

    fields = "notices array<struct<license:string,coverage:double,start:long,end:long,found:string>>"
    return with_text_columns(docs, fields, build, keep=keep)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in every document, one row each."""
    found = find_licenses(read_table(spark, root, "documents"), keep=["doc_id"])
    return found.selectExpr("doc_id", "inline(notices)")
