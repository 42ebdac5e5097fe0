"""Licence scan with a generalised suffix automaton.

The automaton holds every run of words of all licence templates. A file's
words are streamed through it once, which gives, at each word, the longest run
ending there that some template contains. A run is noted wherever some template
that holds it, or its last words, may go on differently from the file. Noted
runs are then chained: runs that follow each other in the file and in a template
add up to a span, and a span that covers enough of the template labels the file.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases that are counted wherever their words stand next to each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices and opening or operative passages of common licences.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
        ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License."""),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version."""),
    ("mpl-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]

# Lower-cases A-Z and turns every byte that is no digit, letter or part of a non-ASCII character into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words(data: bytes) -> list[bytes]:
    return data.translate(WORD_BYTES).split()


class LicenseAutomaton:
    """Suffix automaton over the words of all templates and phrases, for runs of at least ``min_run`` words."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]], min_run: int = 3):
        self.min_run = min_run
        self.phrases = [(words(p.encode()), label) for p, label in phrases.items()]
        self.templates = [(words(t.encode()), label) for label, t in templates]
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[list[tuple[int, int]]] = [[]]  # per state: (template, words of it up to here)
        last = 0
        for t, (text, _) in enumerate(self.templates + self.phrases):
            for i, word in enumerate(text):
                last = self._extend(last, self.ids.setdefault(word, len(self.ids)), ends)
                if t < len(self.templates):
                    ends[last].append((t, i + 1))
            last = self._extend(last, -1 - t, ends)  # no file holds this, so runs end with their template
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            ends[self.link[state]].extend(ends[state])
        # per state: where its words, or as many of the last ones as a template holds, end in templates
        self.ends: list[list[tuple[int, int, int]]] = [[] for _ in ends]  # template, words of it up to here, words held
        self.forks = [False] * len(ends)  # whether these places go on differently
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if self.length[state] >= min_run:
                up, here = self.link[state], set(ends[state])
                self.ends[state] = [(*place, self.length[state]) for place in sorted(here)]
                self.ends[state] += [place for place in self.ends[up] if place[:2] not in here]
                self.forks[state] = self.forks[up] or len(self.next[state]) > 1
        self.marks: list[tuple[int, ...]] = [()] * len(self.link)
        for p, (text, _) in enumerate(self.phrases):
            state = 0
            for word in text:
                state = self.next[state][self.ids[word]]
            self.marks[state] += (p,)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.marks[state] += self.marks[self.link[state]]

    def _state(self, length: int, link: int, following: dict[int, int], ends: list) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        ends.append([])
        return len(self.length) - 1

    def _extend(self, last: int, word: int, ends: list) -> int:
        new = self._state(self.length[last] + 1, 0, {}, ends)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            old = self.next[at][word]
            if self.length[old] != self.length[at] + 1:
                copy = self._state(self.length[at] + 1, self.link[old], dict(self.next[old]), ends)
                self.link[old] = copy
                while at >= 0 and self.next[at].get(word) == old:
                    self.next[at][word] = copy
                    at = self.link[at]
                old = copy
            self.link[new] = old
        return new

    def scan(self, data: bytes | None, min_cover: float) -> tuple:
        """``(n_words, n_base, first_word, last_word, base_labels, labels, score)`` of one file."""
        text = words(data or b"")
        get, following, link, length, min_run = self.ids.get, self.next, self.link, self.length, self.min_run
        known = [(i, w) for i, w in enumerate(map(get, text)) if w is not None]
        places: list[tuple[int, int]] = []
        runs: list[tuple[int, int, int]] = []  # end in the file, words, state
        state = size = 0
        before = -2
        for i, word in known:
            if i != before + 1:
                if size >= min_run:
                    runs.append((before + 1, size, state))
                state = size = 0
            elif size >= min_run and (self.forks[state] or word not in following[state]):
                runs.append((i, size, state))
            while state and word not in following[state]:
                state = link[state]
                size = length[state]
            state = following[state].get(word, 0)
            size = size + 1 if state else 0
            before = i
            for p in self.marks[state]:
                if len(self.phrases[p][0]) <= size:
                    places.append((i + 1 - len(self.phrases[p][0]), p))
        if size >= min_run:
            runs.append((before + 1, size, state))
        covered = self._cover(runs)
        base = {self.phrases[p][1] for _, p in places}
        found = base | {self.templates[t][1] for t, share in covered.items() if share >= min_cover}
        starts = [s for s, _ in places]
        return (len(text), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                ",".join(sorted(found)), 1.0 if places else max(covered.values(), default=0.0))

    def _cover(self, runs: list[tuple[int, int, int]]) -> dict[int, float]:
        """Largest share of each template that one chain of runs covers."""
        chains: dict[int, list[tuple[int, int, int]]] = {}  # template: words of it used up, end in the file, covered
        best: dict[int, float] = {}
        for end, size, state in runs:
            made = []
            for template, upto, held in self.ends[state]:
                total, held = len(self.templates[template][0]), min(size, held)
                covered = max((covered + min(held, upto - done, end - at) for done, at, covered in chains.get(template, ())
                               if end - held - at <= total and upto > done), default=0)
                made.append((template, upto, max(covered, held)))
                best[template] = max(best.get(template, 0.0), made[-1][2] / total)
            for template, upto, covered in made:
                # a chain goes on until it is too far back, or a later one covers as much with no more words used up
                reach = end - 2 * len(self.templates[template][0])
                chains[template] = [c for c in chains.get(template, ()) if c[1] >= reach and (c[0] < upto or c[2] > covered)]
                chains[template].append((upto, end, covered))
        return best


def scan(text: Column, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
         min_run: int = 3, min_cover: float = 0.8) -> Column:
    """Licence findings in each whole text, as a struct.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``: number of phrase
    places and their smallest and largest start (null without any);
    ``base_labels`` and ``labels``: sorted and comma-joined, the latter with
    those of templates of which a chain of runs of at least ``min_run`` words
    covers ``min_cover``; ``score``: 1 with a phrase, else the largest share
    of a template found. Null counts as empty text, which has no labels.
    """
    kind = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
            "score double")
    names = [f.split()[0] for f in kind.split(", ")]
    made: list[LicenseAutomaton] = []  # one per worker process

    @F.pandas_udf(kind)
    def udf(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(LicenseAutomaton(phrases, templates, min_run))
        found = pd.DataFrame([made[0].scan(x, min_cover) for x in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return udf(text.cast("binary"))
