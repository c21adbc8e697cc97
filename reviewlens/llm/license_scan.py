"""Find license notices in texts, whole or edited.

Every template is fingerprinted by winnowing: of each few neighbouring three-word hashes the
smallest is kept in an inverted index. Places of a text where a fingerprint occurs are
candidates. There the words of the template are aligned with those of the text, over a band
of diagonals, which gives the share of the template that is covered and the matched span.

Case and ASCII punctuation are ignored. Null and empty texts have no notices; repeated rows
are reported once for each row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.word_hashes import located_words, sequence_hashes, text_slices
from reviewlens.sources.tables import load_table

# Notices that works carry, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0":
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, "
                    "are permitted provided that the following conditions are met",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                "software and associated documentation files, to deal in the Software without restriction",
}
GRAM_WORDS = 3
WINNOW = 2           # any run of GRAM_WORDS + WINNOW - 1 common words shares a fingerprint
BAND = 4             # words that a notice may gain or lose
LEAST_COVERAGE = 0.8
_NOTICE = "license: string, coverage: double, start: int, end: int"


def fingerprints(words: np.ndarray) -> dict[int, int]:
    """Winnowed hashes of a template and the word at which each begins."""
    grams = sequence_hashes(words, min(GRAM_WORDS, len(words)))
    chosen = {}
    for at in range(max(1, len(grams) - WINNOW + 1)):
        best = at + int(np.argmin(grams[at:at + WINNOW]))
        chosen[int(grams[best])] = best
    return chosen


def banded_alignment(template: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Most template words matched in order near diagonal ``shift``, and the matched span."""
    offsets = np.arange(-BAND, BAND + 1)
    best = [(0, -1, -1)] * (len(offsets) + 1)
    for row, word in enumerate(template):
        now = [(0, -1, -1)] * (len(offsets) + 1)
        at = row + shift + offsets
        same = (at >= 0) & (at < len(words))
        same[same] = words[at[same]] == word
        for k, (place, match) in enumerate(zip(at.tolist(), same.tolist(), strict=True)):
            score, start, end = best[k]                        # both advance
            if match:
                score, start, end = score + 1, start if start >= 0 else place, place
            now[k] = max((score, start, end), best[k + 1], now[k - 1] if k else now[k], key=lambda x: x[0])
        best = now
    return max(best, key=lambda x: x[0])


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES,
                  least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """``doc_id`` and ``notices`` (license, coverage, first byte and end) of every text."""
    hashes, rows, *_ = located_words(pa.array(list(templates.values()), pa.string()), punctuation=False)
    words = {name: hashes[a:b] for name, a, b in zip(templates, rows[:-1], rows[1:], strict=True)}
    index = defaultdict(list)
    for name, template in words.items():
        for gram, at in fingerprints(template).items():
            index[gram].append((name, at))
    known = np.array(sorted(index), np.uint64)

    def notices(text_words: np.ndarray, places: list[tuple[int, int]], starts, ends) -> list[dict]:
        found: dict[str, list[dict]] = defaultdict(list)
        for place, gram in places:
            for name, at in index[gram]:
                if found[name] and starts[place] < found[name][-1]["end"]:
                    continue
                matched, first, last = banded_alignment(words[name], text_words, place - at)
                if matched >= least_coverage * len(words[name]):
                    found[name].append({"license": name, "coverage": matched / len(words[name]),
                                        "start": int(starts[first]), "end": int(ends[last])})
        return sorted((x for xs in found.values() for x in xs), key=lambda x: (x["start"], x["license"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                                   ("start", pa.int32()), ("end", pa.int32())]))
        for batch in text_slices(batches, "text"):
            hashes, rows, starts, ends = located_words(batch["text"], punctuation=False)
            grams = sequence_hashes(hashes, GRAM_WORDS)
            at = np.flatnonzero(known[np.searchsorted(known, grams).clip(max=len(known) - 1)] == grams)
            row = np.searchsorted(rows, at, "right") - 1
            hits = defaultdict(list)
            for place, r in zip(at.tolist(), row.tolist(), strict=True):
                if place + GRAM_WORDS <= rows[r + 1]:
                    hits[r].append((place - int(rows[r]), int(grams[place])))
            out = [[]] * batch.num_rows
            for r, places in hits.items():
                a, b = rows[r], rows[r + 1]
                out[r] = notices(hashes[a:b], places, starts[a:b], ends[a:b])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, kind)], names=["doc_id", "notices"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, notices array<struct<{_NOTICE}>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each license notice in a document, with its coverage and place."""
    return (scan_licenses(load_table(spark, tables_dir, "documents"))
            .select("doc_id", F.inline("notices")))
