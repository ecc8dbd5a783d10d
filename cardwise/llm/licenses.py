"""Licence paragraphs, by a trained classifier and a comparison with templates.

A linear classifier on hashed words and word pairs scores every paragraph for each
licence family. It learns from altered copies of the family's templates, and from a
bounded sample of the corpus's own paragraphs as the unknown class. Its margins are
calibrated on held-out folds, so a paragraph stays unknown unless a family is more
likely than not. A prediction is confirmed when the paragraph holds most word pairs
of one of the family's templates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm import linear
from cardwise.llm.frames import share_of_hash
from cardwise.llm.text import Words, shingles, slices

# Usual notices of common licence families.
TEMPLATES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT"],
    "bsd": ["Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "gpl": ["licensed under the GNU General Public License, version 3", "GNU General Public License version 2 or later",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["licensed under the GNU Lesser General Public License", "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "mpl-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "proprietary": ["All rights reserved", "may not be copied or distributed without permission"],
}
# Ordinary words around a notice in the training copies.
AROUND = "this work file is was the project copyright 2019 2024 by authors and contributors see for details".split()

HASH_BITS = 18
COPIES = 60
PARAGRAPHS = 6_000
CONFIRMED = 0.75


@dataclass
class LicenseModel:
    """Per family: a linear model, and slope and offset that calibrate its margin."""

    families: list[str]
    models: list[linear.Linear]
    scale: np.ndarray
    grams: list[list[np.ndarray]]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct (row, term) pairs; and the word pairs of all rows with their offsets."""
    words = Words(texts)
    single, pairs = words.hashes(), shingles(words.hashes(), words.offsets, 2)
    out = []
    for values, first in ((single, words.offsets), pairs):
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        out.append((row << HASH_BITS) | (values >> np.uint64(64 - HASH_BITS)).astype(np.int64))
    both = np.unique(np.concatenate(out))
    return both >> HASH_BITS, both & ((1 << HASH_BITS) - 1), *pairs


def _altered(template: str, rng: np.random.Generator) -> str:
    """A template with some words around it, and now and then one word missing."""
    words = template.split()
    if len(words) > 4 and rng.random() < 0.3:
        words.pop(rng.integers(len(words)))
    before, after = (list(rng.choice(AROUND, rng.integers(0, 5))) for _ in range(2))
    return " ".join([*before, *words, *after])


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (from 0) and text of every line that is not blank."""
    return (docs.select("doc_id", F.posexplode(F.split("text", r"\R")).alias("paragraph", "text"))
            .filter(F.trim("text") != ""))


def fit_licenses(docs: DataFrame, n: int = PARAGRAPHS, seed: int = 42, folds: int = 3) -> LicenseModel:
    """Fit on altered templates and on about ``n`` paragraphs of the corpus.

    Sampled paragraphs that hold a whole template are left out of the unknown class.
    """
    rng, lines = np.random.default_rng(seed), paragraphs(docs)
    total = lines.count()
    sample = lines.filter(share_of_hash(F.struct("doc_id", "paragraph"), seed) < n / max(total, 1)).select("text").toArrow()
    other = sample.column("text").to_pylist()
    families = list(TEMPLATES)
    grams = [[np.unique(_terms(pa.array([t]))[2]) for t in TEMPLATES[f]] for f in families]
    every = [g for family in grams for g in family]
    _, _, pairs, first = _terms(pa.array(other, pa.string()))
    touched = np.zeros(len(other), bool)
    touched[np.searchsorted(first, np.flatnonzero(np.isin(pairs, np.concatenate(every))), "right") - 1] = True
    other = [t for t, near in zip(other, touched) if not near or _closest(pa.array([t]), every)[0] < CONFIRMED]
    texts, label = list(other), [-1] * len(other)
    for i, family in enumerate(families):
        for t in TEMPLATES[family]:
            texts += [t, *(_altered(t, rng) for _ in range(COPIES))]
            label += [i] * (COPIES + 1)
    row, term, _, _ = _terms(pa.array(texts))
    label, fold, none = np.array(label), rng.integers(0, folds, len(texts)), np.zeros((len(texts), 0))
    models, scale = [], []
    for i in range(len(families)):
        y, held_out = (label == i).astype(float), np.zeros(len(texts))
        for k in range(folds):
            on = fold != k
            inside = on[row]
            part = linear.fit((np.cumsum(on) - 1)[row[inside]], term[inside], none[on], y[on], 1 << HASH_BITS)
            p = np.clip(part.predict(row, term, none), 1e-12, 1 - 1e-12)
            held_out[~on] = np.log(p / (1 - p))[~on]
        models.append(linear.fit(row, term, none, y, 1 << HASH_BITS))
        # slope and offset of the margin that make the held-out probabilities right
        fitted = linear.fit(np.zeros(0, int), np.zeros(0, int), held_out[:, None], y, 1, steps=300)
        scale.append((fitted.dense[0], fitted.intercept))
    return LicenseModel(families, models, np.array(scale), grams)


def _closest(text: pa.Array, templates: list[np.ndarray]) -> tuple[float, int]:
    """Largest share of a template's word pairs that the text holds, and which template."""
    own = _terms(text)[2]
    shares = [float(np.isin(t, own).mean()) for t in templates]
    return max(shares), int(np.argmax(shares))


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Licence paragraphs: doc_id, paragraph, family, probability, similarity, confirmed.

    similarity is the largest share of a template's word pairs in the paragraph. Null
    and blank texts have no paragraphs. Repeated rows are reported as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        used = np.zeros(1 << HASH_BITS, bool)
        for x in m.models:
            used |= x.terms > 0
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                row, term, _, _ = _terms(texts)
                some = np.unique(row[used[term]])  # others have no evidence for any family
                inside = np.isin(row, some)
                row, term = np.searchsorted(some, row[inside]), term[inside]
                p = np.zeros((len(some), len(m.families)))
                for i, x in enumerate(m.models):
                    margin = x.intercept + np.bincount(row, x.terms[term], len(some))
                    p[:, i] = linear.sigmoid(m.scale[i, 0] * margin + m.scale[i, 1])
                best = p.argmax(axis=1) if len(some) else np.zeros(0, int)
                hits = np.flatnonzero(p.max(axis=1, initial=0) >= 0.5)
                near = np.array([_closest(texts.slice(some[h], 1), m.grams[best[h]])[0] for h in hits], float)
                at = pa.array(start + some[hits])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(at), batch.column("paragraph").take(at),
                     pa.array([m.families[b] for b in best[hits]], pa.string()), pa.array(p[hits, best[hits]], pa.float64()),
                     pa.array(near), pa.array(near >= CONFIRMED)],
                    ["doc_id", "paragraph", "family", "probability", "similarity", "confirmed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return paragraphs(docs).mapInArrow(find, f"doc_id {kind}, paragraph int, family string, probability double, "
                                             "similarity double, confirmed boolean")
