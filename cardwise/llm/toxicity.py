"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other. The model of a category sees
the words of the text and the probabilities of all earlier categories. While
fitting, those probabilities are out of fold: they come from models that never
saw the document, so later models learn from inputs as good as the ones they
will meet in new texts.

Inputs are the hashed distinct words of the whole text and their beginnings, so
inflected forms share evidence. The L1 penalty leaves few terms with any weight,
which keeps very long texts from adding up noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm import linear
from cardwise.llm.frames import pack, unpack
from cardwise.llm.text import Words, slices

HASH_BITS = 18
BEGINNINGS = (4, 5)
TEXT_BYTES = 1 << 19   # text whose terms a task works out at once


@dataclass
class Chain:
    """Fitted models in prediction order, and the cut for each category."""

    categories: list[str]
    models: list[linear.Linear]
    cuts: list[float]


def _terms(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs of the texts, and the words per row.

    With ``wanted``, a mask over all terms, other terms are left out.
    """
    words = Words(texts)
    counts = np.diff(words.offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    shift, pairs = np.uint64(64 - HASH_BITS), []
    for i, prefix in enumerate((None, *BEGINNINGS)):
        term = ((words.hashes(prefix) * np.uint64(2 * i + 1)) >> shift).astype(np.int64)
        keep = slice(None) if wanted is None else wanted[term]
        pairs.append((row[keep] << HASH_BITS) | term[keep])
    distinct = np.unique(np.concatenate(pairs))
    return distinct >> HASH_BITS, distinct & ((1 << HASH_BITS) - 1), counts


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text by the list of its distinct terms."""
    for batch in batches:
        for start, texts in slices(batch.column("text"), TEXT_BYTES):
            rows, terms, counts = _terms(texts)
            at = np.searchsorted(rows, np.arange(len(counts) + 1))
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(terms, pa.int32()))
            part = batch.slice(start, len(texts))
            yield pa.RecordBatch.from_arrays([part.column("fold"), part.column("labels"), lists],
                                             ["fold", "labels", "terms"])


def fit_chain(labelled: DataFrame, categories: list[str], folds: int = 3, penalty: float = 3e-4) -> Chain:
    """Fit the chain on labelled texts: doc_id, text and one 0/1 column per category.

    The rows come to the Spark driver as lists of term numbers, so pass a bounded
    sample. A null label leaves the row out of that category's fits. A category
    that has one class only always answers with that class.
    """
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(folds)).cast("int").alias("fold")
    rows = labelled.select("text", fold, F.array(*[F.col(c).cast("double") for c in categories]).alias("labels"))
    table = rows.mapInArrow(_fit_rows, "fold int, labels array<double>, terms array<int>").toArrow()
    fold = table.column("fold").to_numpy()
    labels = np.array(table.column("labels").to_pylist(), float).reshape(len(fold), len(categories))
    lists = table.column("terms").combine_chunks()
    terms = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(fold), dtype=np.int32), lists.value_lengths().to_numpy(zero_copy_only=False))
    del table, lists
    common = np.bincount(terms, minlength=1 << HASH_BITS)[terms] >= linear.FEWEST  # no fit uses the others
    terms, row = terms[common], row[common]
    models, cuts, earlier = [], [], np.zeros((len(fold), 0))

    def fitted(on: np.ndarray, y: np.ndarray) -> linear.Linear:
        new = np.cumsum(on, dtype=np.int32) - 1
        inside = on[row]
        return linear.fit(new[row[inside]], terms[inside], earlier[on], y[on], 1 << HASH_BITS, penalty)

    for i in range(len(categories)):
        y = labels[:, i]
        known = ~np.isnan(y)
        out_of_fold = np.zeros(len(fold))
        for k in range(folds):
            held = fold == k
            out_of_fold[held] = fitted(known & ~held, y).predict(row, terms, earlier)[held]
        models.append(fitted(known, y))
        cuts.append(linear.best_cut(out_of_fold[known], y[known]))
        earlier = np.column_stack([earlier, out_of_fold])
    return Chain(list(categories), models, cuts)


def score_chain(docs: DataFrame, chain: Chain) -> DataFrame:
    """All rows and columns of docs, with a probability and a verdict per category.

    Adds ``p_<category>`` (double) and ``is_<category>`` (boolean). A text that is
    null or has no word has probability 0 and is in no category.
    """
    wanted = np.zeros(1 << HASH_BITS, bool)
    for model in chain.models:
        wanted |= model.terms != 0
    shared = docs.sparkSession.sparkContext.broadcast((wanted, chain.models))

    def probabilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, models = shared.value
        for batch in batches:
            for start, texts in slices(batch.column("text"), TEXT_BYTES):
                rows, terms, counts = _terms(texts, wanted)
                p = np.zeros((len(counts), 0))
                for model in models:
                    p = np.column_stack([p, model.predict(rows, terms, p)])
                p[counts == 0] = 0
                lists = pa.FixedSizeListArray.from_arrays(pa.array(p.ravel()), len(models)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("_row").slice(start, len(texts)), lists], ["_row", "p"])

    packed = pack(docs, text=F.col("text"))
    schema = packed.select("_row", F.array(F.lit(0.0)).alias("p")).schema
    scored = packed.mapInArrow(probabilities, schema)
    outputs = {f"p_{c}": F.col("p")[i] for i, c in enumerate(chain.categories)}
    outputs |= {f"is_{c}": (F.col("p")[i] > 0) & (F.col("p")[i] >= chain.cuts[i])
                for i, c in enumerate(chain.categories)}
    return unpack(scored, docs.columns, **outputs)
