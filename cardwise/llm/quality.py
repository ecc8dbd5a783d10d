"""Text quality by a convolutional network over bytes.

A text is cut into cells of bytes, and every two neighbouring cells form a chunk, so the
chunks overlap by half and cover the whole text. Learned filters slide over the bytes,
each keeps its strongest response in a chunk, and the mean and the maximum over all
chunks give one probability for the text. What a filter answers to a byte depends only on
the byte and its place in the filter, so a response is a sum of table look-ups.

The network is small enough to be trained with NumPy on a bounded sample of labelled
texts; the fitted tables are then applied inside Spark tasks, some cells at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.frames import pack, unpack
from cardwise.llm.linear import sigmoid
from cardwise.llm.text import slices

CELL = 256       # bytes; a chunk is two cells
WIDTH = 5        # bytes a filter sees
FILTERS = 8
AT_ONCE = 128    # cells whose responses are held at a time


@dataclass
class Network:
    """Answers of the filters to each byte at each place, and the weights of what they find."""

    tables: np.ndarray    # WIDTH x 256 x FILTERS; byte 0 stands for no byte
    weights: np.ndarray   # of the mean over the chunks, then of the maximum
    intercept: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text."""
        cells, text = cut(texts)
        best = np.concatenate([strongest(respond(cells[lo:lo + AT_ONCE], self.tables))
                               for lo in range(0, len(cells), AT_ONCE)])
        return sigmoid(summary(best, text)[0] @ self.weights + self.intercept)


def cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all texts, each with the bytes that a filter at its end still sees, and the first cell of each text.

    A text has one cell at least; null is empty.
    """
    column = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    size = np.diff(at)
    n_cells = np.maximum(1, -(-size // CELL))
    first = np.concatenate([[0], np.cumsum(n_cells)])
    flat = np.zeros(first[-1] * CELL + WIDTH - 1, np.uint8)
    for to, start, n in zip(first[:-1] * CELL, at[:-1] - at[0], size):
        flat[to:to + n] = raw[start:start + n]
    cells = np.lib.stride_tricks.sliding_window_view(flat, CELL + WIDTH - 1)[::CELL].copy()
    cells[first[1:] - 1, CELL:] = 0  # nothing of the next text
    return cells, first


def respond(cells: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Response of every filter at every byte: cells x CELL x FILTERS."""
    at = cells.astype(np.intp)
    out = np.take(tables[0], at[:, :CELL], axis=0, mode="clip")
    more = np.empty_like(out)
    for j in range(1, WIDTH):
        out += np.take(tables[j], at[:, j:j + CELL], axis=0, mode="clip", out=more)
    return out


def strongest(responses: np.ndarray) -> np.ndarray:
    """Maximum of every filter in each cell, by halves, which NumPy does faster than over a short axis."""
    n = CELL
    while n > 1:
        n //= 2
        responses = np.maximum(responses[:, :n], responses[:, n:2 * n])
    return responses[:, 0]


def summary(best: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean and maximum over the chunks of each text of what the filters found in the cells.

    Also gives the cell that each chunk has its answer from, and the answers themselves.
    """
    following = np.arange(1, len(best) + 1)
    following[first[1:] - 1] -= 1  # the last cell of a text has none after it and ends with its own
    chunk = np.maximum(best, best[following])
    source = np.where(best >= best[following], np.arange(len(best))[:, None], following[:, None])
    chunk = np.maximum(chunk, 0)
    mean = np.add.reduceat(chunk, first[:-1]) / np.diff(first)[:, None]
    top = np.maximum.reduceat(chunk, first[:-1])
    return np.hstack([mean, top]), source, chunk


def fit_network(texts: pa.Array, labels: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.02,
                seed: int = 42) -> Network:
    """Train on whole texts with 0/1 labels by Adam; without texts every answer is one half."""
    rng = np.random.default_rng(seed)
    tables = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    tables[:, 0] = 0
    parts = [tables, rng.normal(0, 0.1, 2 * FILTERS), np.zeros(1)]
    if not len(labels):
        return Network(tables, np.zeros(2 * FILTERS), 0.0)
    share = np.clip(np.mean(labels), 0.01, 0.99)
    parts[2][0] = np.log(share / (1 - share))
    first_moment, second_moment, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    n_steps = epochs * -(-len(labels) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for lo in range(0, len(order), batch):
            chosen = order[lo:lo + batch]
            slopes = _slopes(parts, texts.take(pa.array(chosen)), labels[chosen])
            step += 1
            pace = rate * (1 - step / (n_steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for p, slope, m, v in zip(parts, slopes, first_moment, second_moment):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                p -= (pace * m / (np.sqrt(v) + 1e-8)).astype(p.dtype)
    return Network(parts[0], parts[1], float(parts[2][0]))


def _slopes(parts: list[np.ndarray], texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean log loss; only the strongest response of a chunk passes it on."""
    tables, weights, intercept = parts
    cells, first = cut(texts)
    best, place = np.zeros((len(cells), FILTERS), np.float32), np.zeros((len(cells), FILTERS), np.int64)
    for lo in range(0, len(cells), AT_ONCE):
        found = respond(cells[lo:lo + AT_ONCE], tables)
        where = found.argmax(axis=1)
        place[lo:lo + AT_ONCE] = where
        best[lo:lo + AT_ONCE] = np.take_along_axis(found, where[:, None], 1)[:, 0]
    inputs, source, chunk = summary(best, first)
    error = (sigmoid(inputs @ weights + intercept[0]) - labels) / len(labels)
    text = np.repeat(np.arange(len(labels)), np.diff(first))
    to_mean, to_top = error[:, None] * weights[:FILTERS], error[:, None] * weights[FILTERS:]
    slope = to_mean[text] / np.diff(first)[text, None]
    is_top = chunk == inputs[text, FILTERS:]
    slope += np.where(is_top, to_top[text] / np.add.reduceat(is_top, first[:-1], dtype=float)[text], 0)
    slope[chunk <= 0] = 0
    table_slope, filters = np.zeros(tables.shape), np.broadcast_to(np.arange(FILTERS), source.shape)
    at = place[source, filters]
    for j in range(WIDTH):
        np.add.at(table_slope[j], (cells[source, at + j], filters), slope)
    table_slope[:, 0] = 0
    return [table_slope, error @ inputs, np.array([error.sum()])]


def fit_quality(labelled: DataFrame, **settings) -> Network:
    """The network fitted on labelled rows (text, label 0 or 1; a null label leaves the row out).

    The texts come to the Spark driver, so pass a bounded sample.
    """
    table = labelled.filter("label IS NOT NULL").select("text", F.col("label").cast("double")).toArrow()
    texts = table.column("text").combine_chunks() if len(table) else pa.array([], pa.string())
    order = np.argsort(np.asarray(pc.binary_length(pc.fill_null(texts, ""))), kind="stable")  # however Spark ordered them
    return fit_network(texts.take(pa.array(order)), table.column("label").to_numpy()[order], **settings)


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """All rows and columns of docs with ``score``, the probability of label 1 for the whole text.

    Null and empty texts are scored as texts without a byte. A caller's column named score
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_row").slice(start, len(texts)), pa.array(shared.value.predict(texts))], ["_row", "score"])

    packed = pack(docs, text=F.col("text"))
    scored = packed.mapInArrow(score, packed.select("_row", F.lit(0.0).alias("score")).schema)
    return unpack(scored, docs.columns, score=F.col("score"))
