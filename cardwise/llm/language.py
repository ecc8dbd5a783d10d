"""Languages of a text as a mixture, by expectation maximisation on byte n-grams.

Every language is a distribution over hashed n-grams, counted over all labelled
texts. A text is explained as a mixture of languages: expectation maximisation
finds the proportions that make its n-grams most likely. Which languages belong to
the set is decided by the likelihood less a penalty per language.

The likelihood is concave in the proportions, so its slope at a single language
bounds what any mixture could gain. Where that is below the penalty, one language
is the answer and no iteration is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.frames import pack, unpack
from cardwise.llm.text import slices, utf8

NGRAM = 4
HASH_BITS = 16
SMOOTHING = 0.5
PENALTY = 2.0 * NGRAM   # per language and log of the length: overlapping n-grams tell less than free ones
STEPS = 25


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the lower-cased bytes of all texts, and the first of each text."""
    data, offsets = utf8(texts)
    if len(data) < NGRAM:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    code = data[:len(data) - NGRAM + 1].astype(np.uint32)
    for i in range(1, NGRAM):
        code = (code << np.uint32(8)) | data[i:len(data) - NGRAM + 1 + i]
    code = (code * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)
    inside = np.ones(len(data), bool)
    for i in range(1, NGRAM):  # n-grams do not run from text to text
        inside[offsets[1:][offsets[1:] >= i] - i] = False
    at = np.flatnonzero(inside[:len(code)])
    return code[at].astype(np.int64), np.searchsorted(at, offsets)


def count_ngrams(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities (language, n-gram) from all rows of text and lang.

    Every task adds up its own counts per language, so only tables of fixed size are
    shuffled. Rows without text or language teach nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                code, first = _ngrams(texts)
                langs = batch.column("lang").slice(start, len(texts)).dictionary_encode()
                of = np.repeat(langs.indices.to_numpy(), np.diff(first))
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    totals.setdefault(lang, np.zeros(1 << HASH_BITS, np.int64))
                    totals[lang] += np.bincount(code[of == i], minlength=1 << HASH_BITS)
        for lang, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(n[at])], ["lang", "gram", "n"])

    rows = (labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
            .mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list("gram").alias("gram"), F.collect_list("n").alias("n"))).collect()
    rows.sort(key=lambda r: r["lang"])
    counts = np.full((len(rows), 1 << HASH_BITS), SMOOTHING)
    for i, r in enumerate(rows):
        counts[i, r["gram"]] += r["n"]
    return [r["lang"] for r in rows], np.log(counts / counts.sum(axis=1, keepdims=True))


def mixture(logs: np.ndarray) -> np.ndarray:
    """Proportions of the languages behind one text; logs is (language, n-gram of the text)."""
    k, n = logs.shape
    single = logs.sum(axis=1)
    best = int(np.argmax(single))
    weights = np.zeros(k)
    weights[best] = 1.0
    penalty = PENALTY * np.log(n + 1)
    ratio = np.exp(np.minimum(logs - logs[best], 50))
    if n * (ratio.mean(axis=1).max() - 1) <= penalty:
        return weights
    score = 0.0  # log-likelihood against the best single language

    def fit(members: np.ndarray) -> tuple[np.ndarray, float]:
        w, r = np.full(len(members), 1 / len(members)), ratio[members]
        for _ in range(STEPS):
            w *= (r / np.maximum(w @ r, 1e-300)).mean(axis=1)
        return w, float(np.log(np.maximum(w @ r, 1e-300)).sum())

    full, _ = fit(np.arange(k))
    order = np.argsort(-full, kind="stable")
    for size in range(2, k + 1):
        w, gain = fit(order[:size])
        gain -= (size - 1) * penalty
        if gain <= score:
            break
        score, weights = gain, np.zeros(k)
        weights[order[:size]] = w
    return weights


def identify_languages(docs: DataFrame, langs: list[str], logs: np.ndarray) -> DataFrame:
    """All rows and columns of docs with lang_pred, score and languages.

    languages lists the chosen set as (lang, share), largest first; lang_pred and
    score are its first entry. Texts that are null or hold no letter, and all texts
    when nothing was learned, get "und" with score 0. Texts shorter than one n-gram
    get the first language with equal shares for all.
    """
    model = docs.sparkSession.sparkContext.broadcast(logs.astype(np.float32))
    k = len(langs)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = model.value
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                code, first = _ngrams(texts)
                w = np.full((len(texts), k), 1 / max(k, 1))
                for i in np.flatnonzero(np.diff(first)) if k else ():
                    w[i] = mixture(logs[:, code[first[i]:first[i + 1]]].astype(np.float64))
                at = pa.array(np.arange(0, len(texts) * k + 1, k) if k else np.zeros(len(texts) + 1), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_row").slice(start, len(texts)), batch.column("letters").slice(start, len(texts)),
                     pa.ListArray.from_arrays(at, pa.array(w.ravel(), pa.float64()))], ["_row", "letters", "w"])

    rows = pack(docs, text=F.col("text"), letters=F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = rows.select("_row", "letters", F.array().cast("array<double>").alias("w")).schema
    names = F.array(*[F.lit(x) for x in langs]) if langs else F.array().cast("array<string>")
    found = F.transform(F.arrays_zip(F.col("w").alias("w"), names.alias("n")),
                        lambda x: F.struct(x["w"].alias("share"), x["n"].alias("lang")))
    ranked = F.sort_array(F.filter(found, lambda x: x["share"] > 0.001), asc=False)
    best = F.get(F.when(F.col("letters"), ranked), F.lit(0))
    return unpack(rows.mapInArrow(shares, schema), docs.columns,
                  lang_pred=F.coalesce(best["lang"], F.lit("und")), score=F.coalesce(best["share"], F.lit(0.0)),
                  languages=F.coalesce(F.when(F.col("letters"), ranked), F.array().cast("array<struct<share:double,lang:string>>")))
