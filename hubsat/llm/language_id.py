"""Identify languages by the nearest of several centroids of character n-grams."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubsat.llm.common import Texts, slices, with_text_columns

#: Hash buckets for pairs and as many for triples of bytes.
BUCKETS = 4096
#: Documents whose count vectors are held at a time.
BLOCK = 256
UNKNOWN = "und"

_maybe_letters = re.compile(r"[^\W\d_]").finditer
#: ASCII bytes that aren't lower-case letters become blanks; bytes of other letters stay.
_PLAIN = np.array([b if b >= 0x80 or ord("a") <= b <= ord("z") else 0x20 for b in range(256)], dtype=np.uint32)


def term_counts(texts: Texts) -> np.ndarray:
    """Dampened counts of hashed byte pairs and triples, one row per text."""
    encoded = [(t or "").lower().encode() for t in texts]
    data = _PLAIN[np.frombuffer(b"  " + b"  ".join(encoded) + b"  ", dtype=np.uint8)]
    pairs = data[:-1] * 0x9E3779B1 + data[1:] * 0x85EBCA77
    triples = (pairs[:-1] ^ (data[2:] * 0xC2B2AE3D)) * 0x27D4EB2F
    hashed = [(pairs >> 20).astype(np.intp), (triples >> 20).astype(np.intp) + BUCKETS]
    rows, begin = np.empty((len(texts), 2 * BUCKETS), dtype=np.float32), 0
    for row, text in zip(rows, encoded):
        end = begin + len(text) + 2
        row[:BUCKETS] = np.bincount(hashed[0][begin:end], minlength=BUCKETS)
        row[BUCKETS:] = np.bincount(hashed[1][begin : end - 1], minlength=2 * BUCKETS)[BUCKETS:]
        begin = end
    return np.log1p(rows, out=rows)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _clusters(rows: np.ndarray, k: int, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from evenly spaced rows: unit centroids, and each row's own."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(rounds):
        own = np.argmax(rows @ centres.T, axis=1)
        centres = _unit(np.array([rows[own == i].sum(axis=0) for i in np.unique(own)]))
    return centres, np.argmax(rows @ centres.T, axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, and unit centroids with their language and least accepted cosine."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    least: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, languages: np.ndarray, centroids: int = 3, rejected: float = 0.002) -> LanguageModel:
        """Cluster each language's vectors; a cosine below nearly all of a centroid's own rows is refused."""
        weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
        rows = _unit(counts * weights)
        found, names, least = [], [], []
        for language in sorted(set(languages)):
            own_rows = rows[languages == language]
            centres, own = _clusters(own_rows, centroids)
            cosines = (own_rows * centres[own]).sum(axis=1)
            found.append(centres)
            names += [language] * len(centres)
            least += [np.quantile(cosines[own == i], rejected) if (own == i).any() else 0.0 for i in range(len(centres))]
        return cls(weights, np.concatenate(found), names, np.array(least))

    def predict(self, texts: Texts) -> tuple[list[str], list[float], list[bool]]:
        """Language, cosine and whether the text is too far from every language to trust it."""
        out: tuple[list, list, list] = ([], [], [])
        for begin in range(0, len(texts), BLOCK):
            block = texts[begin : begin + BLOCK]
            cosines = _unit(term_counts(block) * self.weights) @ self.centroids.T
            best = np.argmax(cosines, axis=1)
            score = cosines[np.arange(len(block)), best]
            for text, at, value in zip(block, best.tolist(), score.tolist()):
                known = bool(text) and any(match[0].isalpha() for match in _maybe_letters(text))  # fractions and the like are none
                out[0].append(self.languages[at] if known else UNKNOWN)
                out[1].append(min(1.0, max(0.0, value)) if known else 0.0)
                out[2].append(not known or value < self.least[at])
        return out


def fit_languages(labelled: DataFrame, per_language: int = 300, centroids: int = 3, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Fit on at most ``per_language`` texts of each language, chosen by a hash of the key.

    Rows without a language or text are left out, and a key counts once, however
    many rows repeat it; None if nothing is left.
    """
    rank = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    known = known.select(F.col(key).alias("key"), F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    keys = known.select("key", "lang").distinct()
    chosen = keys.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= per_language).select("key").distinct()
    sample = known.join(F.broadcast(chosen), "key", "left_semi").groupBy("key").agg(F.min(F.struct("text", "lang")).alias("row"))

    def count(batches):
        for batch in batches:
            for begin, end in slices(batch.column(0)):
                for at in range(begin, end, BLOCK):
                    part = batch.slice(at, min(BLOCK, end - at))
                    values = [row.tobytes() for row in term_counts(part.column(0).to_pylist()).astype(np.float16)]
                    yield pa.RecordBatch.from_arrays([part.column(1), pa.array(values, pa.binary())], ["lang", "counts"])

    rows = sample.select("row.text", "row.lang").mapInArrow(count, "lang string, counts binary").toArrow()
    if not len(rows):
        return None
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), dtype=np.float16).reshape(len(rows), -1).astype(np.float32)
    order = np.lexsort((counts.sum(axis=1), rows["lang"].to_numpy()))
    return LanguageModel.fit(counts[order], rows["lang"].to_numpy()[order], centroids)


def identify_languages(docs: DataFrame, training: Column, per_language: int = 300, centroids: int = 3, key: str = "doc_id", text: str = "text", lang: str = "lang", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``far`` to every row.

    The model is fitted on a bounded sample of the rows that ``training`` marks;
    predictions read the whole text and nothing else. NULL texts and texts
    without a letter are ``und`` with score 0. ``far`` says that the text is
    farther from its centroid than nearly all that it was fitted on; its
    language is then a guess. Without training rows every text is ``und``.
    Columns of these names are replaced; repeated rows get equal answers.
    """
    model = fit_languages(docs.where(training), per_language, centroids, key, text, lang)
    if model is None:
        rest = docs if keep is None else docs.select(*keep)
        return rest.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "far": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, "lang_pred string, score double, far boolean", lambda: shared.value.predict, text, keep)
