"""Keep documents by the share of content lines, as labelled by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubsat.llm.common import Texts, slices, with_text_columns

#: Classes of bytes that are counted in every line.
BLANK, SYMBOL, BAR, DIGIT, UPPER, MARK, OTHER = range(7)
_CLASS = np.full(256, OTHER, dtype=np.intp)
for _number, _bytes in ((MARK, b"!\"'()+,-./:;=?@[\\]^_`{}~"), (SYMBOL, b"#*$%&<>"), (BAR, b"|"), (DIGIT, b"0123456789"), (UPPER, bytes(range(65, 91))), (BLANK, b" \t\n\v\f\r")):
    _CLASS[list(_bytes)] = _number
#: Words of a window that is looked for again in the text.
WINDOW = 5
MAX_REPEATED_PERCENT = 20
MIN_WORDS = 10
FEATURES = 11


@dataclass
class Lines:
    """Counts by document, and features by line with the document's first line in ``begin``."""

    begin: np.ndarray
    words_by_line: np.ndarray
    features: np.ndarray
    counts: dict[str, np.ndarray]


def _hashes(parts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, parts), dtype=np.int64, count=len(parts)).view(np.uint64)


def _repeats(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each item, 0 if its value is alone in its owner, else 1 for the first and 2 for later ones."""
    order = np.lexsort((value, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (value[order][1:] == value[order][:-1])
    out = np.zeros(len(owner), dtype=np.int8)
    out[order[:-1][same]] = 1
    out[order[1:][same]] = 2
    return out


def read_lines(texts: Texts) -> Lines:
    """Count words, symbols and repeats of whole texts, and describe their lines."""
    encoded = [(t or "").encode() for t in texts]
    whole = b"\n".join(encoded) + b"\n"
    data = np.frombuffer(whole, dtype=np.uint8)
    line_of = np.cumsum(data == 10) - (data == 10)  # a break belongs to the line it ends
    lines = int(line_of[-1]) + 1
    breaks = np.fromiter((e.count(b"\n") + 1 for e in encoded), dtype=np.int64, count=len(encoded))
    doc_of_line = np.repeat(np.arange(len(encoded)), breaks)
    classes = _CLASS[data]
    by_class = np.bincount(line_of * 7 + classes, minlength=7 * lines).reshape(lines, 7)
    points = np.bincount(line_of, weights=((data & 0xC0) != 0x80) & (classes != BLANK), minlength=lines)

    solid = classes != BLANK
    first = solid & np.concatenate([[True], ~solid[:-1]])
    words, word_line = _hashes(whole.split()), line_of[first]
    word_doc = doc_of_line[word_line]
    by_line = np.bincount(word_line, minlength=lines)
    again = np.concatenate([[False], (words[1:] == words[:-1]) & (word_line[1:] == word_line[:-1])]) if len(words) else np.empty(0, bool)

    repeated = np.zeros(len(words), dtype=bool)
    if (windows := len(words) - WINDOW + 1) > 0:
        value = np.zeros(windows, dtype=np.uint64)
        for at in range(WINDOW):
            value = value * np.uint64(0x9E3779B97F4A7C15) + words[at : at + windows]
        inside = np.flatnonzero(word_doc[:windows] == word_doc[WINDOW - 1 :])
        found = inside[_repeats(word_doc[inside], value[inside]) > 0]
        for at in range(WINDOW):
            repeated[found + at] = True

    copies = (_repeats(doc_of_line, _hashes(whole.split(b"\n")[:-1])) == 2) & (by_line > 0)
    docs = len(encoded)

    def total(values: np.ndarray, of: np.ndarray = doc_of_line) -> np.ndarray:
        return np.bincount(of, weights=values, minlength=docs).astype(np.int64)

    counts = {
        "n_words": total(by_line), "word_chars": total(points), "n_symbols": total(by_class[:, SYMBOL] + by_class[:, BAR]),
        "n_dup_lines": total(copies), "n_repeat_words": total(repeated, word_doc),
    }
    many = np.maximum(by_line, 1)
    by_word = 3 * np.minimum(by_class[:, SYMBOL:OTHER] / many[:, None], 1)
    repeat_share = np.bincount(word_line, weights=again, minlength=lines) / many
    features = np.column_stack([
        np.ones(lines), np.log1p(by_line) / 4, by_line == 0, by_word, np.minimum(points / many / 10, 3), repeat_share, copies,
    ])
    begin = np.concatenate([[0], np.cumsum(breaks)])
    return Lines(begin, by_line, features, counts)


@dataclass(frozen=True)
class LineModel:
    """A conditional random field over the labels 0 (boilerplate) and 1 (content) of successive lines."""

    weights: np.ndarray  # of content against boilerplate, by feature
    moves: np.ndarray  # from label to label

    @classmethod
    def fit(cls, features: np.ndarray, begin: np.ndarray, label: np.ndarray, rounds: int = 100, rate: float = 0.5, decay: float = 1e-4) -> LineModel:
        """Maximise the conditional likelihood of labelled sequences that start at ``begin`` (with the end appended)."""
        length = np.diff(begin)
        longest, many = int(length.max()), len(length)
        at = np.arange(len(features)) - np.repeat(begin[:-1], length)
        row = np.repeat(np.arange(many), length)
        there = np.zeros((longest, many), dtype=bool)
        there[at, row] = True
        pairs = there[1:]
        seen = np.zeros((2, 2))
        inner = at > 0
        np.add.at(seen, (label[np.flatnonzero(inner) - 1], label[inner]), 1)
        parameters = np.zeros(features.shape[1] + 4)
        first, second = np.zeros_like(parameters), np.zeros_like(parameters)
        for step in range(1, rounds + 1):
            weights, moves = parameters[:-4], parameters[-4:].reshape(2, 2)
            score = np.zeros((longest, many, 2))
            score[at, row, 1] = features @ weights
            ahead, back = np.empty_like(score), np.zeros_like(score)
            ahead[0] = score[0]
            for t in range(1, longest):
                step_on = np.logaddexp(ahead[t - 1, :, :1] + moves[0], ahead[t - 1, :, 1:] + moves[1]) + score[t]
                ahead[t] = np.where(there[t, :, None], step_on, ahead[t - 1])
            for t in range(longest - 1, 0, -1):
                onward = score[t] + back[t]
                step_back = np.logaddexp(onward[:, :1] + moves[:, 0], onward[:, 1:] + moves[:, 1])
                back[t - 1] = np.where(there[t, :, None], step_back, 0)
            norm = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
            content = np.exp(ahead[at, row, 1] + back[at, row, 1] - norm[row])
            joint = np.exp(np.minimum(0, ahead[:-1, :, :, None] + moves + (score[1:] + back[1:])[:, :, None] - norm[:, None, None]))
            expected = (joint * pairs[:, :, None, None]).sum(axis=(0, 1))
            slope = np.concatenate([features.T @ (label - content), (seen - expected).ravel()]) / len(features) - decay * parameters
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            parameters = parameters + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

    def labels(self, features: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """The most likely labels of each sequence, by Viterbi decoding."""
        out = np.empty(len(features), dtype=np.int8)
        (m00, m01), (m10, m11) = self.moves.tolist()
        scores, starts = (features @ self.weights).tolist(), begin.tolist()
        for start, end in zip(starts, starts[1:]):
            zero, one, came = 0.0, scores[start], []
            for score in scores[start + 1 : end]:
                a, b, c, d = zero + m00, one + m10, zero + m01, one + m11
                came.append((b > a, d >= c))
                zero, one = max(a, b), max(c, d) + score
            label = int(one >= zero)
            out[end - 1] = label
            for at in range(end - 2, start - 1, -1):
                label = int(came[at - start][label])
                out[at] = label
        return out


def learn_lines(pages: Sequence[tuple[int, np.ndarray]], piece: int = 20) -> LineModel:
    """Fit a line model on whole pages: a label, 0 or 1, and the features of the lines of each.

    Pages are cut into pieces of ``piece`` lines, and good pieces are joined with
    bad ones, so that the model sees where labels switch. The first fit takes a
    page's label for all of its lines. In the second fit, lines of bad pages that
    look like content on their own count as content, unless all of a piece do.
    """
    draw = np.random.default_rng(0)
    good, bad = ([p[at : at + piece] for value, p in pages if value == label for at in range(0, len(p), piece)] for label in (1, 0))
    good, bad = ([pieces[n] for n in draw.permutation(len(pieces))] for pieces in (good, bad))

    def fit(labels: list[np.ndarray]) -> LineModel:
        marked = [[(p, np.ones(len(p), dtype=int)) for p in good], list(zip(bad, labels))]
        both = min(map(len, marked))
        joined = [pair if n % 2 else pair[::-1] for n, pair in enumerate(zip(*marked))]
        joined += [(alone,) for pieces in marked for alone in pieces[both:]]
        begin = np.cumsum([0, *(sum(len(p) for p, _ in parts) for parts in joined)])
        features, label = (np.concatenate(column) for column in zip(*(part for parts in joined for part in parts)))
        return LineModel.fit(features, begin, label)

    boilerplate = [np.zeros(len(p), dtype=int) for p in bad]
    model = fit(boilerplate)
    found = [(p @ model.weights > 1).astype(int) for p in bad]
    return fit([y if not y.all() else zero for y, zero in zip(found, boilerplate)])


def fit_line_model(docs: DataFrame, labels: DataFrame, documents: int = 3000, key: str = "doc_id", text: str = "text", label: str = "quality") -> LineModel | None:
    """Fit on at most ``documents`` labelled documents of each label, chosen by a hash of the key.

    A key counts once, however many rows repeat it. None if no document is
    labelled.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).distinct()
    order = [F.xxhash64("key"), F.col("key"), F.col("label")]
    chosen = [known.where(F.col("label") == value).orderBy(*order).limit(documents) for value in (0, 1)]
    sample = docs.select(F.col(text).cast("string").alias("text"), F.col(key).alias("key")).join(F.broadcast(chosen[0].union(chosen[1])), "key")
    sample = sample.groupBy("key").agg(F.min(F.struct("text", "label")).alias("row"))

    def describe(batches):
        for batch in batches:
            for begin, end in slices(batch.column(0)):
                lines = read_lines(batch.column(0).slice(begin, end - begin).to_pylist())
                values = [lines.features[a:b].astype(np.float32).tobytes() for a, b in zip(lines.begin, lines.begin[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(begin, end - begin), pa.array(values, pa.binary())], ["label", "lines"])

    rows = sample.select("row.text", "row.label").mapInArrow(describe, "label int, lines binary").toArrow()
    if not len(rows):
        return None
    found = sorted(zip(rows["label"].to_pylist(), rows["lines"].to_pylist()))
    return learn_lines([(label, np.frombuffer(data, dtype=np.float32).reshape(-1, FEATURES).astype(np.float64)) for label, data in found])


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, labels: DataFrame, min_content: float = 0.5, key: str = "doc_id", text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add word, symbol and repeat counts, ``base_failed``, ``content_share`` and ``kept`` to every row.

    A document fails at once with under MIN_WORDS words, or if more than
    MAX_REPEATED_PERCENT of them lie in word windows that the text repeats. Of
    the others those are kept in whose lines, labelled by the fitted model,
    content has at least ``min_content`` of the words. NULL and empty texts have
    no words and fail. Without labelled documents every line counts as content.
    Existing columns of these names are replaced; repeated rows are judged alike.
    """
    model = fit_line_model(docs, labels, key=key, text=text)

    def judge(texts: Texts) -> list:
        lines = read_lines(texts)
        label = model.labels(lines.features, lines.begin) if model else np.ones(len(lines.features))
        words, repeated = lines.counts["n_words"], lines.counts["n_repeat_words"]
        share = np.add.reduceat(label * lines.words_by_line, lines.begin[:-1]) / np.maximum(words, 1)
        failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
        return [*(lines.counts[c] for c in COUNTS), failed, share, ~failed & (share >= min_content)]

    fields = ", ".join([*(f"{c} long" for c in COUNTS), "base_failed boolean, content_share double, kept boolean"])
    return with_text_columns(docs, fields, lambda: judge, text, keep)
