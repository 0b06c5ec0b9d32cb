"""Encode and decode texts with a SentencePiece model on the backend of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from copy import copy
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hubsat.llm.common import Texts, with_text_columns

#: Stands for a blank inside pieces.
MARK = "▁"
BLANKS = (" ", MARK)
#: Different words whose ids are kept by a task.
KNOWN_WORDS = 1 << 18
#: Words encoded in one row.
ROW_WORDS = 4096
#: Characters of text that are cut into words at a time.
PART = 1 << 20


class Codec:
    """A SentencePiece model (BPE or unigram) rebuilt as a ``tokenizers`` pipeline.

    Pieces, scores, normaliser, blank marker and byte fallback are read from the
    model's protobuf. If no piece reaches from one word into the next, words are
    encoded on their own, which gives the same ids, and each different word once.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import sentencepiece_model_pb2 as pb

        self.path, self.proto = path, pb.ModelProto()
        with open(path, "rb") as file:
            self.proto.ParseFromString(file.read())
        spec, kind = self.proto.normalizer_spec, pb.ModelProto.SentencePiece
        self.plain = not (spec.precompiled_charsmap or spec.remove_extra_whitespaces)
        usable = [p.piece for p in self.proto.pieces if p.type in (kind.NORMAL, kind.USER_DEFINED)]
        self.by_word = not any(MARK in p.lstrip(MARK) for p in usable)
        self.whole, self.rest = self._pipeline(spec.add_dummy_prefix, pb), self._pipeline(False, pb)
        self.marked = np.array([p.piece.startswith(MARK) for p in self.proto.pieces])
        self.prefix = spec.add_dummy_prefix
        self.known: dict[str, bytes] = {}
        self.changed: set[str] = set()

    def _pipeline(self, prefix: bool, pb):
        from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

        spec, trained, kind = self.proto.normalizer_spec, self.proto.trainer_spec, pb.ModelProto.SentencePiece
        pieces = [(p.piece, p.score) for p in self.proto.pieces]
        unknown = next(n for n, p in enumerate(self.proto.pieces) if p.type == kind.UNKNOWN)
        if trained.model_type == pb.TrainerSpec.UNIGRAM:
            hidden = [(p, s if self.proto.pieces[n].type != kind.CONTROL else -1e6) for n, (p, s) in enumerate(pieces)]
            model = models.Unigram(hidden, unknown, trained.byte_fallback)
        elif trained.model_type == pb.TrainerSpec.BPE:
            ids = {p: n for n, (p, _) in enumerate(pieces)}
            model = models.BPE(ids, self._merges(kind), unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=trained.byte_fallback)
        else:
            raise ValueError("only BPE and unigram models are supported")
        steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
        if spec.remove_extra_whitespaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        steps += [normalizers.Prepend(MARK)] if prefix else []
        tokenizer = Tokenizer(model)
        tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        if self.by_word:
            tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*|[^{MARK}]+"), "isolated")
        tokenizer.decoder = decoders.Sequence([
            decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if prefix else []),
        ])
        return tokenizer

    def _merges(self, kind) -> list[tuple[str, str]]:
        """Every way to join two pieces into a third, best score of the result first.

        SentencePiece takes the leftmost of joins with equal scores, so a run of
        blanks grows from its left end: there the longest left piece comes first.
        """
        score = {p.piece: p.score for p in self.proto.pieces if p.type in (kind.NORMAL, kind.USER_DEFINED)}
        joins = [(-s, -at, p[:at], p[at:]) for p, s in score.items() for at in range(1, len(p)) if p[:at] in score and p[at:] in score]
        return [(left, right) for *_, left, right in sorted(joins)]

    def _groups(self, texts: list[str]) -> Iterator[list[tuple[int, list[str]]]]:
        """Words by row, for about PART characters at a time; very long texts are cut before a word."""
        group, size = [], 0
        for row, text in enumerate(texts):
            text, begin = " " + text if self.prefix and text else text, 0
            while begin < len(text):
                cut = _word_end(text, begin + PART) if len(text) - begin > PART else None
                end = cut.end() if cut else len(text)
                group.append((row, _words(text[begin:end])))
                size, begin = size + end - begin, end
                if size >= PART:
                    yield group
                    group, size = [], 0
        yield group

    def _learn(self, words: set[str]) -> None:
        """Encode words not met lately, by all threads of the task, and note those that don't decode to themselves."""
        fresh = words - self.known.keys()
        if len(self.known) + len(fresh) > KNOWN_WORDS:
            self.known.clear()
            self.changed.clear()
            fresh = words
        simple = [w for w in fresh if w[0] in BLANKS and w[-1] not in BLANKS and w[1:2] not in BLANKS]
        other = sorted(fresh.difference(simple))
        # words with one blank in front are encoded in long rows, since each begins where a piece has the mark
        rows = [simple[at : at + ROW_WORDS] for at in range(0, len(simple), ROW_WORDS)]
        encoded = [np.array(e.ids, dtype=np.int32) for e in self.rest.encode_batch_fast(["".join(r) for r in rows] + other, add_special_tokens=False)]
        decoded = self.rest.decode_batch(encoded, skip_special_tokens=False)
        for row, ids, back in zip(rows, encoded, decoded):
            data, at = ids.tobytes(), [*(4 * np.flatnonzero(self.marked[ids])).tolist(), 4 * len(ids)]
            self.known.update(zip(row, map(data.__getitem__, map(slice, at, at[1:])), strict=True))
            if back != "".join(row):
                self.changed.update(w for w in row if MARK in w or self.rest.decode(np.frombuffer(self.known[w], dtype=np.int32)) != w)
        self.known.update(zip(other, (ids.tobytes() for ids in encoded[len(rows) :])))
        self.changed.update(w for w, back in zip(other, decoded[len(rows) :]) if w != back)

    def encode_exact(self, texts: Texts) -> tuple[list[np.ndarray], list[bool]]:
        """Ids of each text, and whether they decode to the text; a NULL text counts as empty."""
        texts = [t or "" for t in texts]
        if not (self.by_word and self.plain):
            ids = [np.array(e.ids, dtype=np.int32) for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]
            return ids, [back == t for back, t in zip(self.decode(ids), texts)]
        found, exact = [[] for _ in texts], [True] * len(texts)
        for group in self._groups(texts):
            self._learn(set().union(*(words for _, words in group)))
            for row, words in group:
                found[row].append(b"".join(map(self.known.__getitem__, words)))
                exact[row] = exact[row] and (not self.changed or self.changed.isdisjoint(words))
        return [np.frombuffer(b"".join(parts), dtype=np.int32) for parts in found], exact

    def encode(self, texts: Texts) -> list[np.ndarray]:
        return self.encode_exact(texts)[0]

    def decode(self, ids: Sequence[Sequence[int]]) -> list[str]:
        """The texts; a blank marker in the original comes back as a blank."""
        return self.whole.decode_batch(ids, skip_special_tokens=False)

    def verify(self, texts: Texts = ()) -> None:
        """Compare ids with the SentencePiece library for every piece of the model and for ``texts``."""
        from sentencepiece import SentencePieceProcessor

        own = SentencePieceProcessor(model_file=self.path)
        probes = [p.piece.replace(MARK, " ") for p in self.proto.pieces] + [t or "" for t in texts]
        probes += [" ".join(probes[n : n + 50]) for n in range(0, len(probes), 50)] + ["", " ", "  a  b ", "é世\U0001f600\x00\t\n"]
        for text, ids in zip(probes, self.encode(probes)):
            if own.encode(text) != ids.tolist():
                raise ValueError(f"ids differ from those of SentencePiece for {text[:80]!r}")


_word_end = re.compile(f"[^ {MARK}](?=[ {MARK}])").search
#: A word with the blanks before it; joined, they give the text.
_words = re.compile(f"[ {MARK}]+[^ {MARK}]*|[^ {MARK}]+").findall


@lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    """The codec of a model file, built once per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
    return Codec(path)


def _shipped(docs: DataFrame, path: str) -> str:
    """Send the model file to all executors; returns the name to find it by."""
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, model: str, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``ids`` (array of int), ``n_tokens`` and ``exact`` to every row.

    ``model`` is the path of a SentencePiece model file on the driver. Its ids
    are compared with the SentencePiece library over the whole vocabulary before
    the job starts, which raises an error if they differ. ``exact`` says whether
    decoding the ids gives the text back; it fails only for texts that hold the
    blank marker or that the model's normaliser changes. NULL and empty texts
    have no ids and are exact. Whole texts are encoded. Columns of these names are replaced.
    """
    codec(model).verify()
    name = _shipped(docs, model)

    def start():
        own = copy(codec(SparkFiles.get(name)))  # shares the pipelines, but its word cache goes when the task ends
        own.known, own.changed = {}, set()

        def encode(texts: Texts) -> list:
            ids, exact = own.encode_exact(texts)
            lengths = np.array([len(i) for i in ids])
            column = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(np.concatenate(ids)))
            return [column, lengths.astype(np.int64), exact]

        return encode

    return with_text_columns(docs, "ids array<int>, n_tokens long, exact boolean", start, text, keep)


def decode_ids(encoded: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace or add ``text``, decoded from the ids; NULL ids give a NULL text."""
    name, kept = _shipped(encoded, model), encoded.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(SparkFiles.get(name))
        for batch in batches:
            found = [None if i is None else own.decode([i])[0] for i in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, text])

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(text, T.StringType())]))
