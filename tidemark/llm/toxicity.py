"""Toxicity scores from compression distance.

Zstandard dictionaries are built from labelled texts: one of ordinary text, one
that also has trained passages of toxic texts, and one that also has the words
that set them apart. Every window of a text is compressed with each. Where a
toxic one gives the shorter result, the window holds toxic wording: abuse
phrased in common words gains by the passages, single insults by the words,
also in forms that no training text had. How often and by how much this happens
in a text is turned into a probability, calibrated on labelled texts that the
dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.text import utf8_slices

WINDOW_WORDS = 24
SAMPLE_TEXTS = 12_000
SAMPLE_CHARS = 50_000
LEAST_TOXIC = 0.3
_LEVEL = 16
_PREFIX = 5
_ORDINARY_BYTES = 32 << 10
_TOXIC_BYTES = 8 << 10
_TRAINED_TEXTS = 3000
_FEATURES = 16


def _normal(text: bytes) -> tuple[bytes, int]:
    """Lower-case words with a blank around each, and their number."""
    words = text.lower().split()
    return b" " + b" ".join(words) + b" " if words else b" ", len(words)


def _windows(texts: list[bytes], size: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts joined, and of each window of ``size`` words its offset, length and text."""
    normal = [_normal(t) for t in texts]
    data = b"".join(t for t, _ in normal)
    words = np.array([n for _, n in normal], dtype=np.int64)
    blanks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 32)
    first_blank = np.cumsum(words + 1) - words - 1
    per_text = -(-words // size)
    text = np.repeat(np.arange(len(texts)), per_text)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * size
    stop = np.minimum(start + size, words[text])
    offset = blanks[first_blank[text] + start]
    return data, offset, blanks[first_blank[text] + stop] + 1 - offset, text


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    options = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0,
        write_dict_id=0)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=options)


def _lengths(compressor: zstandard.ZstdCompressor, data: bytes, offset: np.ndarray,
             length: np.ndarray) -> np.ndarray:
    if not len(offset):
        return np.zeros(0, dtype=np.int64)
    segments = np.stack([offset, length], axis=1).astype(np.uint64).tobytes()
    done = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data, segments), threads=1)
    return np.fromiter(map(len, done), np.int64, len(offset))


class _Distance:
    """Compression distances of texts to ordinary text and to each toxic content."""

    def __init__(self, ordinary: bytes, *toxic: bytes) -> None:
        # Ordinary text is nearest to the end in all, so it costs the same in all.
        self._ordinary, self._toxic = _compressor(ordinary), [_compressor(t + ordinary) for t in toxic]

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Per text: for each toxic content largest, total and mean gain and windows by gain; and size."""
        data, offset, length, text = _windows(texts, WINDOW_WORDS)
        plain, n = _lengths(self._ordinary, data, offset, length), len(texts)
        windows = np.maximum(np.bincount(text, minlength=n), 1)
        columns = [np.ones(n)]
        for compressor in self._toxic:
            gain = np.maximum(plain - _lengths(compressor, data, offset, length), 0)
            largest = np.zeros(n, dtype=np.int64)
            np.maximum.at(largest, text, gain)
            total = np.bincount(text, gain, n)
            counts = [np.log1p(np.bincount(text, gain >= least, n)) for least in (1, 2, 4, 6)]
            columns += [np.minimum(largest, 12), np.log1p(total), total / windows, *counts]
        return np.stack([*columns, np.log(windows)], axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """The contents of the dictionaries and the weights of the calibrated score."""

    ordinary: bytes
    passages: bytes
    words: bytes
    weights: np.ndarray

    def scorer(self):
        distance = _Distance(self.ordinary, self.passages, self.words)
        return lambda texts: 1 / (1 + np.exp(-(distance.features(texts) @ self.weights)))


def _toxic_words(texts: list[tuple[bytes, int]]) -> list[bytes]:
    """Words whose beginnings mark toxic texts, the most frequent last."""
    seen = {0: Counter(), 1: Counter()}
    for text, label in texts:
        seen[label].update({w[:_PREFIX] for w in text.lower().split()})
    n = Counter(label for _, label in texts)
    least = 3 + n[1] // 500
    marks = {p for p, k in seen[1].items()
             if k >= least and k / n[1] > 8 * (seen[0][p] + 1) / (n[0] + 1)}
    found = Counter(w for text, label in texts if label for w in set(text.lower().split())
                    if w[:_PREFIX] in marks)
    return sorted(found, key=lambda w: (found[w], w))


def _trained_content(texts: list[bytes], size: int) -> bytes:
    """A dictionary of ``size`` bytes trained on the first ``_TRAINED_TEXTS`` texts."""
    texts = texts[:_TRAINED_TEXTS]
    data, offset, length, _ = _windows(texts, 4)
    samples = [data[a:a + n] for a, n in zip(offset.tolist(), length.tolist())]
    samples = np.random.default_rng(0).permutation(np.array(samples, dtype=object))[:200_000].tolist()
    try:
        return zstandard.train_dictionary(size, samples, k=48, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        return data[-size:]


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method."""
    middle, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    middle[0], spread[0] = 0, 1
    scaled, weights = (features - middle) / spread, np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(scaled @ weights, -30, 30)))
        slope = scaled.T @ (labels - p) - 0.1 * weights
        curve = (scaled * (p * (1 - p))[:, None]).T @ scaled + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    weights = weights / spread
    weights[0] -= weights[1:] @ middle[1:]
    return weights


def _dictionaries(texts: list[tuple[bytes, int]]) -> tuple[bytes, bytes, bytes]:
    """Ordinary text, toxic passages and toxic words of labelled texts."""
    return (_trained_content([t for t, label in texts if not label], _ORDINARY_BYTES) or b" ",
            _trained_content([t for t, label in texts if label], _TOXIC_BYTES),
            (b" " + b" ".join(_toxic_words(texts)) + b" ")[-_TOXIC_BYTES:])


def _labelled_features(docs: DataFrame, contents: tuple[bytes, bytes, bytes]) -> np.ndarray:
    """The features of whole texts, computed where the texts are, each row followed by its label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = _Distance(*contents)
        for batch in batches:
            for start, stop, texts in utf8_slices(batch["text"]):
                rows = np.column_stack([distance.features(texts), batch["toxic"][start:stop].to_numpy()])
                yield pa.record_batch({"features": pa.array(rows.tolist(), pa.list_(pa.float64()))})
    rows = docs.select("text", "toxic").mapInArrow(run, "features array<double>").collect()
    return np.array(sorted(r["features"] for r in rows)).reshape(-1, _FEATURES + 1)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for measuring accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit a model to documents with a label (``doc_id, toxic``) that aren't held out.

    Takes at most ``sample_texts`` labelled texts, chosen by hash. Two thirds
    are for the dictionaries: the first ``SAMPLE_CHARS`` characters of each come
    to the driver, and passages are trained on at most 3,000 texts of a label.
    The score is calibrated on the other third, on whole texts, of which only
    the features are collected. Null texts and labels are left out. Without
    labels every score is near 0.
    """
    chosen = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts))
    texts, check = docs.where("text IS NOT NULL").select("doc_id", "text"), F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rows = (texts.select("doc_id", F.left("text", F.lit(SAMPLE_CHARS)).alias("text"))
            .join(F.broadcast(chosen.where(~check)), "doc_id").collect())
    rows.sort(key=lambda r: (hash(r["doc_id"] * 2654435761 % 2**32), r["doc_id"], r["text"]))
    contents = _dictionaries([(r["text"].encode(), r["toxic"]) for r in rows])
    features = _labelled_features(texts.join(F.broadcast(chosen.where(check)), "doc_id"), contents)
    weights = _calibrate(features[:, :-1], features[:, -1]) if len(features) else np.r_[-30.0, np.zeros(_FEATURES - 1)]
    return ToxicityModel(*contents, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column`` added: 0 to 1, higher for toxic texts.

    Whole texts are scored; null counts as empty, and a text without words gets
    the score of one without toxic wording. A column of that name is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            for start, stop, texts in utf8_slices(batch["text"]):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score(texts))],
                                                 names=[*part.schema.names, column])
    docs = docs.drop(column)
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = LEAST_TOXIC) -> DataFrame:
    """``docs`` without the texts that score ``least`` or more."""
    columns = docs.columns
    score = "toxicity_" + max(columns, key=len)  # longer than any column, so none is replaced
    return score_toxicity(docs, fit_toxicity(docs, labels), score).where(F.col(score) < least).select(*columns)
