"""Toxicity scores by a small convolutional text classifier.

Words and their beginnings are hashed to embeddings, so that inflected forms of
a known word count too.  Filters of several widths slide over them, and each
filter keeps its strongest response (max pooling), so one insult in a long
text counts as much as in a short one.  Training runs in numpy on a bounded
sample.  The decision threshold is calibrated for each language, which is
guessed from the words, and scores are shifted so that it lies at 0.5.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
BEGINNINGS = (4, 5, 6)
BUCKETS = 1 << 20
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
EPOCHS = 3
LEAST_DOCUMENTS = 5
LEAST_CALIBRATION = 10
PIECE = 1 << 16
BLOCK_CHARS = 16_000_000


@dataclass
class Classifier:
    """Weights of a fitted classifier.

    ``places`` names the row of each hash bucket in ``embeddings`` and
    ``languages``; row 0 stands for the unknown ones.  ``taps`` maps an embedding
    to its part in every filter, ``FILTERS`` columns per place in a window.
    """

    places: np.ndarray
    embeddings: np.ndarray
    taps: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    constant: float
    languages: np.ndarray
    thresholds: np.ndarray

    def pooled(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter over a text and its window's start.

        ``parts`` has a row per word.  Windows may reach beyond both ends.
        """
        best, place, column = [], [], 0
        for width in WIDTHS:
            response = np.zeros((len(parts) + width - 1, FILTERS), np.float32)
            for j in range(width):
                at = width - 1 - j
                response[at : at + len(parts)] += parts[:, column : column + FILTERS]
                column += FILTERS
            top = response.argmax(axis=0) if len(response) else np.zeros(FILTERS, int)
            best.append(response[top, range(FILTERS)] if len(response) else np.zeros(FILTERS, np.float32))
            place.append(top - width + 1)
        return np.concatenate(best), np.concatenate(place)

    def logit(self, strongest: np.ndarray) -> float:
        return float(np.maximum(strongest + self.bias, 0) @ self.output + self.constant)

    def scores(self, texts: list[str]) -> list[float]:
        """Score of each text, from 0 to 1; 0.5 is the threshold of its language."""
        words, known = numbered(texts)
        own = self.places[features(known)]
        parts, languages = summed(self.embeddings, own) @ self.taps, summed(self.languages, own)
        found = []
        for ids in words:
            strongest = np.full(len(self.bias), -np.inf, np.float32)
            language = np.zeros(self.languages.shape[1])
            # Pieces overlap by a window, so that no window is lost between them.
            for at in range(0, max(1, len(ids)), PIECE):
                piece = ids[max(0, at - WIDTHS[-1] + 1) : at + PIECE]
                strongest = np.maximum(strongest, self.pooled(parts[piece])[0])
                language += languages[piece].sum(axis=0)
            found.append(self.logit(strongest) - self.thresholds[language.argmax()])
        return (1 / (1 + np.exp(-np.clip(found, -500, 500)))).tolist()


def numbered(texts: list[str]) -> tuple[list[np.ndarray], dict[str, int]]:
    """Each text's lower-cased words as numbers, and the number of each word."""
    known: defaultdict[str, int] = defaultdict()
    known.default_factory = known.__len__
    return [np.fromiter(map(known.__getitem__, WORD.findall(t.lower())), np.int64) for t in texts], known


def features(words: Iterable[str]) -> np.ndarray:
    """Hash buckets of each word and its beginnings; 0 where it is too short."""

    def of(word: str) -> Iterator[int]:
        yield zlib.crc32(word.encode("utf-8", "replace")) % BUCKETS
        for length in BEGINNINGS:
            yield zlib.crc32(f"{word[:length]}*".encode("utf-8", "replace")) % BUCKETS if len(word) >= length else 0

    return np.array([tuple(of(w)) for w in words], np.int64).reshape(-1, 1 + len(BEGINNINGS))


def summed(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``table`` that each row of ``ids`` names."""
    return sum(table.take(column, axis=0) for column in ids.T)


def _best_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """Threshold with the highest F1, midway between the neighbouring logits."""
    order = np.argsort(-logits, kind="stable")
    right = np.cumsum(labels[order])
    f1 = 2 * right / (np.arange(1, len(order) + 1) + labels.sum())
    ends = np.flatnonzero(np.append(np.diff(logits[order]) != 0, True))
    at = ends[f1[ends].argmax()]
    below = logits[order[at + 1]] if at + 1 < len(order) else logits[order[at]] - 1
    return float((logits[order[at]] + below) / 2)


def train(docs: list[str], labels: np.ndarray, languages: list[str | None], seed: int = 7) -> Classifier:
    """Fit the classifier; every fourth text only calibrates."""
    rng = np.random.default_rng(seed)
    words, known = numbered(docs)
    vocabulary = features(known)
    names = sorted({x for x in languages if x is not None})
    language = np.array([names.index(x) if x is not None else -1 for x in languages], int)
    calibrates = np.arange(len(docs)) % 4 == 3
    fitted = np.flatnonzero(~calibrates)
    share = max(labels[fitted].mean() if len(fitted) else 0.5, 1e-3)

    # A word starts from how much more often than expected toxic texts hold it.
    frequency, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for i in fitted:
        own = np.unique(vocabulary[words[i]])
        frequency[own] += 1
        toxic[own] += labels[i]
    frequency[0] = 0
    common = np.flatnonzero(frequency >= LEAST_DOCUMENTS)
    places = np.zeros(BUCKETS, np.int32)
    places[common] = np.arange(1, len(common) + 1)
    vocabulary = places[vocabulary]
    texts = [vocabulary[ids] for ids in words]
    embeddings = np.zeros((len(common) + 1, DIMENSIONS), np.float32)
    embeddings[1:] = rng.normal(0, 0.02, (len(common), DIMENSIONS))
    excess = (toxic - share * frequency)[common] / np.sqrt(share * frequency[common])
    embeddings[1:, 0] += np.clip(excess / 10, -1, 1)
    profile = np.full((len(embeddings), max(1, len(names))), 0.1)
    for i in fitted:
        if language[i] >= 0:
            profile[:, language[i]] += np.bincount(texts[i].ravel(), minlength=len(profile))
    profile = np.log(profile / profile.sum(axis=0))
    profile -= profile.mean(axis=1, keepdims=True)
    profile[0] = 0

    taps = rng.normal(0, 0.1, (DIMENSIONS, FILTERS * sum(WIDTHS))).astype(np.float32)
    taps[0] += 0.5
    size = FILTERS * len(WIDTHS)
    model = Classifier(
        places, embeddings, taps, np.zeros(size, np.float32), np.full(size, 0.2, np.float32), -1.0, profile.astype(np.float32),
        np.zeros(max(1, len(names))),
    )
    first = np.repeat(np.cumsum([0, *WIDTHS[:-1]]) * FILTERS, FILTERS) + np.tile(range(FILTERS), len(WIDTHS))
    widths = np.repeat(WIDTHS, FILTERS)
    # The squared gradients so far set each weight's step (Adagrad).
    seen = [np.full(x.shape, 1e-2, np.float32) for x in (embeddings, taps, model.bias, model.output)]
    for epoch in range(EPOCHS):
        for i in rng.permutation(fitted):
            ids = texts[i]
            strongest, place = model.pooled(summed(embeddings, ids) @ taps)
            active = np.maximum(strongest + model.bias, 0)
            error = 1 / (1 + np.exp(-np.clip(active @ model.output + model.constant, -30, 30))) - labels[i]
            error *= 0.5 / (share if labels[i] else 1 - share)
            back = error * model.output * (active > 0)
            model.constant -= 0.02 * error
            for weights, step, total in ((model.output, error * active, seen[3]), (model.bias, back, seen[2])):
                total += step**2
                weights -= 0.05 * step / np.sqrt(total)
            for j in range(WIDTHS[-1]):
                at = place + j
                inside = (j < widths) & (at >= 0) & (at < len(ids)) & (back != 0)
                rows, columns, slope = ids[at[inside]], first[inside] + j * FILTERS, back[inside]
                on_taps, on_words = embeddings[rows].sum(axis=1) * slope[:, None], taps[:, columns].T * slope[:, None]
                seen[1][:, columns] += on_taps.T**2
                taps[:, columns] -= 0.05 * on_taps.T / np.sqrt(seen[1][:, columns])
                for part in rows.T:
                    own, change = part[part > 0], on_words[part > 0]
                    np.add.at(seen[0], own, change**2)
                    np.add.at(embeddings, own, -0.05 * change / np.sqrt(seen[0][own]))
    held = np.flatnonzero(calibrates) if labels[calibrates].any() else np.arange(len(texts))
    if len(held) and labels[held].any():
        logits = np.array([model.logit(model.pooled(summed(embeddings, texts[i]) @ taps)[0]) for i in held])
        guessed = np.array([profile[texts[i]].sum(axis=(0, 1)).argmax() for i in held])
        model.thresholds[:] = _best_threshold(logits, labels[held])
        for k in range(len(names)):
            own = guessed == k
            if labels[held][own].sum() >= LEAST_CALIBRATION:
                model.thresholds[k] = _best_threshold(logits[own], labels[held][own])
    return model


def fit(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> Classifier:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with nulls are left
    out, the highest of repeated labels counts); ``docs`` has ``doc_id``,
    ``text`` and ``lang``, from which the words of each language are learnt.
    Without any label the classifier finds nothing.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    rows = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("lang").cast("string"))
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", F.col("toxic").cast("int"), "lang", "text")
        .toPandas()
        .sort_values(["doc_id", "text"])
    )
    return train(
        rows["text"].tolist(), rows["toxic"].to_numpy(int), [x if isinstance(x, str) else None for x in rows["lang"]]
    )


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to ``docs``.

    Only ``text`` is read; a null text scores as an empty one.  Columns of
    these names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), F.coalesce("text", F.lit("")).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, block, size = batch.column(len(kept)), [], [], 0
            for text in texts:
                block.append(text.as_py())
                size += len(block[-1])
                if size >= BLOCK_CHARS:
                    found += shared.value.scores(block)
                    block, size = [], 0
            found += shared.value.scores(block)
            scores = pa.array(found, pa.float64())
            predicted = pa.array([int(x >= 0.5) for x in found], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], scores, predicted], names=[*kept, "score", "predicted"]
            )

    schema = docs.select(*(F.col(f"`{c}`") for c in kept)).schema.add("score", "double").add("predicted", "integer")
    return rows.mapInArrow(run, schema)
