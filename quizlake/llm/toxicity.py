"""Toxicity scores from a sparse linear classifier that ignores which group a text mentions.

The classifier reads the presence of words and of word beginnings (so that inflected insults
count). While it learns, the group names in each labelled text are swapped for other names, and
the change of the score is penalised. A text that merely mentions a group therefore scores like
the same text about anybody else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.words import Words, hash_spans, map_texts, slices, split_words, translation

#: Names of groups, any of which can stand for another; the first is neutral.
GROUP_TERMS = (
    "people women men girls boys muslims christians jews hindus buddhists atheists gays lesbians "
    "bisexuals transgender straight black white asian african european american latino indian "
    "chinese arab immigrants refugees foreigners natives disabled deaf blind elderly young "
    "frauen männer muslime christen juden ausländer flüchtlinge femmes hommes musulmans chrétiens "
    "juifs étrangers réfugiés mujeres hombres musulmanes cristianos judíos extranjeros refugiados"
).split()

#: Bytes of the word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Texts that the classifier learns from at most, taken evenly by a hash of their id.
MAX_LABELLED = 16_000
#: A feature must occur in so many labelled texts.
MIN_TEXTS = 3
PASSES = 4
#: Per-coordinate learning rate, and weight of the penalties on size, on presence and on swaps.
RATE, RIDGE, LASSO, SWAP_PENALTY = 3.0, 1.0, 3.0, 1.0

LETTERS = translation(b"0123456789abcdefghijklmnopqrstuvwxyz")
#: Bits of the table that tells quickly that a feature has no weight.
TABLE_BITS = 20


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, and the score of a text without any of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def word_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature hashes with the positions of their words, whole words first."""
    yield hash_spans(words.data, words.starts, words.ends), np.arange(len(words.starts))
    for size in BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts > size)
        starts = words.starts[longer]
        yield hash_spans(words.data, starts, starts + size) + np.uint64(size), longer


def distinct_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: hashes, and the text of each, ordered by text."""
    text = words.text_of_word()
    hashes, owner = zip(*((h, text[at]) for h, at in word_features(words)))
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def places(features: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions in the sorted ``features`` of those wanted hashes that it holds."""
    if not len(features):
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(features, wanted), len(features) - 1)
    return at[features[at] == wanted]


def group_swaps(features: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each group name, its feature ids and those of its substitute (the next name, or neutral)."""
    own = [distinct_features(split_words(pa.array([term]), LETTERS))[0] for term in GROUP_TERMS]
    known = [places(features, f) for f in own]
    swaps = []
    for i, _ in enumerate(GROUP_TERMS):
        other = 0 if i % 2 else (i + 2) % len(GROUP_TERMS)
        swaps.append((np.setdiff1d(known[i], known[other]), np.setdiff1d(known[other], known[i])))
    return swaps


def fit(texts: list[np.ndarray], labels: np.ndarray, swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Learns from the distinct feature hashes of each text by per-coordinate proximal steps."""
    if not len(texts):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -5.0)
    features, seen = np.unique(np.concatenate(texts), return_counts=True)
    features = features[seen >= min(MIN_TEXTS, len(texts))]
    rows = [places(features, t) for t in texts]
    names = split_words(pa.array([" ".join(GROUP_TERMS)]), LETTERS).hashes()
    swaps = group_swaps(features)
    mentions = [np.flatnonzero(np.isin(names, t)) for t in texts]
    size = len(features)
    gradient_sum, squares, weights = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    rate = np.clip(labels.mean(), 0.01, 0.99)
    weights[size] = np.log(rate / (1 - rate))

    def step(at: np.ndarray, slope: float) -> None:
        """Moves the weights of some features; small ones stay at exactly 0."""
        total = squares[at] + slope * slope
        gradient_sum[at] += slope - (np.sqrt(total) - np.sqrt(squares[at])) / RATE * weights[at]
        squares[at] = total
        z = gradient_sum[at]
        weights[at] = -np.sign(z) * np.maximum(np.abs(z) - LASSO, 0) / ((1 + np.sqrt(total)) / RATE + RIDGE)

    for turn in range(PASSES):
        for i in np.random.default_rng(turn).permutation(len(rows)):
            row = rows[i]
            score = 1 / (1 + np.exp(-np.clip(weights[row].sum() + weights[size], -30, 30)))
            step(row, score - labels[i])
            squares[size] += (score - labels[i]) ** 2
            weights[size] -= RATE * (score - labels[i]) / (1 + np.sqrt(squares[size]))
            for name in mentions[i]:
                lost, gained = swaps[name]
                change = weights[gained].sum() - weights[lost].sum()
                if change:
                    step(gained, swap_penalty * change)
                    step(lost, -swap_penalty * change)
    used = np.flatnonzero(weights[:size])
    return ToxicityModel(features[used], weights[used], float(weights[size]))


def train_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fits the classifier in one task on labelled texts, which must be a bounded sample.

    Only the distinct features of the texts are held, and only the weights come back. Rows
    without a label are left out; without any row, every text scores low.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, owner = distinct_features(split_words(part["text"], LETTERS))
                texts += np.split(hashes, np.searchsorted(owner, np.arange(1, len(part))))
                labels.append(part["label"].to_numpy(zero_copy_only=False))
        model = fit(texts, np.concatenate(labels) if labels else np.zeros(0))
        yield pa.RecordBatch.from_pydict({
            "features": [model.features.astype("<u8").tobytes()],
            "weights": [model.weights.astype("<f8").tobytes()],
            "bias": [model.bias],
        })

    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"))
    fitted = rows.where("label IS NOT NULL").repartition(1).mapInArrow(run, "features binary, weights binary, bias double")
    row = fitted.collect()
    if not row:
        return fit([], np.zeros(0))
    return ToxicityModel(np.frombuffer(row[0][0], "<u8"), np.frombuffer(row[0][1], "<f8"), row[0][2])


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """Texts with their ``toxic`` label: all of them, or ``limit`` labels chosen by a hash of the id."""
    chosen = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``df`` with the toxicity of each whole text in column ``score``: 0 to 1, higher is more toxic.

    Null and empty texts get the score of a text without any known feature.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    low = np.uint64((1 << TABLE_BITS) - 1)

    def compute(rows: pa.RecordBatch) -> list:
        model = shared.value
        maybe = np.zeros(1 << TABLE_BITS, bool)
        maybe[model.features & low] = True
        words = split_words(rows[text], LETTERS)
        owner = words.text_of_word()
        found, where = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for hashes, at in word_features(words):
            hits = np.flatnonzero(maybe[hashes & low])
            place = np.searchsorted(model.features, hashes[hits])
            known = model.features[np.minimum(place, len(model.features) - 1)] == hashes[hits] if len(hits) else place > 0
            found.append(place[known])
            where.append(owner[at[hits[known]]])
        size = max(len(model.features), 1)
        pairs = np.unique(np.concatenate(where) * size + np.concatenate(found))
        logit = model.bias + np.bincount(
            pairs // size, model.weights[pairs % size] if len(pairs) else None, len(rows)
        )[: len(rows)]
        return [1 / (1 + np.exp(-np.clip(logit, -30, 30)))]

    return map_texts(df, text, {score: "double"}, compute)
