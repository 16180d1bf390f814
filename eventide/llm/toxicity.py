"""Toxic spans and document scores with a linear-chain conditional random field.

The field tags each word as clean or toxic from its spelling (the word and its first bytes) and its neighbours' tags.
Labels are given for documents only, so a word of a toxic document counts as toxic when it has a feature that clean
documents lack; the field is trained on those tags. Forward-backward marginals give each word's probability, which
make up the document's score and the offending offsets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.language import LETTERS, fold
from eventide.llm.textmap import list_array, map_texts
from eventide.llm.wordhash import BASE, Words, mix, split_words, text_bytes

PREFIXES = (3, 4, 5, 6)  # bytes
LONGEST = 256  # words that are tagged as one chain; longer sentences are cut into several
EVIDENCE = 18.0  # log-likelihood ratio from which a feature marks toxic documents
RARE = 0.05  # and how often clean documents may have it, against toxic ones
FOLDED = np.arange(256, dtype=np.uint64)
FOLDED[ord("A"):ord("Z") + 1] += np.uint64(32)
SENTENCE_END = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


def word_features(words: Words, which: np.ndarray) -> np.ndarray:
    """Hashes of the chosen words' features: the word itself, then its prefixes (0 where the word is shorter)."""
    starts, sizes = words.starts[which], words.ends[which] - words.starts[which]
    out = np.zeros((len(which), len(PREFIXES) + 1), np.uint64)
    out[:, 0] = words.hashes[which]
    hashes = np.zeros(len(which), np.uint64)
    for k in range(PREFIXES[-1]):
        own = np.minimum(starts + k, len(words.data) - 1)
        hashes = (hashes + FOLDED[words.data[own]] + np.uint64(1)) * BASE
        if k + 1 in PREFIXES:
            out[:, 1 + PREFIXES.index(k + 1)] = np.where(sizes > k, mix(hashes), 0)
    return out


def chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each chain: a sentence of one text, in parts of at most ``LONGEST`` words."""
    count = len(words.hashes)
    opens = np.zeros(count + 1, bool)
    opens[words.first] = True
    after = np.minimum(words.ends, len(words.data) - 1)
    opens[1:] |= SENTENCE_END[words.data[after]]
    first = np.flatnonzero(opens[:-1])
    parts = -(-np.diff(np.append(first, count)) // LONGEST)
    inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(first, parts) + inner * LONGEST
    return first, np.diff(np.append(first, count))


class ToxicField:
    """A two-state conditional random field over words."""

    def __init__(self):
        self.features = np.zeros(1, np.uint64)  # sorted hashes; the first stands for a missing feature
        self.weights = np.zeros(1)
        self.bias = -4.0
        self.links = np.zeros((2, 2))  # log-potentials between neighbouring tags
        self.slope, self.offset = 0.0, -10.0  # from evidence to the document's log-odds

    def word_scores(self, features: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        return np.where(self.features[place] == features, self.weights[place], 0).sum(axis=1) + self.bias

    def marginals(self, scores: np.ndarray, first: np.ndarray, sizes: np.ndarray,
                  pairs: np.ndarray | None = None) -> np.ndarray:
        """Probability that each word is toxic, by forward-backward on all chains at once.

        Both passes keep the ratio of the toxic to the clean state. ``pairs`` receives the expected tag pairs.
        """
        order = np.argsort(-sizes, kind="stable")
        first, sizes = first[order], sizes[order]
        (cc, ct), (tc, tt) = np.exp(self.links)
        odds = np.exp(np.clip(scores, -30, 30))
        forward, backward = odds.copy(), np.ones(len(odds))
        active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")  # chains longer than t
        for t in range(1, len(active)):
            at = first[:active[t]] + t
            last = forward[at - 1]
            forward[at] *= (last * tt + ct) / (last * tc + cc)
        for t in range(len(active) - 1, 0, -1):
            at = first[:active[t]] + t
            coming = odds[at] * backward[at]
            backward[at - 1] = (tc + tt * coming) / (cc + ct * coming)
            if pairs is not None:
                last = forward[at - 1]
                joint = np.stack([np.full(len(at), cc), ct * coming, last * tc, last * tt * coming])
                pairs += (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        both = forward * backward
        return both / (1 + both)

    def fit(self, features: np.ndarray, place: np.ndarray, tags: np.ndarray, first: np.ndarray, sizes: np.ndarray,
            steps: int = 60, rate: float = 0.5, decay: float = 1e-4) -> None:
        """Maximise the likelihood of the words' tags with adaptive gradient steps."""
        linked = np.ones(len(tags), bool)
        linked[first] = False
        later = np.flatnonzero(linked)
        seen = np.bincount(2 * tags[later - 1] + tags[later], minlength=4).reshape(2, 2)
        self.features, at = np.unique(np.append(features, np.uint64(0)), return_inverse=True)
        at = at[:-1].reshape(features.shape)
        self.weights = np.zeros(len(self.features))
        speed, link_speed, bias_speed = np.full(len(self.weights), 1e-3), np.full((2, 2), 1e-3), 1e-3
        for _ in range(steps):
            pairs = np.zeros((2, 2))
            scores = self.weights[at].sum(axis=1) + self.bias
            wrong = tags - self.marginals(scores[place], first, sizes, pairs)
            by_word = np.bincount(place, wrong, len(features))
            slope = np.bincount(at.ravel(), np.repeat(by_word, at.shape[1]), len(self.weights)) - decay * self.weights
            slope[0] = 0
            speed += slope ** 2
            self.weights += rate * slope / np.sqrt(speed)
            bias_speed += wrong.sum() ** 2
            self.bias += rate * wrong.sum() / np.sqrt(bias_speed)
            slope = seen - pairs - decay * self.links
            link_speed += slope ** 2
            self.links += rate * 0.2 * slope / np.sqrt(link_speed)
        used = np.abs(self.weights) > 0.01
        used[0] = True
        self.features, self.weights = self.features[used], self.weights[used]

    def tag(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Words, each word's probability of being toxic, and each text's evidence (its log-odds of any toxic word)."""
        words = split_words(texts, LETTERS, fold_case=True)
        if not len(words.hashes):
            return words, np.zeros(0), np.full(len(texts), -20.0)
        place, distinct = pd.factorize(words.hashes)
        sample = np.empty(len(distinct), np.int64)
        sample[place[::-1]] = np.arange(len(place))[::-1]
        chance = self.marginals(self.word_scores(word_features(words, sample))[place], *chains(words))
        none = np.append(0, np.cumsum(-np.log1p(-np.minimum(chance, 1 - 1e-9))))
        none = np.maximum(none[words.first[1:]] - none[words.first[:-1]], 1e-9)  # minus log chance of no toxic word
        return words, chance, np.clip(none + np.log(-np.expm1(-none)), -20, 20)

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the document score to the labels by logistic regression on the evidence."""
        a, b = 1.0, 0.0
        for _ in range(50):  # Newton steps with a weak prior on the slope
            chance = 1 / (1 + np.exp(-np.clip(a * evidence + b, -30, 30)))
            left, weight = toxic - chance, chance * (1 - chance) + 1e-6
            slope = np.array([(left * evidence).sum() - (a - 1), left.sum()])
            curve = np.array([[(weight * evidence ** 2).sum() + 1, (weight * evidence).sum()],
                              [(weight * evidence).sum(), weight.sum()]])
            step = np.linalg.solve(curve, slope)
            a, b = a + np.clip(step[0], -1, 1), b + np.clip(step[1], -1, 1)
        self.slope, self.offset = max(a, 0.0), b

    def score(self, texts: pa.Array, threshold: float) -> tuple[pa.Array, pa.Array]:
        """Document scores and the toxic words' character offsets."""
        words, chance, evidence = self.tag(texts)
        score = 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))
        hit = np.flatnonzero(chance >= threshold)
        text = np.searchsorted(words.first, hit, side="right") - 1
        begins = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))  # characters before each byte
        base = text_bytes(texts)[1][text]
        spans = pa.StructArray.from_arrays([
            pa.array(begins[words.starts[hit]] - begins[base], pa.int64()),
            pa.array(begins[words.ends[hit]] - begins[base], pa.int64()), pa.array(chance[hit])],
            names=["start", "end", "probability"])
        return pa.array(score), list_array(np.bincount(text, minlength=len(texts)), spans)


def _marks(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Hashes of the features that mark toxic documents, from how many toxic and clean documents have them."""
    seen = pd.DataFrame({"feature": features, "text": text}).drop_duplicates()
    known, at = np.unique(seen.feature.to_numpy(), return_inverse=True)
    bad = np.bincount(at, toxic[seen.text.to_numpy()], len(known))
    good = np.bincount(at, minlength=len(known)) - bad
    share = toxic.mean()
    ratio = bad * np.log(np.maximum(bad, 1e-9) / ((bad + good) * share))
    ratio += good * np.log(np.maximum(good, 1e-9) / ((bad + good) * (1 - share)))
    return known[(ratio >= EVIDENCE) & (good / (1 - share) <= RARE * bad / share)]


def train_field(texts: list[str], toxic: np.ndarray) -> ToxicField:
    """Train a field on texts with document labels (1 toxic, 0 clean)."""
    field = ToxicField()
    if not len(toxic) or toxic.min() == toxic.max():
        field.offset = 10.0 if len(toxic) and toxic.min() else -10.0  # nothing to tell apart
        return field
    column = pa.array(texts, pa.string())
    words = split_words(column, LETTERS, fold_case=True)
    place, distinct = pd.factorize(words.hashes)
    sample = np.empty(len(distinct), np.int64)
    sample[place[::-1]] = np.arange(len(place))[::-1]
    features = word_features(words, sample)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    pairs = pd.DataFrame({"text": text, "word": place}).drop_duplicates()
    own = features[pairs.word.to_numpy()]
    valid = own > 0
    marks = _marks(own[valid], np.broadcast_to(pairs.text.to_numpy()[:, None], own.shape)[valid], toxic)
    marked = np.isin(features, marks).any(axis=1)
    tags = (marked[place] & (toxic[text] == 1)).astype(np.int64)
    first, sizes = chains(words)
    field.fit(features, place, tags, first, sizes)
    field.calibrate(field.tag(column)[2], toxic)
    return field


def learn_toxicity(documents: DataFrame, labels: DataFrame, *, text: str = "text", doc_id: str = "doc_id",
                   label: str = "toxic", sample: int = 1000) -> ToxicField:
    """Train on at most ``sample`` labelled documents of each class, chosen by the hash of the id.

    Rows with a null id, label or text are left out. Without documents of both classes every text gets one score.
    """
    rows = labels.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{label}`").cast("int").alias("toxic"))
    rows = rows.where("id is not null and toxic in (0, 1)")
    first = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id"))
    chosen = rows.withColumn("n", first).where(F.col("n") <= sample).drop("n")  # at most 2 * sample rows
    texts = documents.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text")).where("text is not null")
    found = texts.join(F.broadcast(chosen), "id").select("id", "toxic", "text").collect()
    found.sort(key=lambda r: (r.id, r.toxic, r.text))
    return train_field([r.text for r in found], np.array([r.toxic for r in found], np.int64))


def score_toxicity(documents: DataFrame, field: ToxicField, *, text: str = "text", threshold: float = 0.5,
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans`` to each document.

    Spans are (start, end, probability) of words at or above ``threshold``, in characters. A text without words, empty
    or null, has no spans and the lowest score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)
    return map_texts(documents, text, lambda texts: shared.value.score(texts, threshold),
                     "score double, toxic_spans array<struct<start:long,end:long,probability:double>>", keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(True))
    found = score_toxicity(documents, learn_toxicity(documents, labels.where(~held_out)), keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
                        "toxic_spans")
