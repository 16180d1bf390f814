"""Language identification with interpolated Kneser-Ney character models.

Each language has a model over character n-grams within words. All models share sorted arrays of n-gram hashes whose
rows hold one log-probability per language. A text gets the language with the lowest cross-entropy per character; it
is rejected when most of it is words that fit none of the languages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.textmap import map_texts
from eventide.llm.wordhash import Words, byte_class, mix, split_words

LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))  # non-letters beyond ASCII are dropped later
UNKNOWN = "und"
ORDER = 4
DISCOUNT = 0.75
ALPHABET = 1 << 16
FITTING = 0.999  # share of the calibration texts' distinct words that count as fitting their language


def distinct_words(words: Words) -> tuple[np.ndarray, list[str]]:
    """The distinct words of a batch, and for each word its place among them."""
    _, sample, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    raw = words.data.tobytes()
    return place, [raw[a:b].decode() for a, b in zip(words.starts[sample].tolist(), words.ends[sample].tolist(), strict=True)]


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Packed n-grams that end at each letter and at each word's end, and the number of the word they belong to.

    Characters are lower-cased UTF-16 units; ``ORDER - 1`` blanks stand before every word and one after it.
    """
    gap = " " * (ORDER - 1)
    units = np.frombuffer((gap + gap.join(w.lower() for w in words) + gap).encode("utf-16-le"), np.uint16)
    units = units.astype(np.uint64)
    grams = np.zeros(len(units), np.uint64)
    for back in range(ORDER):
        grams[ORDER - 1:] |= units[ORDER - 1 - back:len(units) - back] << np.uint64(16 * back)
    blank = units == 32
    inside = ~blank
    inside[1:] |= blank[1:] & ~blank[:-1]
    opens = np.zeros(len(units), bool)
    opens[1:] = ~blank[1:] & blank[:-1]
    return grams[inside], np.cumsum(opens)[inside] - 1, len(units)


class LanguageModels:
    """Character models of several languages, learned from sample texts."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        self.scale, self.limit = 1.0, np.inf
        if not samples:
            return
        counts = []
        for language in self.languages:
            words = split_words(pa.array(samples[language], pa.string()), LETTERS)
            place, distinct = distinct_words(words)
            grams, word, _ = _codes(distinct) if distinct else (np.zeros(0, np.uint64), np.zeros(0, np.int64), 0)
            weight = np.bincount(place, minlength=len(distinct))
            own, at = np.unique(grams, return_inverse=True)
            counts.append((own, np.bincount(at, weight[word], len(own))))
        grams = np.unique(np.concatenate([g for g, _ in counts]))
        table = np.zeros((len(grams), len(counts)))
        for k, (own, n) in enumerate(counts):
            table[np.searchsorted(grams, own), k] = n
        orders = [(grams, table)]
        for n in range(ORDER - 1, 0, -1):  # below the highest order, count the different characters before a gram
            longer, seen = orders[0]
            shorter, at = np.unique(longer & np.uint64((1 << 16 * n) - 1), return_inverse=True)
            table = np.zeros((len(shorter), len(counts)))
            np.add.at(table, at, seen > 0)
            orders.insert(0, (shorter, table))
        self.grams, self.logs, self.contexts, self.backoffs = [], [], [], []
        lower, below = np.zeros(1, np.uint64), np.full((1, len(counts)), 1 / ALPHABET)
        for n, (own, seen) in enumerate(orders, 1):
            context, at = np.unique(own >> np.uint64(16), return_inverse=True)
            total, kinds = np.zeros((2, len(context), len(counts)))
            np.add.at(total, at, seen)
            np.add.at(kinds, at, seen > 0)
            known = total > 0
            weight = np.where(known, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            suffix = np.searchsorted(lower, own & np.uint64((1 << 16 * (n - 1)) - 1))
            chance = np.maximum(seen - DISCOUNT, 0) / np.maximum(total[at], 1) + weight[at] * below[suffix]
            self._store(own, chance, context, weight)
            lower, below = own, chance

    def _store(self, grams: np.ndarray, chance: np.ndarray, context: np.ndarray, weight: np.ndarray) -> None:
        for keys, values, hashes, logs in ((grams, chance, self.grams, self.logs),
                                           (context, weight, self.contexts, self.backoffs)):
            hashed = mix(keys)
            order = np.argsort(hashed)
            hashes.append(hashed[order])
            logs.append(np.log(values[order]).astype(np.float32))

    def word_costs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Negative log-probability of each word in each language, and the number of predicted characters."""
        grams, word, _ = _codes(words)
        logs = np.zeros((len(grams), len(self.languages)), np.float32)
        open_ = np.arange(len(grams))
        for n in range(ORDER, 0, -1):
            keys = grams[open_] & np.uint64((1 << 16 * n) - 1)
            place, found = _find(self.grams[n - 1], mix(keys))
            logs[open_[found]] += self.logs[n - 1][place[found]]
            open_, keys = open_[~found], keys[~found]
            place, found = _find(self.contexts[n - 1], mix(keys >> np.uint64(16)))
            logs[open_[found]] += self.backoffs[n - 1][place[found]]
        logs[open_] -= np.float32(np.log(ALPHABET))
        sizes = np.bincount(word, minlength=len(words))
        return -np.add.reduceat(logs, np.cumsum(sizes) - sizes, axis=0), sizes

    def costs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: cost in each language, characters in words that fit no language, and characters."""
        words = split_words(texts, LETTERS)
        total = np.zeros((len(texts), len(self.languages) + 2))
        if len(words.hashes):
            place, distinct = distinct_words(words)
            spelled = np.array([w.isalpha() or any(map(str.isalpha, w)) for w in distinct])
            cost, sizes = self.word_costs(distinct)
            foreign = np.where(cost.min(axis=1) > self.limit * sizes, sizes, 0)
            row = np.column_stack([cost, foreign, sizes]) * spelled[:, None]
            full = np.flatnonzero(np.diff(words.first))
            total[full] = np.add.reduceat(row[place], words.first[full], axis=0)
        return total[:, :-2], total[:, -2], total[:, -1]

    def calibrate(self, samples: dict[str, list[str]]) -> None:
        """Set the confidence scale and the rejection limit from texts that were not counted."""
        texts = [t for language in self.languages for t in samples[language]]
        if not texts:
            return
        truth = np.repeat(np.arange(len(self.languages)), [len(samples[x]) for x in self.languages])
        cost, _, size = self.costs(pa.array(texts, pa.string()))
        full = size > 0
        if not full.any():
            return
        cost, size, truth = cost[full], size[full], truth[full]
        rate = cost / size[:, None]

        def loss(scale: float) -> float:
            chance = _softmax(-rate * scale)
            return -np.log(np.maximum(chance[np.arange(len(truth)), truth], 1e-9)).mean()

        self.scale = min(2.0 ** np.arange(0, 10), key=loss)
        word_cost, word_size = self.word_costs(distinct_words(split_words(pa.array(texts, pa.string()), LETTERS))[1])
        self.limit = np.quantile(word_cost.min(axis=1) / word_size, FITTING)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        if not self.languages:
            count = len(texts)
            return pa.array([UNKNOWN] * count, pa.string()), pa.array(np.zeros(count)), pa.array(np.ones(count, bool))
        cost, foreign, size = self.costs(texts)
        full = size > 0
        rate = cost / np.maximum(size, 1)[:, None]
        chance = _softmax(-rate * self.scale).max(axis=1)
        names = np.array([*self.languages, UNKNOWN], dtype=object)
        choice = np.where(full, rate.argmin(axis=1), len(self.languages))
        return (pa.array(names[choice], pa.string()), pa.array(np.where(full, chance, 0.0)),
                pa.array(~full | (foreign > size / 2)))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fold(doc_id: Column, folds: int) -> Column:
    """A repeatable fold number from 0 up, from the CRC-32 of the id's text; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def learn_languages(labelled: DataFrame, *, text: str = "text", language: str = "lang",
                    sample: int = 400) -> LanguageModels:
    """Fit models on at most ``sample`` different texts of each language, chosen by the hash of the text.

    Rows with a null text or language are left out. Every fourth text serves for calibration only. Models learned
    from no rows know no language and reject every text.
    """
    rows = labelled.select(F.col(f"`{language}`").cast("string").alias("language"), F.col(f"`{text}`").alias("text"))
    rows = rows.where("language is not null and text is not null").withColumn("place", F.xxhash64("text"))
    first = F.row_number().over(Window.partitionBy("language").orderBy("place"))
    chosen = rows.select("language", "place").distinct().withColumn("n", first).where(F.col("n") <= sample)
    texts = rows.join(F.broadcast(chosen), ["language", "place"]).groupBy("language", "n").agg(F.min("text").alias("text"))
    learned, held = {}, {}
    for name, words in texts.orderBy("language", "n").select("language", "text").collect():
        learned.setdefault(name, []), held.setdefault(name, [])
        (held if len(learned[name]) % 4 == 3 and len(held[name]) * 3 < len(learned[name]) else learned)[name].append(words)
    models = LanguageModels(learned)
    models.calibrate(held)
    return models


def identify_languages(documents: DataFrame, models: LanguageModels, *, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, its confidence ``score`` (0 to 1) and ``rejected`` to each document.

    A text without letters, empty or null gets ``und`` and score 0 and is rejected. Other texts always get a learned
    language and are rejected when their words fit none. Ties go to the first language in alphabetical order.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)
    return map_texts(documents, text, lambda texts: shared.value.predict(texts),
                     "lang_pred string, score double, rejected boolean", keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a language."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(True))
    found = identify_languages(documents, learn_languages(documents.where(~held_out)), keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
