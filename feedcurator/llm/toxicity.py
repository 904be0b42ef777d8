"""Toxic text by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one on the words of toxic
texts that ordinary texts hardly use, in whatever language. Every window of a text is
compressed with and without the second. How often labelled texts of either kind gain so many
bytes says how much a window speaks for toxicity. The sum over all windows of a text, long or
short, is calibrated to a share of toxic texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcurator.llm.text import lower_bytes, return_memory, split_words

#: Labelled texts to learn from, of either class at most, and characters read of each.
SAMPLE_TOXIC, SAMPLE_ORDINARY, SAMPLE_CHARS = 1_500, 3_000, 20_000
#: Windows of ordinary text that its dictionary is trained on, spread evenly over the sample.
SAMPLE_WINDOWS = 30_000
#: Bytes between the starts of two windows; they overlap, so that no word is cut in both.
STEP, OVERLAP = 64, 16
#: Bytes of the dictionaries of ordinary and of toxic text.
DICTIONARY, TOXIC_DICTIONARY = 110 << 10, 2 << 10
#: Gains from here on count as one level; a loss counts as no gain.
LEVELS = 12
#: Bytes of a word's start that can tell toxic texts, and how many times as often they use it.
SHORTEST, LONGEST, TELLING = 3, 10, 12


class Classifier(NamedTuple):
    """Trained dictionaries, what a window of each gain speaks for, and the calibration."""

    ordinary: bytes
    toxic: bytes
    evidence: np.ndarray
    slope: float
    shift: float

    def score(self, levels: np.ndarray) -> np.ndarray:
        """Share of toxic texts among those with such sums of evidence; zero for texts without windows.

        ``levels`` has a row for each text: how many of its windows gain 0, 1, 2, ... bytes.
        """
        share = 1 / (1 + np.exp(-np.clip(self.slope * (levels @ self.evidence) + self.shift, -50, 50)))
        return np.where(levels.any(axis=1), share, 0.0)


class Gains:
    """Measures texts with the two dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.plain, self.aware = compressor(ordinary), compressor(toxic + ordinary)

    def levels(self, text: str | None) -> np.ndarray:
        """How many windows of a text gain 0, 1, 2, ... bytes by the toxic dictionary."""
        data = lower_bytes(text or "")
        windows = (data[i : i + STEP + OVERLAP] for i in range(0, len(data), STEP))
        found = Counter(len(self.plain(w)) - len(self.aware(w)) for w in windows)
        levels = np.zeros(LEVELS, np.int64)
        for gain, n in found.items():
            levels[min(max(gain, 0), LEVELS - 1)] += n
        return levels


def compressor(dictionary: bytes):
    """Compressing function for short windows with a prepared dictionary."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        8, strategy=zstandard.STRATEGY_LAZY2, min_match=4, window_log=17, hash_log=17, chain_log=17, search_log=6, write_content_size=False
    )
    if not dictionary:
        return zstandard.ZstdCompressor(compression_params=settings).compress
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress


def trained_dictionary(size: int, samples: list[bytes], **settings: int) -> bytes:
    """Dictionary that zstandard trains on samples; the samples themselves if they are too few.

    The trainer stops where samples repeat for long what it has, so they are mixed first.
    """
    samples = sorted(samples, key=crc32)
    try:
        return zstandard.train_dictionary(size, samples, **settings).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def start_counts(texts: list[str]) -> Counter:
    """After how many different words each start of a word occurs, summed over its words.

    Copies of a passage repeat its words, but always after the same ones.
    """
    words = split_words(pa.array(texts, pa.string())).values.dictionary_encode()
    codes, kinds = words.indices.to_numpy().astype(np.int64), len(words.dictionary)
    pairs = np.unique(codes * kinds + np.append(0, codes[:-1])) if kinds else codes
    found = Counter()
    for word, n in zip(words.dictionary.to_pylist(), np.bincount(pairs // max(kinds, 1), minlength=kinds).tolist()):
        for size in range(SHORTEST, min(len(word), LONGEST) + 1):
            found[word[:size]] += n
    return found


def toxic_dictionary(texts: list[str], toxic: Counter, ordinary: Counter) -> bytes:
    """Dictionary trained on the words of toxic texts whose starts ordinary texts hardly use."""
    least = max(5, len(texts) // 50)
    # Starts of the shortest size stand for all words that have one.
    size, others = (sum(n for start, n in counts.items() if len(start) == SHORTEST) for counts in (toxic, ordinary))
    telling = tuple(start for start, n in toxic.items() if n >= least and n * max(others, 1) > TELLING * (ordinary[start] + 1) * size)
    words = [word for word in split_words(pa.array(texts, pa.string())).values.to_pylist() if word.startswith(telling)]
    samples = [b" " + b" ".join(words[i : i + 8]) for i in range(0, len(words), 8)]
    return trained_dictionary(TOXIC_DICTIONARY, samples, k=16, d=6)


def calibrate(totals: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through labelled sums, held back where they part the classes.

    Without toxic texts there is nothing to find, and every text scores next to zero.
    """
    if not toxic.any():
        return 0.0, -50.0
    inputs, found = np.column_stack([totals, np.ones(len(totals))]), np.zeros(2)
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(inputs @ found, -50, 50)))
        slope = inputs.T @ (weights * (toxic - share)) - 0.1 * found
        bend = (inputs * (weights * share * (1 - share))[:, None]).T @ inputs + 0.1 * np.eye(2)
        found = found + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return max(float(found[0]), 0.0), float(found[1])


def train(toxic: list[str], ordinary: list[str], toxic_weight: float = 1.0, ordinary_weight: float = 1.0) -> Classifier:
    """Dictionaries and calibration from labelled texts; the weights say how many texts of
    the corpus one of the sample stands for.

    Each half of the toxic texts is measured with a dictionary of the other half, as texts that
    a dictionary was trained on would gain more than new ones.
    """
    windows = [data[i : i + 256] for data in map(lower_bytes, ordinary) for i in range(0, len(data), 256)]
    known = trained_dictionary(DICTIONARY, windows[:: 1 + len(windows) // SAMPLE_WINDOWS])
    halves, usual = (toxic[::2], toxic[1::2]), start_counts(ordinary)
    starts = [start_counts(half) for half in halves]
    levels = [np.zeros((0, LEVELS), np.int64)]
    for i in (0, 1):
        gains = Gains(known, toxic_dictionary(halves[1 - i], starts[1 - i], usual))
        levels += [np.array([gains.levels(text) for text in texts]).reshape(-1, LEVELS) for texts in (halves[i], ordinary[i::2])]
    levels, label = np.concatenate(levels), np.repeat([1, 0, 1, 0], [len(halves[0]), len(ordinary[::2]), len(halves[1]), len(ordinary[1::2])])
    seen = np.array([levels[label == value].sum(axis=0) for value in (0, 1)])
    # Rare gains lean towards what both classes have in common.
    shares = (seen + 5 * (seen.sum(axis=0) + 1) / (seen.sum() + LEVELS)) / (seen.sum(axis=1, keepdims=True) + 5)
    evidence = np.maximum.accumulate(np.log(shares[1] / shares[0]))
    slope, shift = calibrate(levels @ evidence, label, np.where(label == 1, toxic_weight, ordinary_weight))
    return Classifier(known, toxic_dictionary(toxic, starts[0] + starts[1], usual), evidence, slope, shift)


def fit(documents: DataFrame, labels: DataFrame) -> Classifier:
    """Trains on a bounded sample of the documents that ``labels`` (doc_id, toxic 0/1) covers.

    Of each class, at most about ``SAMPLE_TOXIC`` and ``SAMPLE_ORDINARY`` texts of any length are
    drawn. Of a text of more than ``SAMPLE_CHARS`` characters, so many are read, from a place that
    its id decides. A document labelled more than once is toxic if any label says so; null labels
    are left out.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {int(row["toxic"] > 0): row["count"] for row in known.groupBy("toxic").count().collect()}
    part = {label: min(1.0, most / max(totals.get(label, 0), 1)) for label, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_ORDINARY))}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    drawn = known.where(place < F.when(F.col("toxic") > 0, part[1]).otherwise(part[0]))
    spare = F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(0))
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), spare + 1).cast("int") + 1
    texts = documents.where("text is not null").select("doc_id", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"))
    # The sample is bounded, so its ids go to the texts and no text is shuffled.
    rows = texts.join(F.broadcast(drawn), "doc_id").select("toxic", "text").collect()
    # Copies of a text teach nothing new, and would stand for a habit of many writers.
    toxic, ordinary = (sorted({row["text"] for row in rows if (row["toxic"] > 0) == label}) for label in (True, False))
    return train(toxic, ordinary, 1 / part[1], 1 / part[0])


def scorer(classifier: Classifier):
    """Column function that scores whole texts; null and empty texts score zero."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gains = Gains(classifier.ordinary, classifier.toxic)
        for texts in batches:
            levels = np.array([gains.levels(text.as_py()) for text in texts], np.int64).reshape(-1, LEVELS)
            yield pa.array(classifier.score(levels), pa.float64())
        return_memory()

    return score


def score_toxicity(documents: DataFrame, classifier: Classifier, threshold: float = 0.3) -> DataFrame:
    """Scores every whole text of ``doc_id``, ``text`` rows.

    Returns doc_id, score (0 to 1, the share of toxic texts among labelled ones with such
    evidence) and predicted (1 from ``threshold`` on). Each text is judged as a whole, so a very
    long one is not toxic for a few insults. Null and empty texts score
    zero; repeated rows are scored each; other columns are ignored.
    """
    scored = documents.select(F.col("doc_id").cast("long").alias("doc_id"), scorer(classifier)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(documents: DataFrame, classifier: Classifier, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return documents.where(scorer(classifier)("text") < threshold)
