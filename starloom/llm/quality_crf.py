"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What it looks like, what its neighbours look like and
whether labels tend to stay the same decide together; forward-backward gives each
line's probability of being good, and their mean by length is the document's.
Features describe form only (letters, marks, repetition, shape of words), so they
hold across languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.calibration import calibrate, sigmoid
from starloom.llm.texts import slices, string_buffers, word_hashes

TRAINING_DOCUMENTS = 3000

SCORED_BYTES = 2 << 20  # of text at a time; lines take many times their text's memory

_CLASS = np.zeros((7, 256), dtype=np.uint8)
_CLASS[0, 97:123] = 1  # lower case
_CLASS[1, 65:91] = 1  # upper case
_CLASS[2, 48:58] = 1  # digits
_CLASS[3, [ord(c) for c in ".,;:'\"-()?"]] = 1  # marks of prose
_CLASS[4, [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 1  # other marks
_CLASS[5, [0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 1  # white space in a line
_CLASS[6, 128:] = 1  # other scripts and accents

LINE_FEATURES = 12


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and each text's first line (one entry more than texts).

    A text has one line more than it has line feeds; null and empty texts have an empty line.
    """
    data, offsets = string_buffers(column)
    feeds = np.flatnonzero(data == 10)
    begins = np.sort(np.concatenate((offsets[:-1], feeds + 1)), kind="stable")
    ends = np.sort(np.concatenate((offsets[1:], feeds)), kind="stable")
    first = np.concatenate((np.searchsorted(feeds, offsets[:-1]) + np.arange(len(offsets) - 1), [len(begins)]))
    size = (ends - begins).astype(np.float64)
    length = np.maximum(size, 1)

    features = np.zeros((len(begins), LINE_FEATURES))
    sums = np.zeros(len(data) + 1, dtype=np.int32)
    for k, members in enumerate(_CLASS):
        np.cumsum(members[data], dtype=np.int32, out=sums[1:])
        features[:, k] = (sums[ends] - sums[begins]) / length
    words, starts = word_hashes(data, np.concatenate((begins, [len(data)])))
    count = np.diff(starts)
    known = np.concatenate(([0], np.cumsum(np.concatenate(([False], words[1:] == words[:-1])))))
    repeated = known[starts[1:]] - known[np.minimum(starts[:-1] + 1, starts[1:])]
    features[:, 7] = repeated / np.maximum(count - 1, 1)  # words that repeat the one before
    features[:, 8] = np.log1p(size) / 6
    features[:, 9] = np.minimum(size / np.maximum(count, 1), 40) / 10  # bytes a word
    features[:, 10] = size == 0
    features[:, 11] = 1
    return features, length, first


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features with those of the lines before and after it; zeros beyond the text."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate((features, before, after), axis=1)


@dataclass
class LineField:
    """Weights of good against bad by a line's features, and of staying with the same label.

    ``shift`` and ``scale`` turn the log odds of a text's mean into those of the text being good.
    """

    weights: np.ndarray
    stay: float
    shift: float = 0.0
    scale: float = 1.0

    def marginals(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per line the probability of good, and of having the label of the line before.

        Texts go through the chain side by side, the longest first, so that each
        step handles all texts that have a line there.
        """
        score = features @ self.weights
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        begins, counts = first[:-1][order], counts[order]
        steps = int(counts[0]) if len(counts) else 0
        live = np.searchsorted(-counts, -np.arange(steps), side="left")
        # Log odds of good from the lines before, and from the lines after.
        ahead, behind = np.zeros(len(score)), np.zeros(len(score))
        for step in range(1, steps):
            at = begins[: live[step]] + step
            ahead[at] = self._pass(ahead[at - 1] + score[at - 1])
        for step in range(steps - 1, 0, -1):
            at = begins[: live[step]] + step
            behind[at - 1] = self._pass(behind[at] + score[at])
        good = sigmoid(ahead + score + behind)
        left = np.concatenate(([0], (ahead + score)[:-1]))
        right = score + behind
        same = np.logaddexp(left + right, 0) + self.stay
        change = np.logaddexp(left, right)
        return good, sigmoid(same - change)

    def mean_odds(self, features: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Per text the log odds of its lines' mean probability of being good, by length."""
        good, _ = self.marginals(features, first)
        mean = np.add.reduceat(good * length, first[:-1]) / np.add.reduceat(length, first[:-1])
        mean = np.clip(mean, 1e-4, 1 - 1e-4)
        return np.log(mean / (1 - mean))

    def _pass(self, odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + self.stay, 0) - np.logaddexp(odds, self.stay)


def fit(features: np.ndarray, first: np.ndarray, good: np.ndarray, steps: int = 300, decay: float = 1e-3) -> LineField:
    """Maximise the likelihood of the lines' labels by gradient steps of adaptive size.

    ``good`` has a label per line. Each text weighs the same, however many lines it has.
    """
    weight = np.repeat(1 / np.diff(first), np.diff(first)) / (len(first) - 1)
    inner = np.ones(len(good), dtype=bool)
    inner[first[:-1]] = False
    same = np.concatenate(([False], good[1:] == good[:-1]))
    parameters = np.zeros(features.shape[1] + 1)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        p, stays = LineField(parameters[:-1], parameters[-1]).marginals(features, first)
        slope = np.append(features.T @ (weight * (good - p)), np.sum((weight * (same - stays))[inner])) - decay * parameters
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        parameters += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(parameters[:-1], float(parameters[-1]))


def _training_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SCORED_BYTES):
        features, _, first = line_features(batch.column("text"))
        features = with_neighbours(features, first)
        rows = [features[a:b].astype(float).tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "lines"])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", documents: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field on up to ``documents`` labelled texts, chosen by a hash of their id.

    ``labels`` has doc_id and the column ``label`` (1 good, 0 bad, null unknown).
    All lines of a text carry its label. Without labelled texts every
    line is as likely good as bad.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("long").alias("label"))
        .orderBy(F.xxhash64(F.lit("train"), "doc_id"), "doc_id")
        .limit(documents)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("label", "text")
        .mapInArrow(_training_lines, "label long, lines binary")
        .collect()
    )
    width = 3 * LINE_FEATURES
    if not rows:
        return LineField(np.zeros(width), 0.0)
    rows.sort(key=lambda r: (r.label, r.lines))  # the same model whatever order tasks end in
    texts = [np.frombuffer(r.lines).reshape(-1, width) for r in rows]
    first = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    good = np.repeat([r.label for r in rows], np.diff(first)).astype(float)
    lines = np.concatenate(texts)
    field = fit(lines, first, good)
    odds = field.mean_odds(lines, np.exp(6 * lines[:, 8]), first)
    field.shift, field.scale = calibrate(odds, good[first[:-1]])
    return field


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """Add ``score``: how likely a text is good, from its lines' probabilities weighted by length.

    Null and empty texts are one empty line and get its probability. Other
    columns are kept; one named score is replaced. An empty table gives no rows.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for batch in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", SCORED_BYTES):
            features, length, first = line_features(batch.column("text"))
            odds = field.mean_odds(with_neighbours(features, first), length, first)
            scores.append(sigmoid(field.shift + field.scale * odds))
        return pa.array(np.concatenate(scores))

    return docs.withColumn("score", score("text"))
