"""Toxic spans and document scores from a linear-chain conditional random field.

Training needs documents with a label only. A word form (a word, or its first
letters) that is significantly more frequent in toxic documents, and rare
elsewhere, marks the tokens of toxic documents that carry it; these labelled
tokens train the field. Its forward-backward marginals give each token's
chance of being toxic, runs of likely tokens give the offending spans, and a
logistic curve fitted on the training documents turns the marginals of a
document into its score.

The model is fitted on the driver from a bounded random sample of labelled
documents (``max_documents``) and of their lines (``max_lines``), and has a
bounded size (``MAX_FORMS``); scoring covers every token of every text. Null and empty texts get the score of a
document without any toxic token.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FORMS = 50_000
CACHE_WORDS = 300_000
#: Longer lines train the field as several pieces of so many words.
PIECE_WORDS = 200
#: Tokens whose marginals are computed at once, padding included.
CELLS = 1_000_000
_EDGES = re.compile(r"^\W+|\W+$")


def forms(word: str) -> list[str]:
    """What the field knows of a token: the word, and its first 3 to 9 letters where more follow."""
    word = _EDGES.sub("", word.lower())
    return [word, *[word[:k] + "-" for k in range(3, min(10, len(word)))]] if word else []


def marginals(scores: np.ndarray, active: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's chance of being toxic, and the forward and backward chances it comes from.

    ``scores`` has a row per position and a column per text, the longest text
    first; ``active`` counts the texts that reach a position; ``chain[i, j]``
    is the weight of state j after state i.
    """
    weight = np.exp(np.clip(scores, -30, 30))
    ahead, back = np.zeros_like(weight), np.full_like(weight, 0.5)
    (w00, w01), (w10, w11) = chain
    before = np.zeros(scores.shape[1])
    for t, n in enumerate(active):
        before = before[:n]
        toxic = weight[t, :n] * (w01 + (w11 - w01) * before)
        ahead[t, :n] = before = toxic / (toxic + w00 + (w10 - w00) * before)
    for t in range(len(active) - 2, -1, -1):
        n = active[t + 1]
        clean, toxic = 1 - back[t + 1, :n], weight[t + 1, :n] * back[t + 1, :n]
        one, zero = w10 * clean + w11 * toxic, w00 * clean + w01 * toxic
        back[t, :n] = one / (one + zero)
    both = ahead * back
    return both / (both + (1 - ahead) * (1 - back)), ahead, back


def laid_out(rows: Sequence[np.ndarray], fill: float = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted from long to short as columns of one array, and how many reach each position."""
    lengths = np.array([len(row) for row in rows])
    table = np.full((lengths.max(initial=0), len(rows)), fill, dtype=rows[0].dtype if rows else float)
    for i, row in enumerate(rows):
        table[:len(row), i] = row
    return table, len(rows) - np.searchsorted(lengths[::-1], np.arange(len(table)), side="right")


class ToxicityModel:
    """Weights of the field and of the document score."""

    def __init__(self, weights: dict[str, float], bias: float, chain: np.ndarray):
        self.weights, self.bias, self.chain = weights, bias, chain
        self.curve = np.array([0.0, 1.0, 0.0])
        self._known: dict[str, float] = {}

    def __getstate__(self):
        return self.__dict__ | {"_known": {}}

    def token_scores(self, words: list[str]) -> np.ndarray:
        known = self._known
        if len(known) > CACHE_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.bias + sum(self.weights.get(form, 0.0) for form in forms(word))
        return np.fromiter(map(known.__getitem__, words), float, len(words))

    def token_chances(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The marginal of every white-space-separated token of each text."""
        scores = [self.token_scores(text.split()) for text in texts]
        order = sorted(range(len(texts)), key=lambda i: -len(scores[i]))
        out: list[np.ndarray] = [np.zeros(0)] * len(texts)
        at = 0
        while at < len(order):
            # The first is the longest; the limit keeps very long texts from filling the memory.
            some = order[at:at + min(256, 1 + CELLS // (1 + len(scores[order[at]])))]
            at += len(some)
            chances, *_ = marginals(*laid_out([scores[i] for i in some]), self.chain)
            for column, i in enumerate(some):
                out[i] = chances[:len(scores[i]), column]
        return out

    def document_scores(self, chances: Sequence[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-evidence(chances) @ self.curve))


def evidence(chances: Sequence[np.ndarray]) -> np.ndarray:
    """For each document: 1, the log-odds of its likeliest token, and the log of the expected toxic tokens."""
    top = np.clip([c.max(initial=1e-5) for c in chances], 1e-5, 1 - 1e-5)
    expected = np.array([c.sum() for c in chances]) + 1e-3
    return np.column_stack([np.ones(len(top)), np.log(top / (1 - top)), np.log(expected)]).reshape(-1, 3)


class KnownForms(dict):
    """Word to the numbers of those of its forms that the field has weights for; a cache filled as asked."""

    def __init__(self, used: Sequence[str]):
        super().__init__()
        self.number = {form: i + 1 for i, form in enumerate(used)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > CACHE_WORDS // 3:
            self.clear()
        found = self[word] = tuple(self.number[form] for form in forms(word) if form in self.number)
        return found


def telling_forms(texts: Sequence[str], toxic: np.ndarray) -> tuple[set[int], KnownForms]:
    """The numbers of the forms that mark toxic tokens, and all forms that the field gets weights for."""
    # Most forms occur once. Counts by hash, never too low, keep nearly all of these out of the exact count.
    slots = np.zeros(1 << 22, np.int32)
    for text in (text for text, label in zip(texts, toxic) if label):
        found = {hash(form) % len(slots) for word in set(text.split()) for form in forms(word)}
        slots[np.fromiter(found, np.int64, len(found))] += 1
    repeated = slots >= 2
    in_toxic: Counter[str] = Counter()
    for text in (text for text, label in zip(texts, toxic) if label):
        in_toxic.update({form for word in set(text.split()) for form in forms(word) if repeated[hash(form) % len(slots)]})
    known = KnownForms(sorted(form for form, n in in_toxic.most_common(MAX_FORMS) if n >= 2))
    elsewhere: Counter[int] = Counter()
    for text in (text for text, label in zip(texts, toxic) if not label):
        elsewhere.update(set().union(*map(known.__getitem__, set(text.split()))))
    share = toxic.mean()
    enough = 2 * math.log(max(2, len(known.number)))
    marks = set()
    for form, i in known.number.items():
        a, b = in_toxic[form], elsewhere[i]
        if a / (a + b) >= 0.8:
            surprise = 2 * (a * math.log(a / (a + b) / share)
                            + (b * math.log(b / (a + b) / (1 - share)) if b else 0))
            if surprise >= enough:
                marks.add(i)
    return marks, known


def pieces(text: str) -> Iterator[list[str]]:
    """The words of each line, long lines in consecutive pieces."""
    for line in text.split("\n"):
        words = line.split()
        for start in range(0, len(words), PIECE_WORDS):
            yield words[start:start + PIECE_WORDS]


def fit(texts: Sequence[str], labels: Sequence[int], rounds: int = 50, max_lines: int = 3_000) -> ToxicityModel:
    """A model from labelled texts. Without texts of both labels every score is the share of toxic ones.

    The field is trained on at most ``max_lines`` lines with toxic tokens and as many without, drawn at random.
    """
    toxic = np.array(labels, dtype=bool)
    share = float(toxic.mean()) if len(toxic) else 0.0
    model = ToxicityModel({}, -4.0, np.ones((2, 2)))
    model.curve = np.array([math.log((share + 1e-3) / (1 - share + 1e-3)), 0.0, 0.0])
    if not 0 < share < 1:
        return model
    marks, known = telling_forms(texts, toxic)
    width = 8
    # Lines of toxic documents with marked tokens, and some others; each group is a uniform sample of all its lines.
    marked, plain = [], []
    seen, rng = [0, 0], random.Random(0)
    for text, label in zip(texts, toxic):
        for words in pieces(text):
            tokens = [known[word] for word in words]
            tags = np.array([bool(label) and not marks.isdisjoint(found) for found in tokens], dtype=bool)
            group, kind = (marked, 1) if tags.any() else (plain, 0)
            seen[kind] += 1
            place = len(group) if len(group) < max_lines else rng.randrange(seen[kind])
            if place < max_lines:
                group[place:place + 1] = [(np.array([found + (0,) * (width - len(found)) for found in tokens], np.int32), tags)]
    plain = rng.sample(plain, min(len(plain), 3 * len(marked) + 100))
    known.clear()  # the words of the sample are no longer needed
    lines = sorted(marked + plain, key=lambda line: -len(line[0]))
    truth, active = laid_out([tags.astype(float) for _, tags in lines])
    inside = np.arange(truth.shape[1]) < active[:, None]
    ids = np.zeros((*truth.shape, width), np.int32)
    for i, (numbers, _) in enumerate(lines):
        ids[:len(numbers), i] = numbers
    ids = ids[inside]
    weights, bias, chain = np.zeros(len(known.number) + 1), -3.0, np.zeros((2, 2))
    pace = [np.zeros_like(weights), 0.0, np.zeros((2, 2))]
    previous = np.vstack([np.zeros((1, truth.shape[1])), truth[:-1]])
    seen_pairs = np.array([[((previous == i) & (truth == j) & inside).sum() for j in (0, 1)] for i in (0, 1)])
    for _ in range(rounds):
        scores = np.zeros(truth.shape)
        scores[inside] = bias + sum(weights[column] for column in ids.T)
        chances, ahead, back = marginals(scores, active, np.exp(chain))
        error = (truth - chances)[inside]
        came = np.vstack([np.zeros((1, truth.shape[1])), ahead[:-1]])[inside]
        strength, after = np.exp(np.clip(scores[inside], -30, 30)), back[inside]
        pairs = [(came if i else 1 - came) * math.exp(chain[i, j]) * (strength * after if j else 1 - after)
                 for i in (0, 1) for j in (0, 1)]
        total = sum(pairs)
        expected = np.array([(pair / total).sum() for pair in pairs]).reshape(2, 2)
        slopes = [sum(np.bincount(column, error, len(weights)) for column in ids.T) - 0.1 * weights,
                  error.sum(), seen_pairs - expected - 0.1 * chain]
        slopes[0][0] = 0
        pace = [p + s * s for p, s in zip(pace, slopes)]
        move = [0.5 * s / np.sqrt(p + 1e-6) for s, p in zip(slopes, pace)]
        weights, bias, chain = weights + move[0], bias + move[1], chain + move[2]
    model = ToxicityModel({form: float(weights[i]) for form, i in known.number.items()}, float(bias), np.exp(chain))
    facts = evidence(model.token_chances(texts))
    curve = np.zeros(3)
    for _ in range(30):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-facts @ curve))
        bend = facts.T @ (facts * (p * (1 - p))[:, None]) + 0.1 * np.eye(3)
        curve = curve + np.linalg.solve(bend, facts.T @ (toxic - p) - 0.1 * curve)
    model.curve = curve
    model._known.clear()
    return model


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 6_000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic", max_lines: int = 3_000) -> ToxicityModel:
    """Fit a model on a random sample of at most ``max_documents`` labelled documents.

    Of their lines, at most ``max_lines`` with toxic words and as many without train the field, drawn at random.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna() \
        .orderBy(F.xxhash64("id"), "id", "label").limit(max_documents)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id") \
        .select("id", "label", F.coalesce("text", F.lit("")).alias("text")).collect()
    rows.sort()
    return fit([r["text"] for r in rows], [r["label"] for r in rows], max_lines=max_lines)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``: the ``score`` and the offending ``spans`` (start, end, chance).

    Spans are offsets in code points. A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, spans array<struct<start:int,end:int,chance:double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            chances = shared.value.token_chances(texts.tolist())
            yield pd.DataFrame({"score": shared.value.document_scores(chances),
                                "spans": [spans(text, c) for text, c in zip(texts, chances)]})

    return docs.withColumn("toxicity", score(F.coalesce(F.col(text_col), F.lit(""))))


def spans(text: str, chances: np.ndarray) -> list[dict]:
    """Runs of tokens that are more likely toxic than not."""
    out: list[dict] = []
    if not (chances >= 0.5).any():
        return out
    open_run = False
    for token, chance in zip(re.finditer(r"\S+", text), chances.tolist()):
        if chance < 0.5:
            open_run = False
        elif open_run:
            out[-1] |= {"end": token.end(), "chance": max(chance, out[-1]["chance"])}
        else:
            out.append({"start": token.start(), "end": token.end(), "chance": chance})
            open_run = True
    return out
