"""Toxicity scores from a support vector machine with a subsequence kernel.

The kernel of two words counts the three-character subsequences that they share, gaps allowed at a
price, so that an insult with inserted or repeated characters stays close to its plain form. Nyström
landmarks turn it into a finite feature map for a linear machine. Its decision is linear in the
subsequences too, and therefore one table with a weight for each subsequence gives exactly the same
margins without computing any kernel.

Labels are of whole documents, but one insult makes a document toxic. Each toxic document is hence
represented by its most telling word, and a text's margin is that of its worst word.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns
from quarry.llm.language import is_held_out
from quarry.sources.tables import read_table

WIDTH = 24  # longer words are cut into overlapping parts of this width
REACH = 6  # a subsequence spans at most so many characters
DECAY = 0.6  # price of each character skipped
SYMBOLS = 64
OFFSETS = [(a, b) for b in range(2, REACH) for a in range(1, b)]
EDGE = "\"'.,;:!?()[]{}<>*_-"
SPACED = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")  # "l i k e  t h i s"
KNOWN_WORDS = 200_000


def words_in(text: str) -> list[str]:
    """Lower-case words in order; words with spaces between their letters follow, closed up."""
    text = text.lower()
    words = text.split() + [m.replace(" ", "") for m in SPACED.findall(text)]
    return [word.strip(EDGE) for word in words]


def parts_of(word: str) -> list[str]:
    """Parts that a row of ``WIDTH`` characters holds after its mark for the start."""
    return [word[i : i + WIDTH - 1] for i in range(0, max(len(word) - WIDTH // 2, 1), WIDTH // 2)]


@dataclass
class Alphabet:
    """Symbols 2 to 63 for the commonest characters, 1 for all others, 0 for no character."""

    table: np.ndarray

    @classmethod
    def fit(cls, words: Counter) -> Alphabet:
        counts: Counter = Counter()
        for word, n in words.items():
            for c in word:
                counts[c] += n
        table = np.ones(0x110000, np.uint8)
        table[0] = 0
        for i, (c, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[: SYMBOLS - 2]):
            table[ord(c)] = i + 2
        return cls(table)

    def triples(self, words: list[str]):
        """For each kind of gap: its price, and the subsequence at each place of each word (0: none)."""
        codes = np.char.add("^", np.array(words, f"<U{WIDTH - 1}")).astype(f"<U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH)
        symbols = np.pad(self.table[codes].astype(np.int32), ((0, 0), (0, REACH)))
        for a, b in OFFSETS:
            first, second, third = (symbols[:, k : k + WIDTH] for k in (0, a, b))
            yield DECAY ** (b - 2), np.where(third > 0, (first * SYMBOLS + second) * SYMBOLS + third, 0)

    def norms(self, words: list[str]) -> np.ndarray:
        """Scale of each word by its length, so that long words don't match by chance."""
        return np.sqrt(sum(price**2 * (ids > 0).sum(axis=1) for price, ids in self.triples(words)) + 1e-9)


@dataclass
class ToxicityModel:
    """``weights[subsequence]`` and ``bias`` give a word's margin; slope and offset its probability."""

    alphabet: Alphabet
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        total, squares = np.zeros(len(words)), np.full(len(words), 1e-9)
        for price, ids in self.alphabet.triples(words):
            total += price * self.weights[ids].sum(axis=1)
            squares += price**2 * (ids > 0).sum(axis=1)
        return total / np.sqrt(squares) + self.bias

    def worst(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        """The largest margin of each text's words; ``known`` keeps the margins of words seen before."""
        sets = [{part for word in set(words_in(text or "")) for part in (parts_of(word) if len(word) >= WIDTH else (word,))} | {""} for text in texts]
        new = list(set().union(*sets).difference(known))
        for start in range(0, len(new), 50_000):
            known.update(zip(new[start : start + 50_000], self.margins(new[start : start + 50_000]).tolist()))
        worst = np.array([max(map(known.__getitem__, words)) for words in sets])
        if len(known) > KNOWN_WORDS:
            known.clear()
        return worst

    def scores(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts, known) + self.offset, -30, 30)))


def telling_words(toxic: list[str], clean: Counter) -> Counter:
    """Each toxic text's word that speaks most for toxicity, with the number of texts it stands for.

    It is the one with the largest share of its uses in toxic texts, counted once for each pair of
    neighbours, as copies of a text prove nothing new.
    """
    contexts: set[tuple[str, str, str]] = set()
    for text in toxic:
        words = ["", *words_in(text), ""]
        contexts.update(zip(words[1:], words, words[2:]))
    counts = Counter(word for word, _, _ in contexts if len(word) > 2)
    rate = max(clean.total(), 1) / max(counts.total(), 1)
    share = {word: n * rate / (n * rate + clean[word] + 2) for word, n in counts.items() if n > 2}
    best = (max(found, key=lambda w: (share[w], w)) for text in toxic if (found := share.keys() & set(words_in(text))))
    return Counter(word for word in best if share[word] > 0.7)


def linear_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = y * (x @ w) < 1
        xs, cs = x[inside], cost[inside]
        new = np.linalg.solve(np.eye(x.shape[1]) + (xs * cs[:, None]).T @ xs, (xs * cs[:, None]).T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_words(alphabet: Alphabet, positive: list[str], negative: list[str], landmarks: list[str]) -> ToxicityModel:
    """Train on words by Nyström features, then fold landmarks and machine into subsequence weights."""
    size = SYMBOLS**3
    profile = np.zeros((len(landmarks), size), np.float32)  # subsequences of each landmark
    for price, ids in alphabet.triples(landmarks):
        np.add.at(profile, (np.arange(len(landmarks))[:, None], ids), price)
    profile[:, 0] = 0
    profile /= alphabet.norms(landmarks)[:, None]

    def kernel(words: list[str]) -> np.ndarray:
        columns = np.ascontiguousarray(profile.T)
        total = np.zeros((len(words), len(landmarks)))
        for price, ids in alphabet.triples(words):
            for place in np.flatnonzero(ids.any(axis=0)):
                total += price * columns[ids[:, place]]
        return total / alphabet.norms(words)[:, None]

    values, vectors = np.linalg.eigh(kernel(landmarks))
    use = values > 1e-4 * values.max()
    root = vectors[:, use] / np.sqrt(values[use])
    words = positive + negative
    y = np.where(np.arange(len(words)) < len(positive), 1.0, -1.0)
    cost = np.where(y > 0, 1000 / max(len(positive), 1), 10_000 / max(len(negative), 1))
    w = linear_machine(np.column_stack([kernel(words) @ root, np.full(len(words), 3.0)]), y, cost)
    return ToxicityModel(alphabet, (root @ w[:-1]) @ profile, float(3.0 * w[-1]))


def fit_toxicity(toxic: list[str], clean: list[str], landmarks: int = 96, negatives: int = 4000) -> ToxicityModel:
    """Learn from toxic and clean texts. Without a telling word, every text gets a score near 0."""
    usual = Counter(word for text in clean for word in words_in(text))
    insults = telling_words(toxic, usual)
    alphabet = Alphabet.fit(usual + insults)
    common = [word for word, _ in sorted(usual.items(), key=lambda x: (-x[1], x[0]))]
    positive = [part for word in sorted(insults, key=lambda w: (-insults[w], w)) for part in parts_of(word)]
    if not positive:
        return ToxicityModel(alphabet, np.zeros(SYMBOLS**3), -1.0, 1.0, -10.0)
    chosen = positive[: landmarks // 2]
    chosen += common[: landmarks - len(chosen)]
    hard = common[:negatives]
    every = sorted({part for word in common for part in parts_of(word)})
    for _ in range(3):  # the clean words that the last machine took for the most toxic join the next one
        model = fit_words(alphabet, positive, hard, chosen)
        margins = np.concatenate([model.margins(every[i : i + 50_000]) for i in range(0, len(every), 50_000)])
        hard = sorted({*hard, *(every[i] for i in np.argsort(-margins, kind="stable")[: negatives // 4])})
    known: dict[str, float] = {}
    x = np.concatenate([model.worst([text], known) for text in [*toxic, *clean]])
    y = np.arange(len(x)) < len(toxic)
    features = np.column_stack([x, np.ones(len(x))])
    line = np.zeros(2)
    for _ in range(50):  # logistic regression on the margins, lightly damped
        p = 1 / (1 + np.exp(-np.clip(features @ line, -30, 30)))
        hessian = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2)
        line += np.linalg.solve(hessian, features.T @ (y - p) - 0.1 * line)
    model.slope, model.offset = line.tolist()
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame, toxic: int, per_class: int) -> list[str]:
    """Up to ``per_class`` texts whose documents have that label, chosen by a hash of their ids."""
    ids = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(F.col("toxic") == toxic).select("doc_id")
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)  # so few that every task can have them
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id", "left_semi")
    return sorted(row["text"] for row in rows.select("text").collect())


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """Learn from at most ``per_class`` toxic and as many clean documents, none of the held-out fifth."""
    labels = labels.where(~is_held_out())
    return fit_toxicity(labelled_texts(docs, labels, 1, per_class), labelled_texts(docs, labels, 0, per_class))


def add_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) for every whole text; null and empty texts score as one empty word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        known: dict[str, float] = {}
        return lambda texts: [shared.value.scores(texts, known)]

    return add_columns(docs, text_col, "score double", make)


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels of four fifths of the documents."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    scored = add_toxicity(docs, train_toxicity(docs, read_table(spark, root, "labels", ["doc_id", "toxic"])))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
