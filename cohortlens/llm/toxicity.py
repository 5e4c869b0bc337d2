"""Toxicity of texts whose insults may be disguised.

Disguises (digits and signs for letters, letters spaced out or repeated) are
undone as a noisy channel: each disguised stretch becomes a lattice of letters
it may stand for, and a Viterbi search picks the most likely word under a
character language model counted over all words of the corpus. The restored
text is then scored: words and word beginnings gather evidence from labelled
documents, and a logistic model weighs a document's strongest words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from math import exp, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.corpus import remembered
from cohortlens.llm.training import logistic
from cohortlens.plans.storage import materialize

LETTERS = "a-zß-öø-ÿ"
WORD = re.compile(r"[^\W\d_]+")
MODELLED = re.compile(f"[{LETTERS}]+")

#: Letters that a sign may stand for.
CHANNEL = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
SIGNS = re.escape("".join(CHANNEL))
#: Signs that stand for a letter at the end of a word too, where others are punctuation.
LAST = "0-9@$+€"
#: Each disguise, after a quick test that most texts without it fail: signs in a word or at either end,
#: single letters with one separator between them, and a letter twice or more running.
DISGUISES = (
    (
        re.compile(rf"[{SIGNS}](?:[^\W\d_]|(?<=[^\W\d_]{{2}}[{LAST}]))"),
        re.compile(
            rf"(?<![^\W_])(?=[^\W\d_]*[{SIGNS}]+[^\W\d_]|[^\W\d_]{{2,}}[{SIGNS}]*[{LAST}])(?:[{SIGNS}]|[^\W_])*(?:[{LAST}]|[^\W_])"
        ),
    ),
    (
        re.compile(r"(?<![^\W_])[^\W_]([ .*_-])[^\W_]\1[^\W_](?![^\W_])"),
        re.compile(r"(?<![^\W_])[^\W_]([ .*_-])[^\W_](?![^\W_])(?:\1[^\W_](?![^\W_])){2,}"),
    ),
    (re.compile(r"([^\W\d_])\1"), re.compile(r"(?<![^\W_])(?:([^\W_])(?!\1))*+([^\W\d_])\2[^\W_]*")),
)
SEPARATORS = re.compile(r"[ .*_-]")
#: Log probability of writing one letter twice or more by mistake or for effect.
REPEATED = log(0.05)
#: Words and disguised stretches that a task keeps in memory at a time.
REMEMBERED = 250_000


@dataclass
class CharacterModel:
    """Log probabilities of a letter after the two before it; ``^`` starts a word and ``$`` ends it."""

    counts: dict[str, int]
    contexts: Counter = field(default_factory=Counter)
    pairs: Counter = field(default_factory=Counter)
    singles: Counter = field(default_factory=Counter)
    total: int = 0
    known: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        for gram, n in self.counts.items():
            self.contexts[gram[:2]] += n
            self.pairs[gram[1:]] += n
            self.singles[gram[1]] += n
            self.total += n

    def log_probability(self, gram: str) -> float:
        """Counts of three letters, falling back smoothly on two and one."""
        if gram in self.known:
            return self.known[gram]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        one = (self.singles[gram[2]] + 1) / (self.total + 64)
        two = (self.pairs[gram[1:]] + 8 * one) / (self.singles[gram[1]] + 8)
        self.known[gram] = log((self.counts.get(gram, 0) + 8 * two) / (self.contexts[gram[:2]] + 8))
        return self.known[gram]

    def restore(self, stretch: str) -> str:
        """The most likely word behind a disguised stretch."""
        best = {"^^": (0.0, "")}
        for sign, run in groupby(SEPARATORS.sub("", stretch.lower())):
            length = len(list(run))
            letters = CHANNEL.get(sign, sign)
            options = [(x, REPEATED if length == 2 else 0.0) for x in letters]
            if length == 1:
                options = [(x, 0.0) for x in letters]
            else:
                options += [(x + x, 0.0) for x in letters]
            step: dict[str, tuple[float, str]] = {}
            for context, (score, text) in best.items():
                for option, cost in options:
                    state, now = context, score + cost
                    for letter in option:
                        now += self.log_probability(state + letter)
                        state = state[1] + letter
                    if state not in step or now > step[state][0]:
                        step[state] = now, text + option
            best = step
        return max((score + self.log_probability(state + "$"), text) for state, (score, text) in best.items())[1]


class Restorer:
    """Restores disguised stretches in texts, remembering those it has met."""

    def __init__(self, model: CharacterModel):
        self.model, self.known, self.replaced = model, {}, set()

    def __call__(self, text: str) -> str:
        for hint, disguised in DISGUISES:
            if hint.search(text):
                text = disguised.sub(self._one, text)
        return text

    def words(self, text: str) -> set[str]:
        """The words of a text as they are restored and as they stand, since a sign or a double letter may be meant."""
        self.replaced.clear()
        found = set(WORD.findall(self(text)))
        return found.union(*map(WORD.findall, self.replaced))

    def _one(self, match: re.Match) -> str:
        stretch = match[0]
        if stretch not in self.known:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known[stretch] = self.model.restore(stretch)
        restored = self.known[stretch]
        if restored != stretch:
            self.replaced.add(stretch)
        return restored


def portions(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few documents' words are Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the one text column of ``texts``, in lower case; tasks count before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered("toxicity")
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return made

        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall((text.as_py() or "").lower()))
                if len(counts) > REMEMBERED:
                    yield counted()
        yield counted()

    return texts.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def character_model(texts: DataFrame) -> CharacterModel:
    """The character model of all words in ``texts`` (one column) that are written in Latin letters.

    With 57 letters and two marks there are at most 59^3 counts to send back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: Counter = Counter()
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if MODELLED.fullmatch(word):
                    marked = f"^^{word}$"
                    for i in range(len(marked) - 2):
                        grams[marked[i : i + 3]] += n
        yield pa.RecordBatch.from_arrays([pa.array(grams.keys(), pa.string()), pa.array(grams.values(), pa.int64())], ["gram", "n"])

    counted = word_counts(texts).mapInArrow(run, "gram string, n bigint").groupBy("gram").agg(F.sum("n"))
    return CharacterModel(dict(map(tuple, counted.collect())))


def terms(word: str) -> list[str]:
    """What a word is evidence by: itself and its first letters."""
    return [word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) > n)]


@dataclass
class Evidence:
    """Of each telling term, in how many training documents it occurs and how many of these are toxic."""

    counts: dict[str, tuple[int, int]]
    share: float
    known: dict[str, float] = field(default_factory=dict)

    PRIOR = 3.0

    def of(self, n: int, toxic: int) -> float:
        """Log odds by which a term raises the share of toxic documents; 0 without two of them."""
        if toxic < 2:
            return 0.0
        share = (toxic + self.PRIOR * self.share) / (n + self.PRIOR)
        return max(0.0, log(share / (1 - share)) - log(self.share / (1 - self.share)))

    def word(self, word: str, left_out: int | None = None) -> float:
        """The strongest evidence among a word's terms; a training document leaves itself (its label) out."""
        found = [self.counts[t] for t in terms(word) if t in self.counts]
        if left_out is not None:
            found = [(n - 1, toxic - left_out) for n, toxic in found]
        return max((self.of(*f) for f in found), default=0.0)

    def strongest(self, words: set[str], left_out: int | None = None) -> list[float]:
        """The three highest evidences among a document's words."""
        if left_out is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            for word in words.difference(self.known):
                self.known[word] = self.word(word)
            found = map(self.known.__getitem__, words)
        else:
            found = (self.word(w, left_out) for w in words)
        return (sorted(filter(None, found), reverse=True) + [0.0, 0.0, 0.0])[:3]


@dataclass
class ToxicityModel:
    """A character model, term evidence, and the weights of a document's three strongest words."""

    characters: CharacterModel
    evidence: Evidence
    intercept: float
    weights: list[float]

    def score(self, text: Column) -> Column:
        """Probability that each whole text is toxic; null texts count as empty."""

        def run(texts: pa.Array) -> pa.Array:
            remembered("toxicity")  # only to drop what other operators left in the worker
            restore = _restorer(self)
            scores = []
            for text in texts:
                strongest = self.evidence.strongest(restore.words((text.as_py() or "").lower()))
                z = self.intercept + sum(w * x for w, x in zip(self.weights, strongest))
                scores.append(1 / (1 + exp(-max(-500.0, min(500.0, z)))))
            return pa.array(scores, pa.float64())

        return F.arrow_udf(run, "double")(text)


def _restorer(model: ToxicityModel) -> Restorer:
    if "restorer" not in model.__dict__:
        model.__dict__["restorer"] = Restorer(model.characters)
    return model.__dict__["restorer"]


def fit(texts: DataFrame, training: DataFrame) -> ToxicityModel:
    """Learn from all ``texts`` (one column) how words are spelt, and from ``training`` (text, label) what is toxic.

    ``training`` should be bounded: the terms found in two or more of its toxic
    documents, and more often there than elsewhere, are sent to every task.
    """
    characters = character_model(texts)

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered("toxicity")
        restore = Restorer(characters)
        for batch in portions(batches):
            words = [sorted(restore.words((t or "").lower())) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.list_(pa.string())), batch.column(1)], ["words", "label"])

    rows = materialize(training.select("text", "label").mapInArrow(restored, "words array<string>, label double"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()
        for batch in portions(batches):
            for words, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = {t for w in words for t in terms(w)}
                seen.update(found)
                if label:
                    toxic.update(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64()), pa.array([toxic[t] for t in seen], pa.int64())],
            ["term", "n", "toxic"],
        )

    n, ones = rows.agg(F.count("label"), F.sum("label")).first()
    share = ((ones or 0) + 0.5) / (n + 1)
    counts = rows.mapInArrow(count, "term string, n bigint, toxic bigint").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    raised = F.col("toxic") * (1 - share) > 2 * share * (F.col("n") - F.col("toxic"))  # at least doubles the odds
    telling = counts.where((F.col("toxic") >= 2) & raised)
    evidence = Evidence({r.term: (r.n, r.toxic) for r in telling.collect()}, share)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            labels = batch.column(1).to_pylist()
            found = [evidence.strongest(w, int(x)) for w, x in zip(batch.column(0).to_pylist(), labels)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["features", "label"])

    intercept, weights = logistic(materialize(rows.mapInArrow(features, "features array<double>, label double")))
    return ToxicityModel(characters, evidence, intercept, weights)
