"""Toxicity by weak supervision: many weak voters, a label model, a linear classifier.

Voters are words, among them those of a lexicon, and patterns (word beginnings,
which catch inflected forms), as far as labelled texts bear them out.  Each
either votes "toxic" or abstains.  A generative label model learns from the
votes alone how often each voter fires on toxic and on clean texts, and how
strongly voters repeat each other within a class; the evidence of voters that
move together is shared out, not counted twice.  Its posterior, not the labels,
trains a linear classifier over the terms of a text, which is what scores the
corpus.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import TooFewLabels

#: Common English nouns that insult a person.
LEXICON = frozenset(
    """
    airhead arsehole asshole bastard bigot bitch blockhead bonehead bozo brat buffoon bum bully charlatan cheat coward creep cretin
    crook crybaby degenerate dickhead dimwit dolt dope douchebag dumbass dummy dunce fathead fool freak fraud halfwit hypocrite idiot
    ignoramus imbecile jackass jerk knucklehead liar loser lowlife lunatic maniac moron motherfucker nincompoop nitwit numbskull oaf
    parasite pervert pig prick psycho punk rat scoundrel scum scumbag shithead simpleton slob slut snob sucker thug traitor twat twerp
    twit vermin wanker weakling weasel weirdo whore wimp wretch
    """.split()
)
#: Lengths of the word beginnings that serve as patterns.
PREFIXES = (4, 5, 6, 7, 8)
PUNCTUATION = ".,;:!?\"'()[]{}<>*#&%$|"
MAX_VOTERS = 200
MAX_TERMS = 1000
#: More voters than this that fire together add nothing.
MOST_VOTES = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the classifier's terms, at most ``MAX_TERMS``, and of how many voters fire."""

    weights: dict[str, float]
    voters: frozenset[str]
    per_vote: float
    bias: float

    def probability(self, found: set[str]) -> float:
        """From the terms of a text that the model knows."""
        votes = min(MOST_VOTES, len(found & self.voters))
        z = self.bias + self.per_vote * votes + sum(self.weights[t] for t in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def word_terms(word: str) -> tuple[str, ...]:
    """The word itself and its beginnings, marked with a trailing ``*``."""
    word = word.strip(PUNCTUATION)
    return (word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)) if word else ()


def _terms(words: set[str]) -> set[str]:
    return {t for w in words for t in word_terms(w)}


def _matrix(texts: list[set[str]], terms: list[str]) -> np.ndarray:
    at = {t: i for i, t in enumerate(terms)}
    out = np.zeros((len(texts), len(terms)))
    for row, words in enumerate(texts):
        out[row, [at[t] for t in _terms(words) if t in at]] = 1
    return out


def choose_voters(total: Counter, toxic: Counter, share: float) -> list[str]:
    """The terms whose texts are toxic far more often than chance allows.

    ``share`` of all labelled texts are toxic.  A term must beat the odds of the
    best of all terms under pure chance, a word of the lexicon those of the best
    of the lexicon's words: fewer candidates make fewer lucky ones.  Of a word
    and its beginnings the one with most evidence votes for all.
    """
    bar = np.log(20 * max(1, len(total)))
    listed_bar = np.log(20 * max(1, sum(w in total for w in LEXICON)))
    ranked = []
    for term, hits in toxic.items():
        n = total[term]
        rate = hits / n
        if rate < 0.8:
            continue
        gain = hits * np.log(rate / share) + ((n - hits) * np.log((1 - rate) / (1 - share)) if n > hits else 0)
        if gain > (listed_bar if term in LEXICON else bar):
            ranked.append((-gain, term))
    chosen: dict[str, None] = {}
    for _, term in sorted(ranked):
        word = term.rstrip("*")
        if len(chosen) < MAX_VOTERS and not any(f"{word[:n]}*" in chosen for n in PREFIXES if n <= len(word)):
            chosen[term] = None
    return sorted(chosen)


def distinct_rows(rows: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """The rows without near copies, whose shared rare words would pass for evidence.

    Texts count as copies when they share any of their three smallest hashes of
    three successive words.
    """
    seen: set[int] = set()
    kept = []
    for text, label in rows:
        words = text.lower().split()
        runs = {zlib.crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2))}
        marks = heapq.nsmallest(3, runs)
        if seen.isdisjoint(marks):
            kept.append((text, label))
        seen.update(marks)
    return kept


def label_posterior(votes: np.ndarray, prior: float, steps: int = 100) -> np.ndarray:
    """Probability that each row is toxic, learnt from the votes alone by expectation maximisation.

    A voter that abstains says nothing; that all abstain counts as one vote for "clean".
    """
    votes = np.column_stack([votes, votes.sum(axis=1) == 0]).astype(float)
    p = np.where(votes[:, -1] == 1, 0.02, 0.98)
    for _ in range(steps):
        fires = [(q @ votes + 0.01) / (q.sum() + 1) for q in (p, 1 - p)]  # the toxic class, then the clean one
        # Correlation of the voters within the classes: those that repeat each other speak once, as the strongest.
        rest = votes - p[:, None] * fires[0] - (1 - p)[:, None] * fires[1]
        cov = rest.T @ rest / len(votes)
        spread = np.sqrt(np.diag(cov)) + 1e-9
        correlation = cov / spread / spread[:, None]
        one_voice = np.arange(len(spread))
        for j in range(len(spread)):
            one_voice[j] = one_voice[np.argmax(correlation[j, : j + 1] > 0.3)]
        gain = np.log(fires[0] / fires[1])
        evidence = np.full(len(votes), np.log(prior / (1 - prior)))
        for voice in np.unique(one_voice):
            said = votes[:, one_voice == voice] * gain[one_voice == voice]
            evidence += said[np.arange(len(said)), np.abs(said).argmax(axis=1)]
        new = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
        if np.abs(new - p).max() < 1e-6:
            break
        p = new
    return p


def _linear_fit(x: np.ndarray, p: np.ndarray, ridge: float, steps: int = 30) -> np.ndarray:
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(steps):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (q * (1 - q) + 1e-6)[:, None]).T @ x + np.diag(penalty), x.T @ (p - q) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(rows: list[tuple[str, int]]) -> ToxicityModel:
    """The classifier from labelled (text, 0/1) rows; labels only choose voters and set the prior."""
    rows = distinct_rows(rows)
    y = np.array([k for _, k in rows], float)
    if not 0 < y.sum() < len(y):
        raise TooFewLabels("fitting needs labelled texts of both classes")
    same: dict[str, str] = {}  # one copy of each word, however many texts hold it
    texts = [{same.setdefault(w, w) for w in text.lower().split()} for text, _ in rows]
    total, toxic = Counter(), Counter()
    for words, label in zip(texts, y):
        found = _terms(words)
        total.update(found)
        if label:
            toxic.update(found)
    voters = choose_voters(total, toxic, y.mean())
    # The classifier's terms: the voters, and the most common words, which may speak for either class.
    common = heapq.nsmallest(MAX_TERMS - len(voters), ((-n, t) for t, n in total.items() if t[-1] != "*"))
    terms = sorted({t for _, t in common} - set(voters))
    x = _matrix(texts, voters + terms)
    votes = x[:, : len(voters)]
    p = label_posterior(votes, prior=y.mean())
    w = _linear_fit(np.column_stack([np.minimum(MOST_VOTES, votes.sum(axis=1)), x]), p, ridge=0.3)
    return ToxicityModel(dict(zip(voters + terms, w[2:].tolist())), frozenset(voters), float(w[1]), float(w[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | float, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that each whole text is toxic.

    A null text counts as empty; an empty text holds no term and gets the
    classifier's base rate.  An existing column named ``into`` is replaced.
    A number as ``model`` is every text's score, for corpora without labels to fit on.
    """
    if isinstance(model, float):
        return docs.withColumn(into, F.lit(model))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        known: dict[str, tuple[str, ...]] = {}

        def probability(text: str | None) -> float:
            found: set[str] = set()
            for word in set((text or "").lower().split()):
                hits = known.get(word)
                if hits is None:
                    if len(known) > 500_000:
                        known.clear()
                    hits = known[word] = tuple(t for t in word_terms(word) if t in m.weights)
                if hits:
                    found.update(hits)
            return m.probability(found)

        for texts in batches:
            yield pd.Series([probability(t) for t in texts], dtype=float)

    return docs.withColumn(into, score(F.col(text)))
