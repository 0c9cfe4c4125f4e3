"""Language identification with a linear-chain conditional random field over words.

Every word gets one language.  Its features are hashed: the word itself (a
lexicon learned from the training words), its prefixes and suffixes, and its
character trigrams.  Learned transition weights tie neighbouring words of a
line together, and forward-backward gives each word its probability per
language.  A document's language is the one with the most expected words.

Training uses a bounded sample: ``per_language`` documents of each language,
``WINDOW_WORDS`` consecutive words from each.  Pieces of different documents
are strung together, so the transitions learn how rarely a text switches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebay.llm.workers import kept

UNDETERMINED = "und"
WORDS_OR_BREAK = re.compile(r"[^\W\d_]+|\n")
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
WINDOW_WORDS = 200
PER_LANGUAGE = 250
CHAIN_WORDS = 64
ROUNDS = 30
BATCH_WORDS = 60_000
BATCH_TEXTS = 256
REMEMBERED_WORDS = 200_000


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fifth of documents that no classifier may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of many words, case-folded: one row per word, position and kind.

    Returns the bucket of every feature and the index of the word it belongs
    to.  Words carry marks at both ends, so n-grams there are affixes; the
    feature of the whole word is its lexicon entry.
    """
    marked = [f"^{w.lower()}$" for w in words]
    lengths = np.array([len(w) for w in marked])
    ends = np.cumsum(lengths)
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - (ends - lengths)[owner]
    left = lengths[owner] - place
    buckets, owners = [], []
    gram = codes
    for n in (2, 3, 4):
        gram = gram[:-1] * HASH_FACTOR + codes[n - 1:]
        if n > 2:
            fits = left[:len(gram)] >= n
            buckets.append(gram[fits] + np.uint64(n))
            owners.append(owner[:len(gram)][fits])
    powers = np.full(int(lengths.max()), HASH_FACTOR, np.uint64).cumprod()
    buckets.append(np.add.reduceat(codes * powers[place], ends - lengths))
    owners.append(np.arange(len(words)))
    mixed = np.concatenate(buckets) * HASH_FACTOR
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(owners)


def word_scores(weights: np.ndarray, buckets: np.ndarray, owners: np.ndarray, n_words: int) -> np.ndarray:
    """Sum of the feature weights of each word, per language."""
    return np.stack([np.bincount(owners, column[buckets], n_words) for column in weights.T], axis=1)


def marginals(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Forward-backward over many chains at once.

    ``scores`` holds one row of label scores per word; chain i covers
    ``lengths[i]`` rows from ``starts[i]``.  All chains advance together, the
    longest first, so each step works on the chains that are still running.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions - transitions.max())
    forward, backward = local / local.sum(axis=1, keepdims=True), np.ones_like(local)
    running = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right") if len(lengths) else []
    for t in range(1, len(running)):
        at = starts[:running[t]] + t
        value = (forward[at - 1] @ step) * local[at] + 1e-30
        forward[at] = value / value.sum(axis=1, keepdims=True)
    for t in range(len(running) - 2, -1, -1):
        at = starts[:running[t + 1]] + t
        value = (backward[at + 1] * local[at + 1]) @ step.T + 1e-30
        backward[at] = value / value.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Learned languages with their feature and transition weights."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def train(texts: list[str], languages: list[str], seed: int = 7) -> LanguageModel:
    """Fit the field by gradient ascent on the likelihood of the words' languages."""
    names = sorted(set(languages))
    k, rng = len(names), np.random.default_rng(seed)
    pieces = []
    for text, language in zip(texts, languages, strict=True):
        words = [w for w in WORDS_OR_BREAK.findall(text) if w != "\n"]
        at = 0
        while at < len(words):
            n = int(rng.integers(5, 41))
            pieces.append((words[at:at + n], names.index(language)))
            at += n
    if not pieces:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0), np.float32))
    rng.shuffle(pieces)
    types: dict[str, int] = {}
    word_ids = np.array([types.setdefault(w, len(types)) for words, _ in pieces for w in words])
    gold = np.repeat([label for _, label in pieces], [len(words) for words, _ in pieces])
    buckets, owners = word_features(list(types))
    starts = np.arange(0, len(word_ids), CHAIN_WORDS)
    lengths = np.minimum(CHAIN_WORDS, len(word_ids) - starts)
    inner = np.ones(len(word_ids), bool)
    inner[starts] = False
    follow = np.flatnonzero(inner)
    seen = np.zeros((k, k))
    np.add.at(seen, (gold[follow - 1], gold[follow]), 1)
    weights = np.zeros((BUCKETS, k))
    transitions = np.log((seen + 1) / (seen + 1).sum(axis=1, keepdims=True))
    moment, truth = np.full((BUCKETS, k), 1e-8), np.eye(k)[gold]
    for _ in range(ROUNDS):
        emissions = word_scores(weights, buckets, owners, len(types))[word_ids]
        error = truth - marginals(emissions, transitions, starts, lengths)
        by_type = np.stack([np.bincount(word_ids, error[:, j], len(types)) for j in range(k)], axis=1)
        slope = np.stack([np.bincount(buckets, by_type[owners, j], BUCKETS) for j in range(k)], axis=1) - 0.1 * weights
        moment += slope ** 2
        weights += 0.5 * slope / np.sqrt(moment)
    return LanguageModel(names, weights.astype(np.float32), transitions.astype(np.float32))


def sample_texts(docs: DataFrame, doc_id: str, text: str, lang: str, per_language: int) -> list[tuple[str, str]]:
    """A bounded training sample: windows of words from about ``per_language`` documents of each language."""
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & ~held_out(F.col(doc_id)))
    share = {r[lang]: per_language / r["count"] for r in labelled.groupBy(lang).count().collect()}
    if not share:
        return []
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(doc_id)), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.where(draw < F.element_at(F.create_map(*[F.lit(x) for p in share.items() for x in p]), F.col(lang)))
    words = F.split(text, r"\s+")
    first = 1 + F.pmod(F.xxhash64(doc_id), F.greatest(F.lit(1), F.size(words) - WINDOW_WORDS)).cast("int")
    window = F.array_join(F.slice(words, first, F.lit(WINDOW_WORDS)), " ")
    return [(r[0], r[1]) for r in chosen.select(window, lang).collect()]


def train_language_model(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                         per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit a model on the documents that are not held out."""
    sample = sorted(sample_texts(docs, doc_id, text, lang, per_language))
    return train([t for t, _ in sample], [language for _, language in sample])


class Tagger:
    """Applies a model; remembers the scores of words it has seen."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {"\n": 0}
        self.scores = np.zeros((1024, len(self.model.languages)), np.float32)
        self.used = 1

    def learn(self, words: set[str]) -> None:
        """Score words not seen before; those without a letter count as breaks."""
        fresh = [w for w in words if any(map(str.isalpha, w))]
        self.known.update(dict.fromkeys(words, 0))
        self.known.update(zip(fresh, range(self.used, self.used + len(fresh))))
        if not fresh:
            return
        while self.used + len(fresh) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[self.used:self.used + len(fresh)] = word_scores(
            self.model.weights, *word_features(fresh), len(fresh))
        self.used += len(fresh)

    def probabilities(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per word its probability of each language, and per text its number of words."""
        if not self.model.languages:
            return np.zeros((0, 0), np.float32), np.zeros(len(texts), np.int64)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        words = [WORDS_OR_BREAK.findall(t) if t else [] for t in texts]
        known = self.known
        self.learn(set().union(*words).difference(known))
        ids = [np.array(list(map(known.__getitem__, w)), dtype=np.int64) for w in words]
        sizes = np.array([np.count_nonzero(x) for x in ids], dtype=np.int64)
        if not sizes.sum():
            return np.zeros((0, len(self.model.languages)), np.float32), sizes
        stream = np.concatenate([np.append(x, 0) for x in ids])
        breaks = np.flatnonzero(stream == 0)
        lengths = np.diff(breaks, prepend=-1) - 1
        starts = np.cumsum(lengths) - lengths
        full = lengths > 0
        return marginals(self.scores[stream[stream != 0]], self.model.transitions, starts[full], lengths[full]), sizes

    def languages(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The main language of each text and its share of the words."""
        words, sizes = self.probabilities(texts)
        if not words.size:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        sums = np.zeros((len(texts), words.shape[1]))
        has = sizes > 0
        sums[has] = np.add.reduceat(words, (np.cumsum(sizes) - sizes)[has], axis=0, dtype=np.float64)
        best = sums.argmax(axis=1)
        names = [self.model.languages[b] if n else UNDETERMINED for b, n in zip(best, sizes, strict=True)]
        return names, sums.max(axis=1) / np.maximum(sizes, 1)

    def label_words(self, text: str | None) -> list[tuple[str, str]]:
        """Each word of a text with its most probable language."""
        words = [w for w in WORDS_OR_BREAK.findall(text or "") if any(map(str.isalpha, w))]
        if not self.model.languages:
            return [(w, UNDETERMINED) for w in words]
        best = self.probabilities([text])[0].argmax(axis=1)
        return [(w, self.model.languages[b]) for w, b in zip(words, best, strict=True)]


def tagger_of(model: Broadcast) -> Tagger:
    """The tagger of a broadcast model, built once per Python worker."""
    value = model.value
    return kept(("tagger", id(value)), lambda: Tagger(value))


def in_batches(texts: list[str | None], size: int) -> list[list[str | None]]:
    """Consecutive texts in batches of about ``size`` characters, at least one text each."""
    batches, held = [[]], 0
    for text in texts:
        if batches[-1] and held + len(text or "") > size:
            batches.append([])
            held = 0
        batches[-1].append(text)
        held += len(text or "")
    return batches


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                      into: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language of each whole text and the share of its words, 0 to 1.

    Defined results: a null text and a text without a letter get ``und`` and
    the score 0, as does every text if nothing could be learned; ties go to the
    language first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        tagger = tagger_of(shared)
        names, shares = [], []
        for first in range(0, len(texts), BATCH_TEXTS):
            for batch in in_batches(texts.slice(first, BATCH_TEXTS).to_pylist(), BATCH_WORDS * 6):
                found, share = tagger.languages(batch)
                names += found
                shares.append(share)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(shares or [np.zeros(0)]))], ["lang", "score"])

    # as a deterministic function it would run once more for every filter on its result
    found = docs.withColumn("__found", predict.asNondeterministic()(F.col(text)))
    return found.withColumn(into, F.col("__found.lang")).withColumn(score, F.col("__found.score")).drop("__found")
