"""Toxicity of texts by a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain letters.  The lexicon holds words and
word beginnings whose share among toxic documents is far above that among clean
ones; an Aho-Corasick automaton finds all of them in one pass.  Short words
match whole words only.  Chinese and Japanese put no spaces between words, so
their entries are short runs of characters and match anywhere.  Matches inside
exception phrases do not count.  The weight found is normalised by the length
of the text and turned into a score between 0 and 1.

Learning reads a bounded sample of labelled documents (``SAMPLE_ROWS``); the
lexicon has at most ``LEXICON_ENTRIES`` entries.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebay.llm.workers import kept

SAMPLE_ROWS = 30_000
LEXICON_ENTRIES = 5_000
PREFIXES = range(4, 11)
MIN_EVIDENCE = 14.0
MIN_WEIGHT = 2.5
HELD_PATTERNS = 400_000
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "sore loser")
# look-alike letters of other scripts, and digits and signs used as letters
FOLDS = str.maketrans("аеорсухіјѕԁһոɡ" "αοενικρτυ" "013457@$!",
                      "aeopcyxijsdhng" "aoevikptu" "oieastasi")
WORD = re.compile(r"[^\W\d_]+")
UNSPACED = re.compile(r"[\u3041-\u3096\u30a1-\u30fa\u30fc\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
UNSPACED_RUNS = range(2, 5)
HANGUL_PREFIXES = range(2, 11)  # a syllable is two or three letters


def fold_text(text: str) -> str:
    return text.lower().translate(FOLDS)


def prefixes_of(word: str) -> range:
    """Lengths at which a word's beginning can be an entry."""
    return HANGUL_PREFIXES if "\uac00" <= word[0] <= "\ud7a3" else PREFIXES


def beginnings(text: str) -> set[str]:
    """Candidate entries of a folded text: its words, their beginnings, and short runs of unspaced characters."""
    words = set(WORD.findall(text))
    runs = set(UNSPACED.findall(text))
    return (words | {w[:n] for w in words for n in prefixes_of(w) if n < len(w)}
            | {r[i:i + n] for r in runs for n in UNSPACED_RUNS for i in range(len(r) - n + 1)})


def evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> tuple[float, float]:
    """Log-likelihood ratio of an entry being tied to toxic documents, and its log-odds weight."""
    base, n = all_toxic / (all_toxic + all_clean), toxic + clean
    gain = toxic * math.log(toxic / (n * base)) if toxic else 0.0
    gain += clean * math.log(clean / (n * (1 - base))) if clean else 0.0
    weight = math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))
    return gain, weight


@dataclass
class ToxicityModel:
    """Lexicon weights, phrases that excuse a match, and the density that scores 0.5."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    middle: float = 0.5


class Matcher:
    """Finds lexicon entries in texts."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self.entries = ahocorasick.Automaton()
        for entry, weight in model.weights.items():
            inside = bool(UNSPACED.fullmatch(entry)) and len(entry) >= UNSPACED_RUNS.start
            whole = not inside and len(entry) < prefixes_of(entry).start
            self.entries.add_word(entry, (len(entry), weight, inside, whole))
        for phrase in map(fold_text, model.exceptions):
            self.entries.add_word(phrase, (len(phrase), None, False, False))
        if len(self.entries):
            self.entries.make_automaton()

    def density(self, text: str | None) -> float:
        """Summed weight of matches, over the logarithm of the number of words."""
        if not text or not len(self.entries):
            return 0.0
        folded = fold_text(text)
        found: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, weight, inside, whole) in self.entries.iter(folded):
            start = end - length + 1
            if not inside and start and folded[start - 1].isalpha():
                continue
            if whole and folded[end + 1:end + 2].isalpha():
                continue
            if weight is None:
                excused.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        if excused:
            found = {s: w for s, w in found.items() if not any(a <= s <= b for a, b in excused)}
        return sum(found.values()) / math.log(folded.count(" ") + 3) if found else 0.0


def matcher_of(model: Broadcast) -> Matcher:
    """The matcher of a broadcast model, built once per Python worker."""
    value = model.value
    return kept(("matcher", id(value)), lambda: Matcher(value))


def density(text: Column, model: Broadcast) -> Column:

    @F.arrow_udf("double")
    def measure(texts: pa.Array) -> pa.Array:
        matcher = matcher_of(model)
        return pa.array([matcher.density(t.as_py()) for t in texts], pa.float64())

    return measure(text)


def count_entries(labelled: DataFrame) -> DataFrame:
    """Toxic and clean documents per candidate entry, counted inside tasks first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = (Counter(), Counter())

        def held() -> pd.DataFrame:
            table = pd.DataFrame({"clean": pd.Series(counts[0]), "toxic": pd.Series(counts[1])}).fillna(0)
            for c in counts:
                c.clear()
            return table.astype("int64").rename_axis("entry").reset_index()

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                counts[int(toxic)].update(beginnings(fold_text(text)))
                if len(counts[0]) + len(counts[1]) > HELD_PATTERNS:
                    yield held()
        if counts[0] or counts[1]:
            yield held()

    return (labelled.mapInPandas(count, "entry string, clean long, toxic long")
            .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, may_learn: Column, doc_id: str = "doc_id",
                         text: str = "text", toxic: str = "toxic", sample_rows: int = SAMPLE_ROWS,
                         exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn the lexicon and the middle density from labelled documents where ``may_learn`` holds.

    ``may_learn`` is a condition on the columns of ``labels``.  Without both
    toxic and clean examples the lexicon is empty and every text scores near 0.
    """
    usable = (labels.where(may_learn & F.col(toxic).isin(0, 1) & F.col(doc_id).isNotNull())
              .groupBy(F.col(doc_id).alias("__id")).agg(F.max(toxic).cast("int").alias("toxic")))
    share = min(1.0, sample_rows / max(usable.count(), 1))
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), "__id"), F.lit(1 << 30)) / float(1 << 30)
    # about sample_rows rows of two numbers, so the broadcast is bounded
    chosen = F.broadcast(usable.where(draw < share))
    labelled = (docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("text")).where("text is not null")
                .join(chosen, "__id").select("text", "toxic"))
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel({}, exceptions)
    # an entry needs a few toxic documents, and a share among them far above that among clean ones
    candidates = (count_entries(labelled).where(F.col("toxic") >= 3)
                  .where(F.col("toxic") * n_clean > (F.col("clean") + 0.5) * n_toxic * math.exp(MIN_WEIGHT) * 0.5)
                  .orderBy(F.desc(F.col("toxic") - F.col("clean")), "entry").limit(4 * LEXICON_ENTRIES).collect())
    scored = [(*evidence(r["toxic"], r["clean"], n_toxic, n_clean), r["entry"]) for r in candidates]
    scored = sorted((s for s in scored if s[0] >= MIN_EVIDENCE and s[1] >= MIN_WEIGHT), reverse=True)
    model = ToxicityModel({entry: weight for _, weight, entry in scored[:LEXICON_ENTRIES]}, exceptions)
    model.middle = middle_density(labelled, model)
    return model


def middle_density(labelled: DataFrame, model: ToxicityModel) -> float:
    """The density that separates toxic from clean training documents with fewest errors."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)
    step = F.least(F.floor(density(F.col("text"), shared) * 20), F.lit(400))
    rows = labelled.groupBy(step.alias("step")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    toxic, clean = np.zeros(402), np.zeros(402)
    for r in rows:
        toxic[r["step"]], clean[r["step"]] = r["toxic"], r["n"] - r["toxic"]
    errors = np.cumsum(toxic)[:-1] + clean.sum() - np.cumsum(clean)[:-1]
    fewest = np.flatnonzero(errors == errors.min())
    return float(fewest[0] + fewest[-1] + 2) / 40


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the toxicity of each whole text, 0 to 1; 0.5 and above counts as toxic.

    Defined results: null and empty texts, and texts without a match, score
    near 0; repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    value = density(F.col(text), shared)
    return docs.withColumn(into, 1 / (1 + F.exp(-6 * (value / model.middle - 1))))
