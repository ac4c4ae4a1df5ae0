"""Language identification in two steps: the family, then the language within it.

A text is the distribution of its letter trigrams. Linear support vector machines,
one for each pair of classes, vote on the language family first; those of the winning
family then separate its closely related languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.tables import small_batches

# ISO 639-1 codes of languages that are easily taken for each other.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca co es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "indic": "as bn gu hi mr ne or pa si ur",
    "semitic": "am ar he mt",
    "malay": "id jv ms su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
# Texts of each language that the machines are fitted on at most, about.
SAMPLE = 500
TRIGRAMS = 4096
_LETTER = re.compile(r"[^\W\d_]")


def trigram_profile(text: str) -> np.ndarray:
    """Unit vector of the hashed byte trigrams of a whole text, in lower case."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    codes = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    counts = np.sqrt(np.bincount(codes, minlength=TRIGRAMS).astype(np.float32))
    return counts / np.linalg.norm(counts)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by accelerated descent.

    Both classes weigh the same, however many rows they have.
    """
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.5 * (penalty * ahead - 2 * x.T @ (share * y * slack))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


class Duel:
    """One machine for each pair of classes; the class that wins most pairs is chosen."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((len(self.pairs), x.shape[1]), np.float32)
        for k, (a, b) in enumerate(self.pairs):
            rows = np.isin(labels, [self.classes[a], self.classes[b]])
            self.weights[k] = fit_svm(x[rows], labels[rows] == self.classes[a])

    def choose(self, v: np.ndarray) -> tuple[str, float]:
        """The winning class, and how sure its closest win is, from 0 to 1."""
        if not self.pairs:
            return self.classes[0], 1.0
        sure = 1 / (1 + np.exp(-4.0 * (self.weights @ v)))
        wins = np.zeros((len(self.classes), 2))
        closest = np.ones(len(self.classes))
        for (a, b), p in zip(self.pairs, sure):
            wins[a] += p >= 0.5, p
            wins[b] += p < 0.5, 1 - p
            closest[a], closest[b] = min(closest[a], p), min(closest[b], 1 - p)
        best = max(range(len(self.classes)), key=lambda c: tuple(wins[c]))
        return self.classes[best], float(closest[best])


class LanguageModel:
    """Family machines, and the machines of each family's languages."""

    def __init__(self, profiles: np.ndarray, languages: np.ndarray):
        code = np.array([re.split("[-_]", x.lower())[0] for x in languages], object)
        families = np.array([FAMILY_OF.get(c, c) for c in code], object)
        self.families = Duel(profiles, families) if len(languages) else None
        self.languages = {f: Duel(profiles[families == f], languages[families == f]) for f in set(families)}

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score of a text; ``und`` and 0 where it has no letter."""
        if not text or not self.families or not _LETTER.search(text):
            return "und", 0.0
        v = trigram_profile(text)
        family, sure = self.families.choose(v)
        language, own = self.languages[family].choose(v)
        return language, sure * own


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        profiles = [trigram_profile(t).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(profiles, pa.binary())], ["lang", "profile"])


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on ``labelled(text, lang)``, on about ``sample`` texts of each language.

    Texts are drawn by a hash of their content, so a run can be repeated. Rows without
    a language or without text are left out.
    """
    rows = labelled.select("text", "lang").where("text is not null and text != '' and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(np.zeros((0, TRIGRAMS), np.float32), np.array([], object))
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, sample / n))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * F.lit(1 << 20))
    found = drawn.mapInArrow(_profiles, "lang string, profile binary").toPandas().sort_values(["lang", "profile"])
    profiles = np.frombuffer(b"".join(found["profile"]), np.float32).reshape(len(found), TRIGRAMS)
    return LanguageModel(profiles, found["lang"].to_numpy(object))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, from its whole ``text`` alone.

    Texts that are null or have no letter are ``und`` with score 0, as is everything
    when the model saw no labelled text. Columns of those names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    at = kept.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [model.predict(t.as_py()) for t in batch.column(at)]
            extra = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*kept, "lang_pred", "score"])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept).mapInArrow(run, schema)
