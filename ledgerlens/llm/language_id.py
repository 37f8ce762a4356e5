"""Tell the language of a text: its family first, then the language within the family.

Both steps use linear support vector machines over how often short runs of
letters occur in the whole text: one against the rest for families, and one
for each pair of languages within a family, which vote. Close relatives are
thus told apart by machines that saw only each other.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.shared import bound_batches, table, unit_draw

#: Families by language code; a language that isn't listed belongs to the family "other".
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "be", "mk"),
}
UNKNOWN = "und"
#: Most labelled documents a language is learned from, about; chosen by a hash of their id.
SAMPLE_PER_LANGUAGE = 400
SLOTS = 1 << 12
_SLICE = 1 << 20
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


class LanguageModel(NamedTuple):
    families: list[str]
    family_weights: np.ndarray
    languages: dict[str, list[str]]
    language_weights: dict[str, np.ndarray]


def letter_runs(text: str) -> np.ndarray:
    """Frequencies of runs of one to three bytes of the lower-cased text, hashed into ``SLOTS``, at length one.

    All that isn't a letter counts as a space.
    """
    counts = np.zeros(SLOTS)
    raw = text.lower().encode("utf-8", "replace")
    for at in range(0, len(raw), _SLICE):
        b = _LETTERS[np.frombuffer(raw[at:at + _SLICE + 2], np.uint8)]
        b = b[np.concatenate([[True], (b[1:] != 32) | (b[:-1] != 32)])]
        two = b[:-1] << 8 | b[1:]
        for salt, runs in ((1, b), (2, two), (3, two[:-1] << 8 | b[2:])):
            hashed = (runs ^ np.uint32(salt << 24)) * np.uint32(2654435761) >> np.uint32(20)
            counts += np.bincount(hashed, minlength=SLOTS)
    counts = np.sqrt(counts)
    return counts / (np.linalg.norm(counts) or 1.0)


def fit_svm(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 120) -> np.ndarray:
    """Weights (the last one is the offset) of a linear machine with squared hinge loss, classes weighted evenly."""
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    rate = 1.0 / (2 * 2.0 + penalty)  # the rows have length sqrt(2), so the gradient changes no faster than this
    weights = ahead = np.zeros(rows.shape[1] + 1)
    for step in range(steps):
        short = np.maximum(0.0, 1 - y * (rows @ ahead[:-1] + ahead[-1]))
        pull = share * short * y
        moved = ahead - rate * (penalty * ahead - 2 * np.append(rows.T @ pull, pull.sum()))
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def _against_rest(rows: np.ndarray, names: np.ndarray) -> tuple[list[str], np.ndarray]:
    classes = sorted(set(names.tolist()))
    return classes, np.array([fit_svm(rows, names == c) if len(classes) > 1 else np.zeros(rows.shape[1] + 1) for c in classes])


def _against_each_other(rows: np.ndarray, names: np.ndarray, family: np.ndarray | None = None) -> tuple[list[str], np.ndarray]:
    """The classes (of the rows in ``family``, if given), and a machine for each pair of them in the order of ``combinations``, positive for the first."""
    classes = sorted(set((names if family is None else names[family]).tolist()))
    machines = []
    for a, b in combinations(classes, 2):
        both = (names == a) | (names == b)
        machines.append(fit_svm(rows[both], names[both] == a))
    return classes, np.array(machines).reshape(-1, rows.shape[1] + 1)


def _matrix(runs: pa.ChunkedArray) -> np.ndarray:
    """Stored frequencies as one matrix, filled row by row so that they aren't held several times."""
    filled = np.empty((len(runs), SLOTS))
    for row, stored in zip(filled, runs):
        row[:] = np.frombuffer(stored.as_buffer(), np.float32)
    return filled


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), "other")


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, seed: int = 5) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of ``labelled``; None if no row has both.

    About ``per_language`` documents of each language are taken, by a hash of
    ``doc_id``, so the driver holds a bounded number of feature rows.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for language, count in sizes.items():
        share = F.when(F.col("lang") == language, per_language / count).otherwise(share)

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([letter_runs(t.as_py()).astype(np.float32).tobytes() for t in texts], pa.binary())

    sample = labelled.where(unit_draw("doc_id", seed=seed) < share)
    rows = sample.select("lang", features(F.col("text")).alias("runs")).toArrow()
    if not rows.num_rows:
        return None
    names = np.array(rows["lang"].to_pylist())
    runs = _matrix(rows["runs"])
    del rows
    kinds = np.array([family_of(n) for n in names.tolist()])
    families, family_weights = _against_rest(runs, kinds)
    within = {f: _against_each_other(runs, names, kinds == f) for f in families}
    return LanguageModel(families, family_weights, {f: c for f, (c, _) in within.items()}, {f: w for f, (_, w) in within.items()})


def _chosen(runs: np.ndarray, classes: list[str], weights: np.ndarray) -> tuple[str, float]:
    """The class with the largest margin, and a score from its lead over the next one."""
    if len(classes) == 1:
        return classes[0], 1.0
    margins = weights[:, :-1] @ runs + weights[:, -1]
    first, second = np.argsort(-margins)[:2]
    return classes[first], float(1 / (1 + np.exp(-2 * (margins[first] - margins[second]))))


def _voted(runs: np.ndarray, classes: list[str], weights: np.ndarray) -> tuple[str, float]:
    """The class that wins most pairs, by the sum of margins if equal, and a score from its closest pair."""
    if len(classes) == 1:
        return classes[0], 1.0
    margins = np.zeros((len(classes), len(classes)))
    first, second = np.triu_indices(len(classes), 1)
    margins[first, second] = weights[:, :-1] @ runs + weights[:, -1]
    margins -= margins.T
    best = max(range(len(classes)), key=lambda c: ((margins[c] > 0).sum(), margins[c].sum()))
    return classes[best], float(1 / (1 + np.exp(-4 * np.delete(margins[best], best).min())))


def predict(model: LanguageModel, text: str) -> tuple[str, float]:
    runs = letter_runs(text)
    family, sure = _chosen(runs, model.families, model.family_weights)
    language, surer = _voted(runs, model.languages[family], model.language_weights[family])
    return language, sure * surer


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1); columns of those names are replaced.

    Null text and text without a letter give "und" with score 0, and so does
    every text if there is no model.
    """
    text = F.col("text")
    if model is None:
        guess: Column = F.lit(None).cast("struct<language:string,score:double>")
    else:
        shared = docs.sparkSession.sparkContext.broadcast(model)

        @F.arrow_udf("language string, score double")
        def told(texts: pa.Array) -> pa.Array:
            found = [predict(shared.value, t.as_py() or "") for t in texts]
            return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                               pa.array([f[1] for f in found], pa.float64())], ["language", "score"])

        guess = told(text)
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    own = F.struct(*(c for c in docs.columns if c not in ("lang_pred", "lang_score")))
    return docs.select(own.alias("row"), lettered.alias("lettered"), guess.alias("guess")).select(
        "row.*", F.coalesce(F.when(F.col("lettered"), F.col("guess.language")), F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(F.when(F.col("lettered"), F.col("guess.score")), F.lit(0.0)).alias("lang_score"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their id, from which nothing is learned. A null id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that aren't held out."""
    docs = table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
