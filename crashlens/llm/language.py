"""Language identification in two steps: family first, then the language.

Linear support vector machines over letter trigrams decide between two classes
each. The first step compares families (Germanic, Romance, ...); the second
compares only the languages of the chosen family, one against one. Texts are
scored where they lie: the job never shuffles them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.deploy import ship_package
from crashlens.llm.words import PUNCTUATION, small_batches, text_runs
from crashlens.sources.tables import read_table

#: Language codes and their family; a code not listed is a family of its own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "bg": "slavic", "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}

UNKNOWN = "und"
#: Hashed trigram features.
FEATURES = 4096
#: Labelled rows that the machines learn from, over all languages (about 64 kB each on the driver at most).
TRAINING_ROWS = 2000

_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[PUNCTUATION] = 32
_PLAIN[48:58] = 32


def trigram_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """[texts, FEATURES] square roots of trigram shares of lower-case UTF-8 texts."""
    texts = len(offsets) - 1
    padded = np.concatenate([_PLAIN[data], np.full(2, 32, np.uint32)])
    code = (padded[:-2] << 16) + (padded[1:-1] << 8) + padded[2:]
    slot = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)).astype(np.int64)
    letters = code != 0x202020  # gaps say nothing
    owner = np.repeat(np.arange(texts) * FEATURES, np.diff(offsets))
    counts = np.bincount((owner + slot)[letters], minlength=texts * FEATURES).reshape(texts, FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


@dataclass
class Machine:
    """Linear support vector machine between two classes; ``odds`` turns margins into log odds."""

    weights: np.ndarray
    bias: float
    odds: float

    def chance(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((x @ self.weights + self.bias) * self.odds, -30, 30)))


def with_bias(x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The rows and a column of ones, as doubles: made once, not anew in each product."""
    out = np.ones((len(rows), x.shape[1] + 1))
    for i, row in enumerate(rows):
        out[i, :-1] = x[row]
    return out


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> Machine:
    """Squared-hinge machine for labels -1 and 1, by accelerated gradient descent.
    Every fifth row is left out and sets the odds."""
    kept = np.arange(len(y)) % 5 != 0 if len(y) >= 20 else np.ones(len(y), bool)
    weight = np.where(y > 0, 0.5 / max(1, (y[kept] > 0).sum()), 0.5 / max(1, (y[kept] < 0).sum()))[kept]
    a, b = with_bias(x, np.flatnonzero(kept)), y[kept]
    w = np.zeros(a.shape[1])
    ahead, before = w, w
    rate = 1 / (2 * 2 + penalty)  # rows have length sqrt(2), the weights sum to one
    for k in range(steps):
        gap = np.maximum(0, 1 - b * (a @ ahead))
        w = ahead - rate * (penalty * ahead - 2 * ((weight * gap * b) @ a))
        ahead, before = w + k / (k + 3) * (w - before), w
    left = ~kept if (~kept).any() else kept
    margin = y[left] * ((with_bias(x, np.flatnonzero(left)) if (~kept).any() else a) @ w)
    odds = min((1.0, 2.0, 4.0, 8.0), key=lambda s: np.logaddexp(0, -s * margin).mean())
    return Machine(w[:-1].astype(np.float32), float(w[-1]), odds)


@dataclass
class LanguageModel:
    """One machine for each pair of families and each pair of languages in a family."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], Machine]

    def choose(self, x: np.ndarray, classes: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(index of the class, its mean chance against the others) per row."""
        if len(classes) == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        total = np.zeros((len(x), len(classes)))
        for i, j in combinations(range(len(classes)), 2):
            chance = self.machines[classes[i], classes[j]].chance(x)
            total[:, i] += chance
            total[:, j] += 1 - chance
        best = total.argmax(1)
        return best, total[np.arange(len(x)), best] / (len(classes) - 1)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = sorted(self.families)
        if not names:
            return np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        family, score = self.choose(x, names)
        out = np.full(len(x), UNKNOWN, object)
        for i, name in enumerate(names):
            own = np.flatnonzero(family == i)
            if len(own):
                language, chance = self.choose(x[own], self.families[name])
                out[own] = np.array(self.families[name], object)[language]
                score[own] *= chance
        return out, score


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = TRAINING_ROWS
) -> LanguageModel:
    """Learn from about ``rows`` labelled texts, the same number for each
    language where there are enough. Which texts depends on a hash of the text; copies
    of a text count once."""
    ship_package(labelled.sparkSession)
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts = known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    counts = {r["lang"]: max(r["texts"], 1) for r in texts.collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, rows / len(counts) / n)).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).distinct()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row, data, offsets in text_runs(pc.utf8_lower(batch["text"])):
                x = trigram_features(data, offsets)
                used = [np.flatnonzero(r) for r in x]
                slots = pa.array([u.astype(np.uint16).tobytes() for u in used], pa.binary())
                shares = pa.array([r[u].tobytes() for r, u in zip(x, used)], pa.binary())
                yield pa.RecordBatch.from_arrays([slots, shares, batch["lang"][row : row + len(x)]], ["slots", "shares", "lang"])

    found = sample.mapInArrow(features, "slots binary, shares binary, lang string").toArrow()
    lang = np.array(found["lang"].to_pylist(), object)
    x = np.zeros((len(lang), FEATURES), np.float32)
    for row, slots, shares in zip(x, found["slots"], found["shares"]):
        row[np.frombuffer(slots.as_py(), np.uint16)] = np.frombuffer(shares.as_py(), np.float32)
    del found
    # Rows of all languages in turn, so that every fifth is a fair share.
    order = np.lexsort((lang.astype(str), hash_order(x)))
    x, lang = x[order], lang[order]
    families: dict[str, list[str]] = {}
    for name in sorted(set(lang)):
        families.setdefault(FAMILIES.get(name, f"only {name}"), []).append(name)
    family = np.array([FAMILIES.get(name, f"only {name}") for name in lang], object)
    machines = {}
    for labels, groups in ((family, [sorted(families)]), (lang, families.values())):
        for classes in groups:
            for a, b in combinations(classes, 2):
                own = (labels == a) | (labels == b)
                machines[a, b] = fit_machine(x[own], np.where(labels[own] == a, 1.0, -1.0))
    return LanguageModel(families, machines)


def hash_order(x: np.ndarray) -> np.ndarray:
    """A fixed shuffled position for each row's features."""
    return x.view(np.uint64).sum(1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def predict_languages(docs: DataFrame, model: LanguageModel, id_cols: list[str], text_col: str = "text") -> DataFrame:
    """(``id_cols``, lang_pred, score) for every row.

    The whole text counts. A null, empty or letterless text gets ``und`` with
    score 0, as does every text when the model has learnt no language. Repeated
    rows each get a row."""
    ship_package(docs.sparkSession)
    rows = docs.select(*id_cols, F.col(text_col).cast("string").alias("_text"))
    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text = batch["_text"]
            letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_runs(pc.utf8_lower(text)):
                n = len(offsets) - 1
                lang, score = model.predict(trigram_features(data, offsets))
                none = ~letters[row : row + n] | (lang == UNKNOWN)
                lang[none], score[none] = UNKNOWN, 0.0
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][row : row + n] for c in id_cols), pa.array(lang, pa.string()), pa.array(score)],
                    [*id_cols, "lang_pred", "score"],
                )

    return rows.mapInArrow(run, schema)


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter of the documents, by a
    checksum of their id, is held out of the training rows."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    )
    model = fit_languages(docs.where(~F.col("held_out")))
    return predict_languages(docs, model, ["doc_id", "held_out"])
