"""Language identification: the family first, then one-against-one linear machines within it.

Texts are described by how often hashed groups of three bytes occur in them,
lower-cased.  Spark trains a logistic model over families and a linear support
vector machine for each pair of languages of one family; scoring a text is one
weighted mean per model over all its byte groups.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Closely related languages by family; a language not listed here is a family of its own.
FAMILIES = {
    "germanic": ["da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
    "finnic": ["et", "fi"],
    "turkic": ["az", "kk", "tr", "uz"],
}
UNDETERMINED = "und"
BUCKETS = 2048
#: Rates are scaled so that common byte groups weigh about 1.
SCALE = 100.0
#: Texts are counted in blocks of so many rows, and in pieces of so many bytes.
BLOCK_ROWS = 128
PIECE_BYTES = 1 << 17

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _family(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members), lang)


def _rates_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """Scaled rates of byte groups, a row of ``BUCKETS`` for each text, for ``BLOCK_ROWS`` texts at a time.

    Long texts are counted piece by piece, so memory does not grow with them.
    """
    data = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, values = data.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[data.offset : data.offset + len(data) + 1]
    values = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    for row in range(0, len(data), BLOCK_ROWS):
        bounds = offsets[row : row + BLOCK_ROWS + 1]
        counts = np.zeros((len(bounds) - 1) * BUCKETS)
        for first in range(bounds[0], bounds[-1] - 2, PIECE_BYTES):
            text = _LOWER[values[first : min(first + PIECE_BYTES + 2, bounds[-1])]]
            groups = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(0x9E3779B1)
            places = np.arange(first, first + len(groups))
            of = np.searchsorted(bounds, places, "right") - 1
            whole = places + 2 < bounds[of + 1]
            cells = of[whole] * BUCKETS + (groups[whole] >> np.uint32(32 - BUCKETS.bit_length() + 1))
            counts += np.bincount(cells, minlength=len(counts))
        yield counts.reshape(-1, BUCKETS) * (SCALE / np.maximum(1, np.diff(bounds) - 2))[:, None]


@dataclass
class LanguageModel:
    """Weights per bucket and model, with what each model decides."""

    families: list[str]
    members: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    intercepts: np.ndarray

    def predict(self, rates: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Languages and scores from 0 to 1 for rows of scaled rates."""
        margins = rates @ self.weights + self.intercepts
        kin = np.exp(margins[:, : len(self.families)] - margins[:, : len(self.families)].max(axis=1, keepdims=True))
        kin /= kin.sum(axis=1, keepdims=True)
        family = kin.argmax(axis=1)
        langs, scores = [], kin[np.arange(len(kin)), family]
        sure = 1 / (1 + np.exp(-2 * margins[:, len(self.families) :].clip(-300, 300)))
        for i, f in enumerate(family):
            votes = dict.fromkeys(self.members[self.families[f]], 0.0)
            for p, (a, b) in enumerate(self.pairs):
                if a in votes:
                    votes[a] += sure[i, p]
                    votes[b] += 1 - sure[i, p]
            best = max(sorted(votes), key=votes.get)
            langs.append(best)
            scores[i] *= votes[best] / max(1, len(votes) - 1) if len(votes) > 1 else 1.0
        return langs, scores


def _rates(rows: DataFrame) -> DataFrame:
    """Scaled bucket rates of each ``text``, beside ``lang``."""

    def count(batches):
        for batch in batches:
            rates = [row for block in _rates_of(batch.column(1)) for row in block]
            yield pa.record_batch([batch.column(0), pa.array(rates, pa.list_(pa.float64()))], names=["lang", "rates"])

    return rows.select("lang", "text").mapInArrow(count, "lang string, rates array<double>")


def train_language_model(labelled: DataFrame, per_language: int = 500, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from about ``per_language`` texts of each language, chosen by a hash of their id.

    That bound is what the driver's models are fitted on; rows without a
    language or without a letter in the text teach nothing.
    """
    rows = labelled.select(F.xxhash64(id_col).alias("draw"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(per_language / n)) for lang, n in sizes.items())) if sizes else F.lit(0.0)
    sample = rows.where((F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20)) & F.col("text").rlike(r"\p{L}"))
    data = _rates(sample).select("lang", array_to_vector("rates").alias("features")).repartition(4).persist()
    try:
        langs = sorted(r["lang"] for r in data.select("lang").distinct().collect())
        members: dict[str, list[str]] = {}
        for lang in langs:
            members.setdefault(_family(lang), []).append(lang)
        families = sorted(members)
        label = F.coalesce(*(F.when(F.col("lang").isin(members[f]), F.lit(float(i))) for i, f in enumerate(families)), F.lit(0.0))
        if len(families) > 1:
            kin = LogisticRegression(family="multinomial", maxIter=15, regParam=1e-4).fit(data.withColumn("label", label))
            weights, intercepts = [kin.coefficientMatrix.toArray()], [kin.interceptVector.toArray()]
        else:
            weights, intercepts = [np.zeros((len(families), BUCKETS))], [np.zeros(len(families))]
        pairs = [pair for f in families for pair in itertools.combinations(members[f], 2)]
        for a, b in pairs:
            two = data.where(F.col("lang").isin(a, b)).withColumn("label", (F.col("lang") == a).cast("double"))
            machine = LinearSVC(maxIter=15, regParam=1e-3).fit(two)
            weights.append(machine.coefficients.toArray()[None])
            intercepts.append(np.array([machine.intercept]))
    finally:
        data.unpersist()
    return LanguageModel(families, members, pairs, np.concatenate(weights).T.copy(), np.concatenate(intercepts))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_out: str = "lang_pred", score_out: str = "score", keep_text: bool = True
) -> DataFrame:
    """Add the predicted language of each whole text and a score from 0 to 1; all rows and other columns stay.

    A text that is null, empty or has no letter is ``und`` with score 0, and
    so is every text if the model has learned no language.
    """
    names = [c for c in docs.columns if c not in (lang_out, score_out)]
    kept = [i for i, c in enumerate(names) if keep_text or c != text_col]

    def predict(batches):
        for batch in batches:
            texts = batch.column(names.index(text_col))
            found = [model.predict(block) for block in _rates_of(texts)] if model.families else []
            langs = [lang for block, _ in found for lang in block] or [UNDETERMINED] * len(texts)
            scores = np.concatenate([block for _, block in found]) if found else np.zeros(len(texts))
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            langs = [lang if known else UNDETERMINED for lang, known in zip(langs, lettered, strict=True)]
            added = [pa.array(langs, pa.string()), pa.array(np.where(lettered, scores, 0.0), pa.float64())]
            yield pa.record_batch([*(batch.column(i) for i in kept), *added], names=[*(names[i] for i in kept), lang_out, score_out])

    rows = docs.select(names)
    added = [T.StructField(lang_out, T.StringType()), T.StructField(score_out, T.DoubleType())]
    return rows.mapInArrow(predict, T.StructType([*(rows.schema.fields[i] for i in kept), *added]))
