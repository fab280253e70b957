"""Language identification by error-correcting output codes.

Every language gets a codeword. One linear classifier over hashed byte n-grams predicts each
bit of it, and a text gets the language whose codeword loses least against the predicted
margins, bits that are easy to tell counting more. A text that fits two codewords almost
equally well is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import RUN_BYTES, table, text_buffer

UNDETERMINED = "und"

#: N-grams of one to three bytes are hashed to this many features.
FEATURES = 2048

#: Texts whose profiles are held at once, 4 MB of them.
PROFILES = 512

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def ngram_profile(data: np.ndarray) -> np.ndarray:
    """Unit-length vector of the square roots of a text's n-gram counts."""
    counts = np.zeros(FEATURES)
    for at in range(0, len(data), RUN_BYTES):
        b = _FOLD[data[at:at + RUN_BYTES + 2]]
        last = len(b) if at + RUN_BYTES >= len(data) else RUN_BYTES
        two = b[:-1] * np.uint32(257) + b[1:] + np.uint32(1 << 16)
        three = two[:-1] * np.uint32(263) + b[2:] + np.uint32(1 << 25)
        for grams in (b, two, three):
            places = (grams[:last] * np.uint32(0x9E3779B1)) >> np.uint32(32 - 11)
            counts += np.bincount(places, minlength=FEATURES)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` classes, far apart from each other.

    Up to five classes get every way to split them in two; more get random splits, ten for
    each doubling of their number.
    """
    if n <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]
    else:
        draws = np.random.default_rng(seed).choice((-1, 1), (40 * n.bit_length(), n))
        splits = list({tuple(d * d[0]) for d in draws if abs(d.sum()) < n})[:10 * n.bit_length()]
        splits.sort()
    return np.array(splits, np.float32).reshape(-1, n).T


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray         # languages x bits
    weights: np.ndarray       # features x bits
    offsets: np.ndarray       # bits
    trust: np.ndarray         # bits: how well each is told on the training texts

    def losses(self, profiles: np.ndarray) -> np.ndarray:
        """For each text and language: weighted mean logistic loss of its codeword."""
        margins = profiles @ self.weights + self.offsets
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None])
        return (loss * self.trust).sum(axis=2) / max(self.trust.sum(), 1e-9)


def fit_bits(profiles: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 200,
             decay: float = 1e-6) -> LanguageModel:
    """Fit all bit classifiers by accelerated gradient descent on the logistic loss.

    Languages weigh the same, however many texts each has.
    """
    codes = codewords(len(languages))
    signs = codes[labels]
    share = (1 / np.bincount(labels, minlength=len(languages)))[labels][:, None] / len(languages)
    weights = np.zeros((profiles.shape[1], codes.shape[1]), np.float32)
    offsets = np.zeros(codes.shape[1], np.float32)
    ahead, before = (weights, offsets), (weights, offsets)
    for step in range(steps):
        pull = -signs * share / (1 + np.exp(np.clip(signs * (profiles @ ahead[0] + ahead[1]), -30, 30)))
        weights = (ahead[0] - 2 * (profiles.T @ pull + decay * ahead[0])).astype(np.float32)
        offsets = (ahead[1] - 2 * pull.sum(axis=0)).astype(np.float32)
        speed = step / (step + 3)
        ahead = (weights + speed * (weights - before[0]), offsets + speed * (offsets - before[1]))
        before = (weights, offsets)
    right = ((profiles @ weights + offsets) * signs > 0) * share
    return LanguageModel(languages, codes, weights, offsets, np.maximum(2 * right.sum(axis=0) - 1, 0.01))


def train(labelled: DataFrame, per_language: int = 1000, text: str = "text", lang: str = "lang",
          id_column: str = "doc_id") -> LanguageModel:
    """Learn from about ``per_language`` texts of each language, chosen by a hash of their id.

    Rows without text or language are left out; a language with fewer texts gives all of them.
    The sample, at most 8 KB a text, is what reaches the driver.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(id_column).alias("draw"))
    # One row per language. As a literal the shares filter the scan, so no text is shuffled.
    counts = known.groupBy("lang").agg(F.count("*").alias("n")).collect()
    if not counts:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((FEATURES, 0)), np.zeros(0), np.zeros(0))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], 1_000_003.0 * per_language / r["n"])])
    chosen = known.where(F.pmod("draw", F.lit(1_000_003)) <= share[F.col("lang")])

    def profile(batches):
        for batch in batches:
            data, bounds = text_buffer(batch.column(1))
            rows = [ngram_profile(data[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())],
                                             names=["lang", "profile"])

    rows = chosen.select("lang", "text").mapInArrow(profile, "lang string, profile binary").toArrow()
    names = rows["lang"].to_pylist()
    languages = sorted(set(names))
    profiles = np.frombuffer(b"".join(rows["profile"].to_pylist()), np.float32).reshape(-1, FEATURES)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((FEATURES, 0)), np.zeros(0), np.zeros(0))
    order = {name: i for i, name in enumerate(languages)}
    return fit_bits(profiles, np.array([order[x] for x in names]), languages)


def predict(docs: DataFrame, model: LanguageModel, output: str = "language", text: str = "text",
            min_margin: float = 0.05) -> DataFrame:
    """Add a struct ``output`` of ``lang``, ``score`` (0 to 1) and ``ambiguous``.

    ``lang`` is ``und`` with score 0 where the text is null or has no letter, or nothing was
    learned. ``ambiguous`` marks texts whose second best language loses at most ``min_margin``
    more than the best. Only the text decides; all rows and columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> pa.Array:
        known = shared.value
        data, bounds = text_buffer(texts)
        letters = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], bool)
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        unsure = np.zeros(len(texts), bool)
        found = np.flatnonzero(letters) if known.languages else np.empty(0, np.int64)
        for at in range(0, len(found), PROFILES):
            rows = found[at:at + PROFILES]
            losses = known.losses(np.stack([ngram_profile(data[bounds[i]:bounds[i + 1]]) for i in rows]))
            fit = np.exp((losses.min(axis=1, keepdims=True) - losses) * known.codes.shape[1])
            names[rows] = np.array(known.languages, object)[losses.argmin(axis=1)]
            scores[rows] = 1 / fit.sum(axis=1)
            if losses.shape[1] > 1:
                best = np.partition(losses, 1, axis=1)
                unsure[rows] = best[:, 1] - best[:, 0] <= min_margin
        return pa.StructArray.from_arrays(
            [pa.array(names.tolist(), pa.string()), pa.array(scores), pa.array(unsure)],
            names=["lang", "score", "ambiguous"])

    identify.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    udf = F.arrow_udf(identify, "lang string, score double, ambiguous boolean").asNondeterministic()
    return docs.withColumn(output, udf(F.col(text)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Documents whose id has a CRC-32 of 1 modulo 3 are held out from learning.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out)
    found = predict(docs.select("doc_id", "held_out", "text"), train(docs.where("not held_out")))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.ambiguous").alias("ambiguous"))
