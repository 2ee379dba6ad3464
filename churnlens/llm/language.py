"""Language identification by the nearest of several centroids per language.

A text is the vector of its letter trigrams, weighted by TF-IDF and normalised. The labelled texts of each
language are clustered; a new text takes the language of the centroid with the highest cosine, and is
rejected if it lies much farther from it than the texts that the centroid was made of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import each_text

BUCKETS = 4096
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
#: Bytes of lower-case ASCII letters and of all other characters stay; the rest separates words.
_KEEP = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids as rows, each with its language and the lowest cosine it accepts, and the IDF weights."""

    languages: list[str]
    centroids: np.ndarray
    lowest: np.ndarray
    weights: np.ndarray


def trigram_vectors(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """A row of unit length per text; a text without trigrams gives zeros."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts):
        row += _trigrams(text)
    np.log1p(out, out=out)
    out *= weights
    return _unit(out)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _trigrams(text: str | None) -> np.ndarray:
    data = f" {text or ''} ".lower().encode("utf-8", "surrogatepass")
    codes = _KEEP[np.frombuffer(data, np.uint8)]
    codes = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])
    codes = codes[codes != 0x202020]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *,
                  sample: int = 400, clusters: int = 4, slack: float = 0.25) -> LanguageModel:
    """Fit centroids on rows with a text and a language.

    Document frequencies cover all rows. The centroids are fitted on about ``sample`` rows per language,
    picked by a hash of the id, in ``clusters`` clusters each; a cluster nearer to the mean of another
    language is one of wrong labels and is left out. A centroid accepts texts whose cosine is at
    least ``slack`` times that of its farthest sampled texts (first percentile). Rows with a null text or
    language are left out; without rows the model knows no language.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"),
        F.col(lang_col).cast("string").alias("lang"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    frequent = rows.select("text").mapInArrow(_frequencies, "bucket int, documents long").groupBy("bucket").agg(
        F.sum("documents").alias("documents")).collect()
    weights = np.full(BUCKETS, np.log1p(sum(sizes.values())), np.float32)
    for bucket, documents in frequent:
        weights[bucket] = np.log((1 + sum(sizes.values())) / (1 + documents)) + 0.1
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0, np.float32), weights)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))))
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = trigram_vectors(batch.column("text").to_pylist(), weights)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([x.astype(np.float16).tobytes() for x in found], pa.binary())],
                ["lang", "vector"])

    by_language: dict[str, list[bytes]] = {}
    for lang, vector in picked.select("lang", "text").mapInArrow(vectors, "lang string, vector binary").collect():
        by_language.setdefault(lang, []).append(bytes(vector))
    points = {lang: np.frombuffer(b"".join(sorted(by_language[lang])), np.float16).reshape(-1, BUCKETS)
              .astype(np.float32) for lang in sorted(by_language)}
    means = np.array([_unit(x.sum(0)) for x in points.values()])
    languages, centroids, lowest = [], [], []
    for nth, lang in enumerate(points):
        found = [x for x in _clusters(points[lang], clusters) if (means @ x[0]).argmax() == nth]
        for centre, own in found or [(means[nth], points[lang])]:
            languages.append(lang)
            centroids.append(centre)
            lowest.append(slack * np.quantile(own @ centre, 0.01))
    return LanguageModel(languages, np.array(centroids, np.float32), np.array(lowest, np.float32), weights)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, lang_score (cosine, 0 to 1) and lang_accepted.

    A null text, or one without letters, gives ``und``, score 0 and is not accepted; so does every text if
    the model knows no language. Columns of these three names are replaced; all rows stay.
    """
    answer = _answers(model)(F.col(text_col).cast("string"))
    found = docs.withColumn("lang_pred", answer)
    return found.withColumns({
        "lang_score": F.col("lang_pred.score"), "lang_accepted": F.col("lang_pred.accepted"),
        "lang_pred": F.col("lang_pred.lang")})


def _answers(model: LanguageModel):
    @F.arrow_udf("lang string, score double, accepted boolean")
    def answer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            langs, scores, accepted = [], [], []
            for at in range(0, len(texts), 500):
                part = texts[at : at + 500].to_pylist()
                cosines = trigram_vectors(part, model.weights) @ model.centroids.T
                for text, row in zip(part, cosines):
                    known = bool(text and len(row) and _LETTER.search(text))
                    best = int(row.argmax()) if known else 0
                    langs.append(model.languages[best] if known else UNKNOWN)
                    scores.append(min(1.0, max(0.0, float(row[best]))) if known else 0.0)
                    accepted.append(known and bool(row[best] >= model.lowest[best]))
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["lang", "score", "accepted"])
    return answer


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in each_text(batch.column("text")):
            total += _trigrams(text) > 0
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(total)], ["bucket", "documents"])


def _clusters(points: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Spherical k-means from evenly spread starting points: each centre with its points."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(20):
        nearest = (points @ centres.T).argmax(1)
        centres = _unit(np.array([points[nearest == c].sum(0) for c in range(len(centres)) if (nearest == c).any()]))
    nearest = (points @ centres.T).argmax(1)
    return [(centres[c], points[nearest == c]) for c in range(len(centres)) if (nearest == c).any()]
