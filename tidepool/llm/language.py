"""Language identification by the nearest of several TF-IDF n-gram centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .frames import map_batches
from .words import text_slices

#: Dimensions that letter n-grams are hashed to.
FEATURES = 1 << 12
#: Texts per language that a model is fitted on, at most.
SAMPLE_PER_LANGUAGE = 1000
#: Centroids per language, at most.
CENTROIDS = 4

_SPACE = 0x20
_LETTERS = np.arange(256)
_LETTERS = np.where(((_LETTERS >= 0x61) & (_LETTERS <= 0x7A)) | (_LETTERS >= 0x80), _LETTERS, _SPACE).astype(np.uint8)


class Centroids(NamedTuple):
    """A fitted model: the term weights, and per centroid its unit vector, language and least similarity."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    floors: np.ndarray


def ngram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text the counts of its hashed runs of three bytes, over lower-case letters and single spaces."""
    rows = len(offsets) - 1
    letters = _LETTERS[data]
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE)
    owner = np.repeat(np.arange(rows, dtype=np.uint32), np.diff(offsets))[keep]
    letters = letters[keep].astype(np.uint32)
    if len(letters) < 3:
        return np.zeros((rows, FEATURES), np.float32)
    code = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)
    whole = owner[:-2] == owner[2:]
    cells = (owner[:-2].astype(np.int64) * FEATURES + code)[whole]
    return np.bincount(cells, minlength=rows * FEATURES).reshape(rows, FEATURES).astype(np.float32)


def _lowered(texts: pa.Array) -> pa.Array:
    """Lower case with a space at both ends, so that short words have n-grams too."""
    return pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), " ", "")


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(_lowered(batch.column(1))):
            counts = np.minimum(ngram_counts(data, offsets), 65535).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(counts)), pa.array([c.tobytes() for c in counts], pa.binary())], ["language", "counts"]
            )


def fit_centroids(labelled: DataFrame, key: str, language: str = "lang", text: str = "text") -> Centroids:
    """Fit a model on ``labelled`` rows that have a language and a text.

    It uses the ``SAMPLE_PER_LANGUAGE`` rows of each language whose hashed keys are
    smallest. Each language gets up to ``CENTROIDS`` centroids by spherical k-means.
    """
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text")
    )
    draw = Window.partitionBy("language").orderBy(F.xxhash64("key"), "key")
    chosen = rows.select("key", "language").withColumn("_n", F.row_number().over(draw)).where(F.col("_n") <= SAMPLE_PER_LANGUAGE)
    # At most SAMPLE_PER_LANGUAGE keys for each language: small enough to send everywhere.
    sample = rows.join(F.broadcast(chosen.select("key", "language")), ["key", "language"], "left_semi").select("language", "text")
    found = map_batches(sample, _count_rows, "language string, counts binary").toArrow()
    if not found.num_rows:
        return Centroids(np.ones(FEATURES, np.float32), np.zeros((0, FEATURES), np.float32), [], np.zeros(0, np.float32))
    names = np.array(found.column("language").to_pylist(), object)
    counts = np.stack([np.frombuffer(x, np.uint16) for x in found.column("counts").to_pylist()]).astype(np.float32)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = unit_rows(counts * idf)
    vectors, languages, floors = [], [], []
    for name in sorted(set(names)):
        own = weighted[names == name]
        own = own[np.lexsort(own[:, :8].T)]
        centres = _cluster(own, CENTROIDS)
        near = own @ centres.T
        # Half the similarity that nearly all texts of the language reach.
        floor = 0.5 * float(np.quantile(near.max(axis=1), 0.001))
        vectors.append(centres)
        languages += [name] * len(centres)
        floors += [floor] * len(centres)
    return Centroids(idf, np.concatenate(vectors), languages, np.array(floors, np.float32))


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), np.float32(1e-9))


def _cluster(rows: np.ndarray, k: int, sweeps: int = 12) -> np.ndarray:
    """Spherical k-means, started from the mean direction and then the rows farthest from all centres."""
    centres = unit_rows(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.concatenate([centres, rows[[np.argmin((rows @ centres.T).max(axis=1))]]])
    for _ in range(sweeps):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = unit_rows(np.stack([rows[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))]))
    return centres


def _nearest(texts: pa.Array, model: Centroids) -> tuple[list, np.ndarray, np.ndarray]:
    """Language, similarity and rejection of each text."""
    has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    if model.languages:
        for row, data, offsets in text_slices(_lowered(texts)):
            weighted = ngram_counts(data, offsets) * model.idf
            near = (weighted @ model.vectors.T) / np.maximum(np.sqrt(np.einsum("ij,ij->i", weighted, weighted)), 1e-9)[:, None]
            best[row : row + len(near)] = near.argmax(axis=1)
            score[row : row + len(near)] = near.max(axis=1)
    known = has_letter & bool(model.languages)
    names = [model.languages[b] if k else "und" for b, k in zip(best, known)]
    score = np.where(known, np.clip(score, 0.0, 1.0), 0.0)
    floors = model.floors[best] if model.languages else np.zeros(len(texts))
    return names, score, ~known | (score < floors)


def identify_languages(documents: DataFrame, key: str, model: Centroids, text: str = "text") -> DataFrame:
    """Per row its key, ``lang_pred``, the cosine ``score`` (0 to 1) and ``rejected``.

    The whole text counts. A text that is null or has no letter is ``und`` and rejected,
    and so is every text if the model has no language. A text is also rejected if it is
    less similar to its nearest centroid than half of what texts of that language reach.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score, rejected = _nearest(batch.column(1), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)], [key, "lang_pred", "score", "rejected"]
            )

    kind = documents.schema[key].dataType.simpleString()
    return map_batches(documents.select(key, text), run, f"`{key}` {kind}, lang_pred string, score double, rejected boolean")


def keep_known_languages(documents: DataFrame, model: Centroids, text: str = "text") -> DataFrame:
    """The rows whose language ``model`` recognises, with their columns as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, rejected = _nearest(batch.column(text), model)
            yield batch.filter(pa.array(~rejected))

    return map_batches(documents, run, documents.schema)


def fold(key: Column, folds: int) -> Column:
    """The CRC-32 of ``key`` as text, modulo ``folds``; 0 for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    documents = read_table(spark, base, "documents")
    model = fit_centroids(documents.where(fold(F.col("doc_id"), 3) != 1), "doc_id")
    found = identify_languages(documents, "doc_id", model)
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score", "rejected")
