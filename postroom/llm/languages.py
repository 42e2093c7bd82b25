"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed lowercase character n-grams (lengths 1 to 3,
including word boundaries). Examples are clustered per language so that each script or style gets its own centroid.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    stddev_pop,
    when,
    xxhash64,
)

from postroom.llm.documents import nest_row
from postroom.llm.sharing import broadcast_with_class
from postroom.llm.words import (
    Texts,
    sizes_to_bounds,
    chunk_ranges,
    iter_chunks,
    run_starts,
)

UNDETERMINED = "und"
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3
KMEANS_ITERATIONS = 8

# Limits the size of the broadcast model. Each centroid takes 256 KiB.
MAX_CENTROIDS = 1024

# Short texts are further from every centroid, so rejection thresholds are set per power-of-two length band.
LENGTH_BANDS = 33

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, band int"


class _NgramCounts:
    """Sparse n-gram counts for a chunk of texts. The features of text `t` are `features[bounds[t]:bounds[t + 1]]`."""

    def __init__(self, texts: Texts):
        padded = [f" {text or ''} ".lower() for text in texts.to_pylist()]
        offsets = sizes_to_bounds(np.array([len(text) for text in padded]))
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        is_letter = np.strings.isalpha(
            np.arange(codes.max() + 1, dtype=np.uint32).view("U1")
        ).take(codes)
        # Collapse each run of non-letters between words into a single 0.
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1]] = True
        codes = (codes * is_letter)[keep_mask]
        id_bounds = np.arange(len(padded) + 1, dtype=np.uint32) << FEATURE_BITS
        text_ids = np.repeat(id_bounds[:-1], np.diff(offsets))[keep_mask]
        hashes = codes * _HASH_MULTIPLIER
        keys = [(text_ids | hashes >> (32 - FEATURE_BITS))[codes != 0]]
        for shift in range(1, MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + codes[shift:] + (shift << 24)
            ) * _HASH_MULTIPLIER
            keys.append(
                (text_ids[shift:] | hashes >> (32 - FEATURE_BITS))[
                    text_ids[shift:] == text_ids[:-shift]
                ]
            )
        keys = np.sort(np.concatenate(keys))
        starts = run_starts(keys)
        self.features = (keys[starts] & (NUM_FEATURES - 1)).astype(np.intp)
        self.counts = np.diff(starts, append=len(keys))
        self.bounds = np.searchsorted(keys[starts], id_bounds)
        self.bands = np.frexp(np.diff(np.searchsorted(text_ids, id_bounds)))[1]

    def vectors(self, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's feature indices and normalized TF-IDF weights. Both are empty if it has no letters."""
        weights = (1 + np.log(self.counts.astype(np.float32))) * idf[self.features]
        for start, end in zip(self.bounds, self.bounds[1:]):
            text_weights = weights[start:end]
            yield self.features[start:end], text_weights / np.sqrt(
                text_weights @ text_weights
            )


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier. `languages` labels the columns of `centroids` and the rows of `least_score`.

    A language appears once for each of its centroids.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least_score: np.ndarray

    def judge(self, texts: Texts) -> pa.StructArray:
        ngrams = _NgramCounts(texts)
        cosines = np.array(
            [
                weights @ self.centroids.take(idx, axis=0)
                for idx, weights in ngrams.vectors(self.idf)
            ]
        )
        nearest = cosines.argmax(axis=1)
        scores = cosines.max(axis=1).astype(np.float64).round(5).clip(0, 1)
        has_letters = np.diff(ngrams.bounds) > 0
        labels = np.where(
            has_letters, np.array(self.languages, object)[nearest], UNDETERMINED
        )
        rejected = (scores <= 0) | (scores < self.least_score[nearest, ngrams.bands])
        columns = [pa.array(labels, pa.string()), scores, rejected, ngrams.bands]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "rejected", "band"]
        )

    def verdict(self, spark: SparkSession) -> Column:
        broadcast_model = broadcast_with_class(spark, self)

        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value.judge(texts[chunk])
                    for chunk in chunk_ranges(texts)
                ]
            )

        return arrow_udf(predict, _PREDICTION_SCHEMA)("text")


def _compute_idf(examples: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_FEATURES, np.int64)
        for chunk in iter_chunks(batches):
            doc_counts += np.bincount(
                _NgramCounts(chunk["text"]).features, minlength=NUM_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_frequency = np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), NUM_FEATURES
    )
    return (1 + np.log((1 + num_docs) / (1 + doc_frequency))).astype(np.float32)


def _stratified_sample(
    examples: DataFrame, lang_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` distinct texts per language by hash, dropping most other rows before the shuffle."""
    hash_range = 1 << 40
    cutoffs = [
        min(hash_range, 4 * sample_size * hash_range // count + 1)
        for count in lang_counts.values()
    ]
    cutoff = map_from_arrays(lit(list(lang_counts)), lit(cutoffs))[col("lang")]
    sampled = (
        examples.filter(pmod(xxhash64("doc_id", "text"), lit(hash_range)) < cutoff)
        .select("lang", "text")
        .distinct()
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("text"), "text")
    )
    return sampled.withColumn("place", rank).filter(col("place") <= sample_size)


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], num_clusters: int
) -> np.ndarray:
    """Run cosine k-means, initialized from the first vectors. Return up to `num_clusters` unit centroids as rows."""
    assignments = range(num_clusters)
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((num_clusters, NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = np.ascontiguousarray(sums.T / np.linalg.norm(sums, axis=1))
        assignments = [
            (weights @ centroids.take(features, axis=0)).argmax()
            for features, weights in vectors
        ]
    return centroids.T


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, num_clusters: int
) -> list[tuple[str, bytes]]:
    def fit_language(group: pa.Table) -> pa.Table:
        texts = group.sort_by("place")["text"]
        vectors = [
            vector
            for chunk in chunk_ranges(texts)
            for vector in _NgramCounts(texts[chunk]).vectors(idf)
        ]
        centroids = _spherical_kmeans(
            [vector for vector in vectors if len(vector[0])], num_clusters
        )
        serialized = pa.array(
            [centroid.tobytes() for centroid in centroids], pa.binary()
        )
        return pa.table(
            {
                "lang": pa.repeat(group["lang"][0], len(serialized)),
                "centroid": serialized,
            }
        )

    return sorted(
        sample.groupBy("lang")
        .applyInArrow(fit_language, "lang string, centroid binary")
        .collect()
    )


def _rejection_thresholds(
    examples: DataFrame, model: LanguageModel, num_stddevs: float, margin: float
) -> np.ndarray:
    scored = examples.select(
        "lang", model.verdict(examples.sparkSession).alias("verdict")
    ).select("lang", "verdict.*")
    score = when(col("lang") == col("lang_pred"), col("score"))
    min_score = F.round(
        avg(score) - greatest(num_stddevs * stddev_pop(score), margin * avg(score)), 4
    )
    threshold_rows = sorted(
        scored.groupBy("lang", "band").agg(min_score.alias("least")).dropna().collect()
    )
    by_language = {lang: {0: 0.0} for lang in model.languages}
    for lang, band, threshold in threshold_rows:
        by_language[lang][band] = threshold
    thresholds = [by_language[lang] for lang in model.languages]
    thresholds = np.array(
        [
            np.interp(range(LENGTH_BANDS), list(by_band), list(by_band.values()))
            for by_band in thresholds
        ]
    )
    # A band with few examples must not have a higher threshold than a band of longer texts.
    return np.minimum.accumulate(thresholds[:, ::-1], axis=1)[:, ::-1]


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    num_stddevs: float = 4.0,
    margin: float = 0.4,
) -> LanguageModel:
    """Train a model on documents with non-null `lang` and `text`. The only other column used is `doc_id`.

    Clustering uses a sample of at most `sample_per_language` texts per language. Document frequencies and rejection
    thresholds are computed from all examples. A text is rejected if its cosine similarity is below the mean for its
    language and length band by more than both `num_stddevs` standard deviations and `margin` times that mean.
    Without training data, the model predicts `und` for every text.
    """
    examples = docs.select("doc_id", "text", col("lang").cast("string")).dropna(
        subset=["text", "lang"]
    )
    max_languages = MAX_CENTROIDS // centroids_per_language
    counts = dict(examples.groupBy("lang").count().limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(
            f"a model holds at most {MAX_CENTROIDS} centroids; use fewer for each language"
        )
    idf = _compute_idf(examples, sum(counts.values()))
    centroid_rows = (
        _fit_centroids(
            _stratified_sample(examples, counts, sample_per_language),
            idf,
            centroids_per_language,
        )
        if counts
        else []
    )
    languages, serialized = zip(
        *centroid_rows or [(UNDETERMINED, bytes(4 * NUM_FEATURES))]
    )
    centroids = (
        np.frombuffer(b"".join(serialized), np.float32)
        .reshape(-1, NUM_FEATURES)
        .T.copy()
    )
    model = LanguageModel(
        idf, list(languages), centroids, np.zeros((len(languages), LENGTH_BANDS))
    )
    supported_examples = examples.filter(col("lang").isin(model.languages))
    return replace(
        model,
        least_score=_rejection_thresholds(
            supported_examples, model, num_stddevs, margin
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` (cosine similarity) and `rejected` columns, based only on each row's full `text`.

    A rejected text is too far from its nearest centroid for a reliable prediction, but is still labeled with that
    language. Ties resolve to the first language name. Null texts and texts without letters are labeled `und`, score 0
    and are rejected. No shuffle is needed: duplicate rows are preserved and empty input returns an empty result.
    """
    scored = nest_row(
        docs, "lang_pred", "score", "rejected", verdict=model.verdict(docs.sparkSession)
    )
    return scored.select(
        "row.*", "verdict.lang_pred", "verdict.score", "verdict.rejected"
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects and return the rest unchanged."""
    return docs.filter(~model.verdict(docs.sparkSession)["rejected"])
