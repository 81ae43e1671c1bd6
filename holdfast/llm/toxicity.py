"""Score documents for toxicity with a weighted lexicon, and learn the lexicon from labelled data."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import DenseMatrix, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holdfast.llm.batches import apply_in_slices, as_strings, as_structs, slice_bounds
from holdfast.llm.columns import with_fields
from holdfast.llm.lexicon import Lexicon, Matcher, fold
from holdfast.llm.simhash import fingerprint, group_fingerprints
from holdfast.session import choose_task_count
from holdfast.sources.literal import literal_frame
from holdfast.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 100_000
STEM_LENGTHS = (4, 5, 6, 7)

# Minimum log-likelihood ratios for candidate terms and exceptions.
_TERM_EVIDENCE, _EXCEPTION_EVIDENCE = 4.0, 6.0
_MIN_ODDS_RATIO = 4.0
_MIN_EXCEPTION_ROWS = 3
_MAX_TERM_LENGTH = 40
# (L1, L2) penalties for term selection and for refitting the weights of the selected terms.
_SELECTING, _SIZING = (0.4, 0.2), (0.0, 0.001)
_COUNTING_SLICE_BYTES = 8 << 20
_PHRASES_PER_HIT = 3
_MIN_FITTING_TASK_ROWS = 10_000
_MAX_ITERATIONS = 2**31 - 1


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the distinct matched ``terms`` to ``docs``, in one pass without a shuffle.

    A null or empty text has no terms and gets the same score as any other text with no matches.
    """

    def make_scorer():
        matcher = Matcher(lexicon.weights, lexicon.exceptions)

        def score_batch(texts):
            scores, matched_terms = [], []
            for normalized in map(fold, as_strings(texts)):
                terms = [term for _, _, term in matcher.find(normalized)]
                scores.append(lexicon.score(normalized, terms))
                matched_terms.append(sorted(set(terms)))
            return as_structs(
                score=pa.array(scores),
                terms=pa.array(matched_terms, pa.list_(pa.string())),
            )

        return score_batch

    return with_fields(
        docs, apply_in_slices("text", make_scorer, "score double, terms array<string>")
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = (),
    max_rows: int = MAX_TRAINING_ROWS,
) -> Lexicon:
    """Fit a lexicon of words and stems to ``labels``, which has ``doc_id`` and ``toxic`` columns.

    Up to ``max_rows`` labelled documents are sampled by ID hash. Exact duplicates are removed, as are near duplicates
    with the same label. All terms associated with the toxic class become candidates, all phrases in which a candidate
    is reliably benign are added to ``exceptions``, and the weights are fitted by sparse logistic regression, which
    drops words that only co-occur with toxic ones. Labels other than 0 and 1 are ignored, and conflicting labels
    resolve to 1. If either class is missing, the lexicon is empty and flags nothing.
    """
    sample = _deduplicate_sample(_sample_labelled_docs(docs, labels, max_rows))
    n_rows, n_toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not n_rows or n_toxic in (0, n_rows):
        return Lexicon({}, tuple(exceptions))
    base_rate = n_toxic / n_rows
    candidates = Lexicon(
        dict.fromkeys(_select_candidate_terms(sample, base_rate), 0.0),
        tuple(exceptions),
    )
    matches = materialize(_find_term_matches(sample, candidates))
    benign_phrases = materialize(_find_benign_phrases(matches, base_rate))

    for index in range(_PHRASES_PER_HIT):
        matches = matches.join(
            F.broadcast(benign_phrases),
            F.get("phrases", index) == F.col("phrase"),
            "left_anti",
        )
    features = matches.groupBy("term", "digest", "toxic").agg(
        (F.count("*") * F.max("factor")).alias("value")
    )
    weights, bias = _fit_term_weights(
        materialize(features), list(candidates.weights), n_rows, n_toxic
    )
    matcher = Matcher(weights)
    learned_exceptions = sorted(
        phrase for (phrase,) in benign_phrases.collect() if matcher.find(fold(phrase))
    )
    return replace(
        candidates,
        weights=weights,
        exceptions=(*exceptions, *learned_exceptions),
        bias=bias,
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .dropna()
    )
    sampled = (
        valid.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    deduplicated = labelled.groupBy(F.xxhash64("text").alias("digest"), "text").agg(
        F.max("toxic").alias("toxic")
    )
    normalized = apply_in_slices(
        "text",
        lambda: lambda texts: pa.array(map(fold, as_strings(texts)), pa.string()),
        "string",
    )
    return materialize(
        deduplicated.select("digest", "toxic", normalized.alias("folded"))
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one row per label in each near-duplicate group. If labels differ, the edited part may be what is toxic."""
    fingerprints = materialize(
        sample.select("digest", "toxic", fingerprint("folded").alias("fingerprint"))
    )
    min_digests = fingerprints.groupBy("fingerprint", "toxic").agg(
        F.min("digest").alias("digest")
    )
    grouped = min_digests.join(
        group_fingerprints(fingerprints.select("fingerprint").distinct()), "fingerprint"
    )
    representatives = materialize(
        grouped.groupBy("root", "toxic")
        .agg(F.min("digest").alias("digest"))
        .select("digest")
    )
    return sample.join(F.broadcast(representatives), "digest", "left_semi")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each word and stem per slice, both overall and among toxic rows."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slice_bounds(batch["folded"], _COUNTING_SLICE_BYTES)
    ):
        word_lists = pc.split_pattern(chunk["folded"], " ")
        words, rows = (
            word_lists.flatten().dictionary_encode(),
            pc.list_parent_indices(word_lists).to_numpy(),
        )
        lengths = pc.utf8_length(words.dictionary).to_numpy()
        toxic = chunk["toxic"].to_numpy()
        for size, min_length, suffix in [
            (_MAX_TERM_LENGTH, 1, ""),
            *((size, size, "*") for size in STEM_LENGTHS),
        ]:
            terms = pc.utf8_slice_codeunits(
                words.dictionary, 0, size
            ).dictionary_encode()
            length_mask = ((lengths >= min_length) & (lengths <= _MAX_TERM_LENGTH))[
                words.indices
            ]
            pairs = np.sort(
                (
                    terms.indices.to_numpy().astype(np.int64)[words.indices]
                    * len(chunk)
                    + rows
                )[length_mask]
            )
            term_ids, row_ids = np.divmod(
                pairs[np.diff(pairs, prepend=-1) != 0], len(chunk)
            )
            unique_term_ids, counts = np.unique(term_ids, return_counts=True)
            names = pc.binary_join_element_wise(
                terms.dictionary.take(unique_term_ids), suffix, ""
            )
            toxic_counts = np.bincount(term_ids, toxic[row_ids]).astype(np.int64)[
                unique_term_ids
            ]
            yield pa.record_batch(
                {"term": names, "rows": counts, "toxic": toxic_counts}
            )


def _log_likelihood_ratio(
    n_toxic: Column, n_rows: Column, expected_rate: Column | float
) -> Column:
    """Return the log-likelihood ratio of observing ``n_toxic`` out of ``n_rows`` against ``expected_rate``."""
    counts = [
        (n_toxic, n_rows * expected_rate),
        (n_rows - n_toxic, n_rows * (1 - expected_rate)),
    ]
    return sum(
        F.when(obs > 0, obs * F.log(F.try_divide(obs, expected))).otherwise(0)
        for obs, expected in counts
    )


def _select_candidate_terms(sample: DataFrame, base_rate: float) -> list[str]:
    """Select terms associated with toxicity. A stem must match more toxic rows than any longer candidate it covers."""
    partial = sample.select("folded", "toxic").mapInArrow(
        _count_terms, "term string, rows bigint, toxic bigint"
    )
    counts = partial.groupBy("term").agg(
        F.sum("rows").alias("rows"), F.sum("toxic").alias("toxic")
    )
    n_toxic, n_rows = F.col("toxic"), F.col("rows")
    associated = counts.filter(
        n_toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * (n_rows - n_toxic) * base_rate
    )
    candidates = dict(
        associated.filter(
            _log_likelihood_ratio(n_toxic, n_rows, base_rate) >= _TERM_EVIDENCE
        )
        .select("term", "toxic")
        .collect()
    )
    stems = (
        (f"{term.rstrip('*')[:size]}*", term)
        for term in candidates
        for size in STEM_LENGTHS
    )
    redundant_stems = {
        stem
        for stem, term in stems
        if stem != term and candidates.get(stem) == candidates[term]
    }
    return sorted(candidates.keys() - redundant_stems)


def _find_term_matches(sample: DataFrame, candidates: Lexicon) -> DataFrame:
    """Return one row per match with its context phrases: the full word and its left and right bigrams."""
    matches_type = pa.list_(
        pa.struct(
            {
                "term": pa.string(),
                "factor": pa.float64(),
                "phrases": pa.list_(pa.string()),
            }
        )
    )

    def make_extractor():
        matcher = Matcher(candidates.weights, candidates.exceptions)

        def extract_matches(text):
            factor = candidates.length_factor(text)
            for start, end, term in matcher.find(text):
                end = text.index(" ", end - 1)
                prev_start, next_end = text.rfind(" ", 0, start), text.find(
                    " ", end + 1
                )
                spans = [
                    span
                    for span in ((start, end), (prev_start, end), (start, next_end))
                    if min(span) >= 0
                ]
                yield term, factor, [text[left + 1 : right] for left, right in spans]

        return lambda texts: pa.array(
            [list(extract_matches(text)) for text in as_strings(texts)], matches_type
        )

    matches = apply_in_slices(
        "folded",
        make_extractor,
        "array<struct<term: string, factor: double, phrases: array<string>>>",
    )
    return sample.select("digest", "toxic", F.inline(matches))


def _find_benign_phrases(matches: DataFrame, base_rate: float) -> DataFrame:
    """Find phrases whose toxic rate is at most ``base_rate``, although their term is clearly toxic elsewhere."""

    def count_docs_by(*keys: str) -> DataFrame:
        phrases = (
            matches.withColumn("phrase", F.explode("phrases"))
            .select(*keys, "digest", "toxic")
            .distinct()
        )
        return phrases.groupBy(*keys).agg(
            F.count("*").alias("rows"), F.sum("toxic").alias("toxic")
        )

    term_counts = count_docs_by("term").toDF("term", "term_rows", "term_toxic")
    n_toxic, n_rows = F.col("toxic"), F.col("rows")
    rate_outside_phrase = (F.col("term_toxic") - n_toxic + base_rate) / (
        F.col("term_rows") - n_rows + 1
    )
    llr = _log_likelihood_ratio(n_toxic, n_rows, rate_outside_phrase)
    candidates = count_docs_by("term", "phrase").filter(
        (n_rows >= _MIN_EXCEPTION_ROWS) & (n_toxic <= n_rows * base_rate)
    )
    significant = candidates.join(F.broadcast(term_counts), "term").filter(
        llr >= _EXCEPTION_EVIDENCE
    )
    return significant.select("phrase").distinct()


def _fit_term_weights(
    features: DataFrame, terms: list[str], n_rows: int, n_toxic: int
) -> tuple[dict[str, float], float]:
    """Fit positive weights and a bias: select ``terms`` with a strong penalty, then refit with a weak one.

    Spark cannot bound coefficients under an L1 penalty, so selection is repeated without negatively weighted terms.
    """
    weights, _ = _fit_logistic_regression(features, terms, n_rows, n_toxic, *_SELECTING)
    while any(weight < 0 for weight in weights.values()):
        terms = [term for term in terms if weights[term] >= 0]
        weights, _ = _fit_logistic_regression(
            features, terms, n_rows, n_toxic, *_SELECTING
        )
    weights, bias = _fit_logistic_regression(
        features, [term for term in terms if weights[term]], n_rows, n_toxic, *_SIZING
    )
    return {term: weight for term, weight in weights.items() if weight > 0}, bias


def _fit_logistic_regression(
    features: DataFrame,
    terms: list[str],
    n_rows: int,
    n_toxic: int,
    l1_penalty: float,
    l2_penalty: float,
) -> tuple[dict[str, float], float]:
    """Return the term weights and bias that minimise the total log loss plus the L1 and L2 penalties."""
    # Add a pseudocount of 0.5 per class to keep the bias finite.
    class_totals = [n_rows - n_toxic + 0.5, n_toxic + 0.5]
    if not terms:
        return {}, math.log(class_totals[1] / class_totals[0])
    spark = features.sparkSession
    matched = materialize(_to_sparse_rows(features, terms))
    matched_counts = dict(matched.groupBy("label").count().collect())
    # Unmatched rows have identical features, so represent them with one weighted row per class.
    unmatched_rows = [
        (label, total - matched_counts.get(label, 0), [], [])
        for label, total in enumerate(class_totals)
    ]
    unmatched = literal_frame(
        spark,
        unmatched_rows,
        "label int, weight double, indices array<int>, values array<double>",
    )
    examples = matched.unionByName(unmatched).repartition(
        choose_task_count(spark, n_rows, _MIN_FITTING_TASK_ROWS)
    )
    estimator = LogisticRegression(
        maxIter=_MAX_ITERATIONS,
        regParam=(l1_penalty + l2_penalty) / sum(class_totals),
        elasticNetParam=l1_penalty / (l1_penalty + l2_penalty),
        standardization=False,
        weightCol="weight",
    )
    if not l1_penalty:
        estimator.setLowerBoundsOnCoefficients(
            DenseMatrix(1, len(terms), np.zeros(len(terms)))
        )
    model = estimator.fit(
        examples.select("label", "weight", _sparse_vector(len(terms)).alias("features"))
    )
    return dict(zip(terms, model.coefficients.toArray().tolist())), model.intercept


def _to_sparse_rows(features: DataFrame, terms: list[str]) -> DataFrame:
    """Return sparse ``indices`` into ``terms`` and their ``values`` for each text that matches at least one term."""
    term_index = pa.table(
        {"term": terms, "index": np.arange(len(terms), dtype=np.int32)}
    )
    indexed = features.join(
        F.broadcast(features.sparkSession.createDataFrame(term_index)), "term"
    )
    entries = F.sort_array(F.collect_list(F.struct("index", "value")))
    vectors = indexed.groupBy("digest", "toxic").agg(
        entries["index"].alias("indices"), entries["value"].alias("values")
    )
    return vectors.select(
        F.col("toxic").alias("label"), F.lit(1.0).alias("weight"), "indices", "values"
    )


def _sparse_vector(size: int) -> Column:
    """Build a sparse vector from ``indices`` and ``values`` via JSON, since Spark has no built-in function for it."""
    vector_struct = F.struct(
        F.lit(0).alias("type"), F.lit(size).alias("size"), "indices", "values"
    )
    return F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]
