"""Score text toxicity with a weighted lexicon, and fit the lexicon on labelled documents.

The weights of a text's lexicon hits are summed and normalized by text length. The score is 1 - exp(-normalized sum),
the probability that at least one hit makes the text toxic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_columns
from shoptrail.llm.batches import (
    Columns,
    byte_sizes,
    list_array,
    map_texts,
    apply_text_udf,
    unnest,
)
from shoptrail.llm.corpus import in_fold, read_corpus_table
from shoptrail.llm.lexicon import STARTER_LEXICON, Lexicon, fold, normalize_words
from shoptrail.llm.words import Words, split_on_whitespace
from shoptrail.workspace import discard, materialize_with_metrics

PIVOT_WORDS = 100
STEM_LENGTHS = (4, 5, 7)
# Within a text, a stem is counted once per distinct word that has it, up to this cap.
MAX_TERM_FREQUENCY = 3
NEW_TERM_WEIGHT = 0.5
# A term keeps its initial weight unless the labels contradict it. This many hits in clean texts halve the weight.
PRIOR_STRENGTH = 0.2
# Baseline evidence for every text, even with no hits, so a mislabelled text cannot make a weight grow without bound.
BACKGROUND_RATE = 0.01
FIT_STEPS = 100


def toxicity(text: Column | str, lexicon: Lexicon = STARTER_LEXICON) -> Column:
    """Return a struct of ``score``, ``n_hits`` and distinct ``terms`` for the full text. Null or empty text scores 0."""

    def score_batch(texts: pa.Array) -> pa.Array:
        normalized = fold(texts)
        hits = [lexicon.hits(document) for document in normalized.to_pylist()]
        evidence = np.array(
            [sum(map(lexicon.weights.get, terms)) for terms in hits]
        ) * _length_factors(normalized)
        terms = pa.array([sorted(set(terms)) for terms in hits], pa.list_(pa.string()))
        columns = [1 - np.exp(-evidence), pa.array(map(len, hits), pa.int64()), terms]
        return pa.StructArray.from_arrays(columns, ["score", "n_hits", "terms"])

    return apply_text_udf(
        score_batch, "score double, n_hits long, terms array<string>", text
    )


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon = STARTER_LEXICON, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted``, ``n_hits`` and ``terms`` for each row, without a shuffle.

    Only the text is scored. Rows with null or duplicate ids are scored normally.
    """
    predicted = (F.col("found.score") >= threshold).cast("int").alias("predicted")
    scored = documents.select("doc_id", toxicity("text", lexicon).alias("found"))
    return scored.select(
        "doc_id", "found.score", predicted, "found.n_hits", "found.terms"
    )


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = STARTER_LEXICON,
    max_labelled: int = 40_000,
    max_new_terms: int = 5_000,
) -> Lexicon:
    """Extend ``seed_lexicon`` with words and stems that predict ``labels.toxic``, then refit all weights.

    Trains on at most ``max_labelled`` ids, sampled by hash. Null ids and labels are ignored, texts are deduplicated,
    and conflicting labels resolve to toxic. If there are no labels, the seed weights are unchanged.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    examples, byte_counts = materialize_with_metrics(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .select("toxic", apply_text_udf(fold, "string", "text").alias("text")),
        total=F.sum(F.octet_length("text")),
        toxic=F.sum(F.when(F.col("toxic"), F.octet_length("text"))),
    )
    weights = dict(seed_lexicon.weights)
    if byte_counts["toxic"] and byte_counts["toxic"] < byte_counts["total"]:
        toxic_terms = _select_toxic_terms(
            examples,
            byte_counts["toxic"] / byte_counts["total"],
            byte_counts["total"],
            max_new_terms,
        )
        weights = dict.fromkeys(toxic_terms, NEW_TERM_WEIGHT) | weights
    lexicon = _refit_weights(examples, Lexicon(weights, seed_lexicon.exceptions))
    discard(examples)
    return lexicon


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity using a lexicon trained on three quarters of the labels."""
    documents = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    lexicon = fit_lexicon(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = score_toxicity(documents, lexicon, threshold)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def _length_factors(normalized: pa.Array) -> np.ndarray:
    """Return each text's length normalization factor. The square root limits how much padding can dilute a score."""
    word_counts = pc.count_substring(normalized, " ").to_numpy() + (
        byte_sizes(normalized) > 0
    )
    return 1 / np.sqrt(1 + word_counts / PIVOT_WORDS)


def _select_toxic_terms(
    examples: DataFrame, base_rate: float, total_bytes: int, limit: int
) -> list[str]:
    """Select words and stems found mostly in toxic texts, using a likelihood ratio adjusted for multiple testing."""
    counts = map_texts(
        examples, _count_terms_by_label, "term string, toxic double, votes double"
    )
    counts = (
        counts.groupBy("term")
        .agg(*sum_columns("toxic", "votes"))
        .filter(F.col("toxic") > MAX_TERM_FREQUENCY)
    )
    toxic_rate = F.col("toxic") / F.col("votes")
    clean_count = F.col("votes") - F.col("toxic")
    clean_llr = F.when(
        clean_count > 0, clean_count * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    log_likelihood_ratio = F.col("toxic") * F.log(toxic_rate / base_rate) + clean_llr
    # By Heaps' law, the number of potential false positives grows roughly as the square root of the corpus size.
    llr_threshold = 0.5 * np.log(total_bytes)
    significant = counts.filter(
        (toxic_rate > (1 + base_rate) / 2) & (log_likelihood_ratio > llr_threshold)
    )
    terms = (
        row.term
        for row in significant.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(limit)
        .collect()
    )
    return [term for term in terms if normalize_words(term)]


def _count_terms_by_label(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = split_on_whitespace(batch["text"])
    word_text_indices, distinct_codes, _ = words.counts()
    words = Words(
        words.vocabulary,
        distinct_codes,
        np.searchsorted(word_text_indices, np.arange(len(batch) + 1)),
    )
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    singleton_offsets = np.arange(len(words.vocabulary) + 1)
    forms = [words]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length), "*", ""
        )
        has_min_length = pc.greater_equal(pc.utf8_length(words.vocabulary), length)
        forms.append(
            words.replaced(
                list_array(singleton_offsets, pc.if_else(has_min_length, stems, ""))
            )
        )
    for form in forms:
        text_indices, term_ids, term_freqs = form.counts()
        term_freqs = np.minimum(term_freqs, MAX_TERM_FREQUENCY)
        total_counts, toxic_counts = (
            np.bincount(term_ids, freqs).astype(float)
            for freqs in (term_freqs, term_freqs * is_toxic[text_indices])
        )
        observed_ids = np.flatnonzero(total_counts)
        yield form.vocabulary.take(observed_ids), toxic_counts[
            observed_ids
        ], total_counts[observed_ids]


def _refit_weights(examples: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit maximum a posteriori (MAP) weights to the labels, with a gamma prior around each current weight."""
    term_to_id = {term: term_id for term_id, term in enumerate(lexicon.weights)}

    def compute_exposures(batch: pa.RecordBatch) -> Iterator[Columns]:
        hits = (
            [term_to_id[term] for term in lexicon.hits(text)]
            for text in batch["text"].to_pylist()
        )
        term_counts = [
            np.unique(np.array(terms, np.int32), return_counts=True) for terms in hits
        ]
        scaled_counts = [
            counts * factor
            for (_, counts), factor in zip(term_counts, _length_factors(batch["text"]))
        ]
        yield batch["toxic"], [terms for terms, _ in term_counts], scaled_counts

    rows = map_texts(
        examples,
        compute_exposures,
        "toxic boolean, terms array<int>, amounts array<double>",
    )
    rows = rows.filter(F.size("terms") > 0).toArrow()
    (text_indices, term_ids), (_, exposures) = unnest(rows["terms"]), unnest(
        rows["amounts"]
    )
    is_toxic = rows["toxic"].to_numpy()[text_indices]

    prior = np.array(list(lexicon.weights.values()), float)
    clean_exposure = np.bincount(term_ids, exposures * ~is_toxic, len(prior))
    weights = prior
    for _ in range(FIT_STEPS):
        evidence = np.minimum(
            BACKGROUND_RATE + np.bincount(text_indices, exposures * weights[term_ids]),
            50,
        )
        toxic_support = weights * np.bincount(
            term_ids,
            is_toxic * exposures / np.expm1(evidence[text_indices]),
            len(prior),
        )
        weights = (
            weights**0.8
            * (
                (toxic_support + PRIOR_STRENGTH * prior)
                / (clean_exposure + PRIOR_STRENGTH)
            )
            ** 0.2
        )
    return Lexicon(
        dict(zip(lexicon.weights, weights.round(6).tolist())), lexicon.exceptions
    )
