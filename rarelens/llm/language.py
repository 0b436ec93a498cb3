"""Language identification with support for multilingual documents.

Each language has a distribution over hashed character n-grams, which gives every word a likelihood
under every language. Documents are modelled as mixtures: expectation-maximisation (EM) estimates
each language's share of the words, and a language is selected only if it improves the likelihood by
more than a penalty (following Lui, Lau and Baldwin, 2014).
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.llm import corpus
from rarelens.llm.texts import Bytes, counts_to_offsets, slice_batches

UNDETERMINED = "und"

NGRAM_LENGTHS = (1, 2, 4)

# N-gram hash width in bits, reduced if the model would otherwise exceed MAX_MODEL_COUNTS entries.
FEATURE_BITS = 17
MAX_MODEL_COUNTS = 2**23

# EM stops once the log-likelihood is provably within this tolerance of the optimum.
EM_TOLERANCE = 0.01

# Fraction of each language's probability mass that is spread uniformly over all n-grams.
_SMOOTHING = 0.01

# Batch size limit, in bytes of text times the number of languages.
_SLICE_CELLS = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """N-gram counts with one row per language. At most 64 MB, regardless of corpus size."""

    languages: tuple[str, ...]
    counts: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count n-grams per ``lang`` over the full ``text`` of each document.

    Rows whose ``lang`` is null or ``und``, or whose text has no letters, are ignored. Any number
    of labels is supported, but the hash space shrinks when there are more than 64.
    """
    labelled = docs.filter(F.col("lang") != UNDETERMINED)
    languages = sorted(row.lang for row in labelled.select("lang").distinct().collect())
    bits = min(
        FEATURE_BITS,
        max(1, (MAX_MODEL_COUNTS // max(1, len(languages))).bit_length() - 1),
    )

    def count_ngrams(batches):
        totals = defaultdict(lambda: np.zeros(2**bits, np.int64))
        for batch in slice_batches(batches):
            for lang in pc.unique(batch["lang"]).to_pylist():
                ngrams, _, _ = _hash_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), bits
                )
                totals[lang] += np.bincount(ngrams.ravel(), minlength=2**bits)
        for lang, total in totals.items():
            ngram_ids = np.flatnonzero(total)
            yield [
                np.full(len(ngram_ids), languages.index(lang)),
                ngram_ids,
                total[ngram_ids],
            ]

    texts = labelled.select("lang", corpus.text_or_empty().alias("text"))
    partial_counts = corpus.map_batches(
        texts, count_ngrams, "language int, gram int, n long"
    )
    summed = (
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), 2**bits), np.int64)
    counts[summed["language"].to_numpy(), summed["gram"].to_numpy()] = summed[
        "n"
    ].to_numpy()
    nonempty_idx = np.flatnonzero(counts.any(axis=1))
    return LanguageModel(
        tuple(languages[i] for i in nonempty_idx), counts[nonempty_idx]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add ``languages``, ``lang_pred`` and ``score``, based only on the full ``text``.

    ``languages`` maps each selected language to its share of the words. Each language after the
    first incurs a log-likelihood cost of ``penalty * log(1 + words)``. ``lang_pred`` is the one
    with the largest share, with ties broken by name. ``score`` is that share times the probability
    that the text is in this language rather than an unselected one.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    is empty. Rows are processed independently, without a shuffle.
    """
    totals = model.counts.sum(axis=1, keepdims=True)
    bits = model.counts.shape[1].bit_length() - 1
    smoothed = (1 - _SMOOTHING) * model.counts / totals + _SMOOTHING / 2**bits
    # Overlapping n-grams are highly correlated, so divide by the number covering each character.
    tempered = np.log(smoothed) / sum(NGRAM_LENGTHS)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        tempered.astype(np.float32)
    )
    log_prior = np.log(totals / totals.sum())
    languages = [*model.languages, UNDETERMINED]

    def predict_batches(batches):
        labels = pa.array(languages)
        for batch in slice_batches(batches, 1 + _SLICE_CELLS // len(languages)):
            ngrams, word_starts, n_words = _hash_ngrams(batch["text"], bits)
            shares = np.zeros((len(batch), len(languages)))
            score = np.zeros(len(batch))
            pred_idx = np.full(len(batch), len(languages) - 1)
            if len(word_starts) and len(broadcast_weights.value):
                word_loglik = [
                    np.add.reduceat(weights.take(ngrams).sum(axis=0), word_starts)
                    for weights in broadcast_weights.value
                ]
                word_loglik = np.array(word_loglik)
                has_words = n_words > 0
                mixture, score[has_words] = _infer_language_shares(
                    word_loglik, n_words[has_words], log_prior, penalty
                )
                shares[has_words, :-1], pred_idx[has_words] = mixture.T, mixture.argmax(
                    axis=0
                )
            row_idx, lang_idx = np.nonzero(shares)
            offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            share_maps = pa.MapArray.from_arrays(
                offsets, labels.take(lang_idx), shares[row_idx, lang_idx]
            )
            yield [share_maps, labels.take(pred_idx), score]

    schema = "languages map<string, double>, lang_pred string, score double"
    return corpus.with_computed_columns(
        docs, predict_batches, schema, text=corpus.text_or_empty()
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep documents identified with at least ``min_score``; fill null ``lang`` with the result."""
    packed = docs.select("text", F.struct("*").alias("row"))
    accepted = identify_languages(packed, model).filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    filled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return accepted.select(filled_row.alias("row")).select("row.*")


def _hash_ngrams(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the case-folded n-grams that end within or immediately after a run of letters.

    Returns the hashes (one row per n-gram length), the start column of each word, and the word
    count of each text. All non-letter characters are treated as the same separator.
    """
    max_n = max(NGRAM_LENGTHS)
    joined = Bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * max_n)
    )
    decoded = " " * max_n + joined.data.tobytes().decode()
    code_points = np.frombuffer(decoded.encode("utf-32-le"), np.uint32)
    casefold_table = np.zeros(code_points.max() + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if chr(code_point).isalpha():
            casefold_table[code_point] = ord(chr(code_point).lower()[0])
    letters = casefold_table.take(code_points)

    is_letter = letters[max_n:] > 0
    prev_is_letter = letters[max_n - 1 : -1] > 0
    is_ngram_end = is_letter | prev_is_letter
    is_word_start = is_letter & ~prev_is_letter
    ngrams = []
    rolling_hash = np.zeros(len(is_letter), np.uint32)
    for length in range(1, max_n + 1):
        rolling_hash += letters[max_n - length + 1 :][: len(is_letter)] + np.uint32(
            length
        )
        rolling_hash *= np.uint32(0x9E3779B1)
        if length in NGRAM_LENGTHS:
            ngrams.append(rolling_hash[is_ngram_end] >> np.uint32(32 - bits))
    offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy() + max_n)
    n_words = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    return (
        np.array(ngrams, np.intp),
        np.flatnonzero(is_word_start[is_ngram_end]),
        n_words,
    )


def _infer_language_shares(
    word_loglik: np.ndarray, n_words: np.ndarray, log_prior: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Infer language shares (languages x documents) and scores from per-word log-likelihoods."""
    word_loglik = np.maximum(word_loglik - word_loglik.max(axis=0), -60)
    likelihood = np.exp(word_loglik)
    doc_loglik = np.add.reduceat(
        word_loglik, counts_to_offsets(n_words)[:-1], axis=1, dtype=np.float64
    )
    log_posterior = doc_loglik + log_prior
    shares = (
        np.arange(len(doc_loglik))[:, None] == log_posterior.argmax(axis=0)
    ).astype(float)
    best_loglik = doc_loglik.max(axis=0)
    cost = penalty * np.log1p(n_words)

    # Fit a mixture of all languages to rank them and bound the likelihood of any subset.
    full_mixture, upper_bound = _fit_mixture_em(
        likelihood, n_words, np.ones(doc_loglik.shape, bool), best_loglik + cost
    )
    rank = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    for n_langs in range(2, len(doc_loglik) + 1):
        can_improve = upper_bound - (n_langs - 1) * cost > best_loglik
        if not can_improve.any():
            break
        active_likelihood = likelihood[:, np.repeat(can_improve, n_words)]
        threshold = (best_loglik + (n_langs - 1) * cost)[can_improve]
        mixture, loglik = _fit_mixture_em(
            active_likelihood,
            n_words[can_improve],
            rank[:, can_improve] < n_langs,
            threshold,
        )
        loglik -= (n_langs - 1) * cost[can_improve]
        is_better = loglik > best_loglik[can_improve]
        improved_idx = np.flatnonzero(can_improve)[is_better]
        shares[:, improved_idx], best_loglik[improved_idx] = (
            mixture[:, is_better],
            loglik[is_better],
        )

    pred_log_posterior = np.take_along_axis(
        log_posterior, shares.argmax(axis=0)[None], axis=0
    )
    unselected_odds = np.exp(np.minimum(log_posterior - pred_log_posterior, 50)) * (
        shares == 0
    )
    return shares, shares.max(axis=0) / (1 + unselected_odds.sum(axis=0))


def _fit_mixture_em(
    likelihood: np.ndarray,
    n_words: np.ndarray,
    allowed: np.ndarray,
    threshold: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's EM-fitted ``allowed`` language shares and a log-likelihood bound.

    The log-likelihood is concave, so the optimality gap is at most the word count times the log of
    the largest EM update factor. A document stops iterating once that gap is below
    ``EM_TOLERANCE``, or the upper bound shows that it cannot exceed its ``threshold``.
    """
    shares = allowed / allowed.sum(axis=0)
    upper_bound = np.zeros(len(n_words))
    active = np.arange(len(n_words))
    while len(active):
        word_counts = n_words[active]
        starts = counts_to_offsets(word_counts)[:-1]
        evidence = np.einsum(
            "lw,lw->w", np.repeat(shares[:, active], word_counts, axis=1), likelihood
        )
        factors = np.add.reduceat(likelihood / evidence, starts, axis=1) / word_counts
        optimality_gap = word_counts * np.log(
            (factors * allowed[:, active]).max(axis=0)
        )
        upper_bound[active] = np.add.reduceat(np.log(evidence), starts) + optimality_gap
        shares[:, active] *= factors
        if not (
            still_active := (optimality_gap > EM_TOLERANCE)
            & (upper_bound[active] > threshold[active])
        ).all():
            active = active[still_active]
            likelihood = likelihood.compress(still_active.repeat(word_counts), axis=1)
    return shares, upper_bound
