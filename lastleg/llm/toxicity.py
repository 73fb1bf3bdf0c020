"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel and Nystroem landmarks.

The SVM is trained on labelled sentences, each represented by its highest-scoring term (multiple-instance learning;
Andrews et al., 2002). A document's score is calibrated on its maximum margin and its fraction of toxic words. Training
uses a bounded sample. Scoring is a single pass with no shuffle and depends only on the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from lastleg.llm.batches import with_computed_columns
from lastleg.llm.calibration import Calibration
from lastleg.llm.rows import named, stored, text_or_empty
from lastleg.llm.string_kernel import Bags, KernelMachine
from lastleg.llm.words import hash_columns

THRESHOLD = 0.5

_SENTENCE_END = r"[.!?]\s+|\n"
_TEXT_SLICE_BYTES = 2**22

# In a toxic document, a term with at least these log-odds labels its sentence as toxic.
_STRONG_EVIDENCE = 3.0
_STEM_LENGTHS = (5, 7)
_VOTES_PER_TERM = 8

# Terms with more characters than this are scored as usual but are not used as training examples.
_MAX_EXAMPLE_LENGTH = 100

_TRAINING_ROUNDS = 4
_NEGATIVES_PER_ROUND = 1000
_COST = 10.0

# Augment each toxic term by inserting a character at these relative positions, weighted at this fraction of the cost.
_INSERTIONS = (0.25, 0.5, 0.75)
_INSERTION_COST = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated classifier whose size depends on the landmark count. If ``machine`` is None, scores are constant."""

    machine: KernelMachine | None
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace each row's ``text`` with a ``score`` from 0 to 1. Scores at or above ``THRESHOLD`` count as toxic.

        A text that is null or has no letters is scored like clean text. Texts are never truncated. Rows are scored
        independently, so null ids, duplicate rows and empty input pass through. Other columns are preserved, except
        that an existing ``score`` is overwritten.
        """
        return with_computed_columns(
            docs,
            [text_or_empty()],
            _BatchScorer(self),
            "score double",
            ["text"],
            _TEXT_SLICE_BYTES,
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        packed = docs.select(struct(*map(named, docs.columns)).alias("row"), "text")
        return self.score(packed).filter(col("score") < threshold).select("row.*")


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2000,
    sample_bytes: int = 5 * 2**20,
    landmarks: int = 512,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Each class is sampled by hash, up to ``sample_rows`` distinct texts and ``sample_bytes`` in total. Null labels, ids
    and texts are ignored. If an id has several labels, the maximum is used. If either class is missing, the model
    scores every text with the smoothed fraction of toxic labels, which is below the threshold if there are none.
    """
    doc_labels = stored(
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    toxic_ids, clean_ids = (
        doc_labels.filter(cond).orderBy(xxhash64("doc_id")).limit(sample_rows)
        for cond in ("toxic", "NOT toxic")
    )
    labelled = stored(
        docs.select("doc_id", "text").join(
            broadcast(toxic_ids.union(clean_ids)), "doc_id"
        )
    )
    toxic, clean = (
        _sample_texts(labelled.filter(cond), sample_rows, sample_bytes)
        for cond in ("toxic", "NOT toxic")
    )
    return train_on_documents(
        toxic + clean, [True] * len(toxic) + [False] * len(clean), landmarks
    )


def train_on_documents(
    texts: Sequence[str], is_toxic: Sequence[bool], landmarks: int = 512
) -> ToxicityModel:
    """Derive sentence labels from document labels, fit the SVM on the sentences, and calibrate it on whole documents.

    All sentences in a clean document are labelled clean. Most sentences in a toxic document are also clean, so only
    the one with the highest log-odds and any that reach ``_STRONG_EVIDENCE`` are labelled toxic. The rest stay
    unlabelled.
    """
    is_toxic = np.asarray(is_toxic, bool)
    sentence_lists = pc.split_pattern_regex(pa.array(texts, pa.string()), _SENTENCE_END)
    sentences = Bags.of(sentence_lists.flatten())
    doc_index = sentence_lists.value_parent_indices().to_numpy()
    docs = replace(
        sentences, text_starts=sentences.text_starts[sentence_lists.offsets.to_numpy()]
    )
    log_odds = _estimate_term_log_odds(docs, is_toxic)
    thresholds = np.minimum(_max_score_per_text(docs, log_odds, 0.0), _STRONG_EVIDENCE)
    is_positive = is_toxic[doc_index] & (
        _max_score_per_text(sentences, log_odds, -np.inf) >= thresholds[doc_index]
    )
    return _calibrate_model(
        _fit_kernel_machine(
            sentences, is_positive, ~is_toxic[doc_index], log_odds, landmarks
        ),
        docs,
        is_toxic,
    )


def train_on_sentences(
    sentences: Sequence[str], is_toxic: Sequence[bool], landmarks: int = 512
) -> ToxicityModel:
    """Fit and calibrate the SVM on individually labelled sentences."""
    is_toxic = np.asarray(is_toxic, bool)
    bags = Bags.of(pa.array(sentences, pa.string()))
    return _calibrate_model(
        _fit_kernel_machine(
            bags,
            is_toxic,
            ~is_toxic,
            _estimate_term_log_odds(bags, is_toxic),
            landmarks,
        ),
        bags,
        is_toxic,
    )


def _sample_texts(docs: DataFrame, max_rows: int, max_bytes: int) -> list[str]:
    """Sample distinct texts by lowest hash, up to ``max_rows`` texts and ``max_bytes`` in total."""
    texts = (
        docs.filter(octet_length("text") <= max_bytes)
        .select(xxhash64("text").alias("draw"), "text")
        .distinct()
    )
    sizes = (
        texts.select("draw", octet_length("text"))
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    n_rows = int(
        np.searchsorted(
            np.cumsum([n_bytes for _, n_bytes in sizes]), max_bytes, side="right"
        )
    )
    return (
        sorted(
            row.text
            for row in texts.filter(col("draw") <= sizes[n_rows - 1].draw).collect()
        )
        if n_rows
        else []
    )


def _estimate_term_log_odds(texts: Bags, is_toxic: np.ndarray) -> np.ndarray:
    """Estimate each term's initial toxicity from the highest log-odds among the term and its character n-grams.

    Near-duplicate texts share a total weight of one, so their rare words are not mistaken for toxic terms. They are
    grouped by the MinHash of their word trigrams.
    """
    n_vocab = texts.words.max(initial=0) + 1
    text_ids = np.repeat(np.arange(len(is_toxic)), np.diff(texts.text_starts))
    signatures = np.full(len(is_toxic), np.iinfo(np.uint64).max)
    np.minimum.at(
        signatures,
        text_ids,
        hash_columns(*(np.roll(texts.words, shift) for shift in range(3))),
    )
    _, cluster_ids, cluster_sizes = np.unique(
        signatures, return_inverse=True, return_counts=True
    )
    pair_texts, pair_words = np.divmod(
        np.unique(text_ids * n_vocab + texts.words, return_counts=True)[0], n_vocab
    )
    toxic_freq, clean_freq = (
        np.bincount(
            pair_words, (class_mask / cluster_sizes[cluster_ids])[pair_texts], n_vocab
        )[texts.word_of_term]
        for class_mask in (is_toxic, ~is_toxic)
    )
    class_ratio = (toxic_freq.sum() + 1) / (clean_freq.sum() + 1)

    def compute_log_odds(
        toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> np.ndarray:
        return np.log((toxic_counts + 1) / (clean_counts * class_ratio + 1))

    log_odds = compute_log_odds(toxic_freq, clean_freq)
    # Limit each term's contribution so that one frequent toxic term cannot dominate the counts of its n-grams.
    damping = 1 / (1 + (toxic_freq + clean_freq) / _VOTES_PER_TERM)
    for length in _STEM_LENGTHS:
        term_ids, ngram_ids = texts.terms.runs(length)
        ngram_counts = (
            np.bincount(ngram_ids, (freq * damping)[term_ids])
            for freq in (toxic_freq, clean_freq)
        )
        np.maximum.at(log_odds, term_ids, compute_log_odds(*ngram_counts)[ngram_ids])
    return log_odds + 2 * np.log(
        (toxic_freq + 0.5) / (toxic_freq + clean_freq * class_ratio + 1)
    )


def _fit_kernel_machine(
    sentences: Bags,
    is_toxic: np.ndarray,
    is_clean: np.ndarray,
    log_odds: np.ndarray,
    landmarks: int,
) -> KernelMachine | None:
    """Alternate between selecting each sentence's highest-scoring term and fitting the SVM on those terms.

    Hard negatives from clean sentences accumulate across rounds, as in a cutting-plane method. Up to half the landmarks
    are the terms selected by the most toxic sentences, and the rest are the most recently mined hard negatives.
    """
    terms = sentences.terms
    is_eligible = np.diff(sentences.terms.starts) <= _MAX_EXAMPLE_LENGTH
    has_terms = sentences.count(is_eligible) > 0
    is_toxic, is_clean = is_toxic & has_terms, is_clean & has_terms
    if not is_toxic.any() or not is_clean.any():
        return None
    margins = log_odds
    negatives = np.zeros(0, np.int64)
    for _ in range(_TRAINING_ROUNDS):
        top_terms = sentences.strongest(np.where(is_eligible, margins, -np.inf))
        pos_counts, neg_counts = (
            np.bincount(top_terms[mask], minlength=len(terms))
            for mask in (is_toxic, is_clean)
        )
        positives = _sort_terms_by_score_desc(np.flatnonzero(pos_counts), pos_counts)
        new_negatives = _sort_terms_by_score_desc(
            np.setdiff1d(np.flatnonzero(neg_counts), negatives), margins
        )
        negatives = np.concatenate([new_negatives[:_NEGATIVES_PER_ROUND], negatives])

        toxic_terms = terms[positives]
        examples = sum(
            (toxic_terms.with_insertion(frac) for frac in _INSERTIONS),
            terms[negatives] + toxic_terms,
        )
        augmented_weights = np.tile(
            pos_counts[positives] * _INSERTION_COST, len(_INSERTIONS)
        )
        weights = [
            np.maximum(neg_counts[negatives], 1),
            pos_counts[positives],
            augmented_weights,
        ]
        landmark_ids = np.concatenate([positives[: (landmarks + 1) // 2], negatives])[
            :landmarks
        ]
        is_positive = np.arange(len(examples)) >= len(negatives)
        svm = KernelMachine.fit(
            examples, is_positive, _COST * np.concatenate(weights), terms[landmark_ids]
        )
        margins = svm.margins(terms, svm.folded())
    return svm


def _calibrate_model(
    svm: KernelMachine | None, texts: Bags, is_toxic: np.ndarray
) -> ToxicityModel:
    if svm is None:
        return ToxicityModel(
            None,
            Calibration(
                (0.0,), float(np.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 2)))
            ),
        )
    return ToxicityModel(
        svm, Calibration.fit(is_toxic, *_pool_term_margins(svm, svm.folded(), texts))
    )


def _pool_term_margins(
    svm: KernelMachine, primal_weights: np.ndarray, texts: Bags
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's clipped maximum margin and its fraction of toxic words, scaled to saturate above 1 in 200."""
    margins = svm.margins(texts.terms, primal_weights)
    toxic_fraction = texts.count(margins > 0) / np.maximum(
        np.diff(texts.text_starts), 1
    )
    return np.clip(
        _max_score_per_text(texts, margins, -np.inf), -2, 2
    ), toxic_fraction / (toxic_fraction + 0.005)


def _max_score_per_text(
    texts: Bags, term_scores: np.ndarray, default: float
) -> np.ndarray:
    return np.append(term_scores, default)[texts.strongest(term_scores)]


def _sort_terms_by_score_desc(
    term_ids: np.ndarray, term_scores: np.ndarray
) -> np.ndarray:
    return term_ids[np.argsort(-term_scores[term_ids], kind="stable")]


class _BatchScorer:
    """Scores the batches of one task, computing the SVM's primal weights once and caching them."""

    def __init__(self, model: ToxicityModel):
        self.model, self.folded = model, None

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        svm = self.model.machine
        calibration = self.model.calibration
        if svm is None:
            return [calibration(np.zeros(len(texts)))]
        if self.folded is None:
            self.folded = svm.folded()
        return [calibration(*_pool_term_margins(svm, self.folded, Bags.of(texts)))]
