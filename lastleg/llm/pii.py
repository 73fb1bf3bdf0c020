"""Detect and redact PII by scoring candidate spans with gradient-boosted trees, using only DataFrame operations.

High-recall patterns generate candidate spans, which may overlap. Those in a strict standard format are marked certain.
Boosted trees score the rest on format and context, and a calibrated threshold per kind decides which are accepted. The
trees are compiled to SQL, so the corpus is scanned once, in the JVM, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    create_map,
    decode,
    element_at,
    encode,
    exists,
    expr,
    greatest,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from lastleg.llm.boosting import BoostedTrees
from lastleg.llm.calibration import Calibration
from lastleg.llm.pii_candidates import KINDS, find_candidates, let, prefix_scan
from lastleg.llm.rows import text_or_empty

# One in this many annotated texts is held out from training, to calibrate the trees and select thresholds.
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiDetector:
    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add the PII ``spans`` found in each ``text``, with the fields kind, start, end, certain and probability.

        Spans are sorted by position and use code point offsets with exclusive ends. Spans marked certain are always
        included. Others are included if they meet their kind's threshold and are not contained in an accepted span.

        Null or empty texts have no spans, and long texts are never truncated. Rows are independent, so null ids,
        duplicate rows and empty input pass through. Other columns are preserved, but ``spans`` is overwritten.
        """
        (slope,), intercept = self.calibration
        probability = f"1 / (1 + exp(-({slope!r}D * ({self.trees.sql('span.features')}) + {intercept!r}D)))"
        fields = f"span.kind, span.start, span.end, span.certain, {probability} AS probability"
        scored = expr(f"transform(spans, span -> struct({fields}))")
        thresholds = create_map(
            *(lit(part) for entry in self.thresholds.items() for part in entry)
        )
        accepted = F.filter(
            scored,
            lambda span: span["certain"]
            | (span["probability"] >= thresholds[span["kind"]]),
        )
        return docs.withColumn("spans", find_candidates(text_or_empty())).withColumn(
            "spans", _drop_covered_spans(accepted)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`find` and replace each span in ``text`` with its kind, e.g. ``[PHONE]``. Nulls are preserved."""
        redacted = when(
            size("spans") > 0, _redact_spans(col("text"), col("spans"))
        ).otherwise(col("text"))
        return self.find(docs).withColumn("text", redacted)


def train(
    annotated: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
) -> PiiDetector:
    """Train on each ``text`` and its true ``spans`` (kind, start, end). Only exact matches are labelled positive.

    Uses at most ``max_candidates`` candidates, sampled by text hash. Each kind's threshold is the lowest probability
    of at least 0.5 at which held-out candidates reach the target ``precision``. If there is no such threshold, or
    there are no annotations, only spans marked certain are detected for that kind.
    """
    candidates = annotated.select(
        "spans",
        xxhash64("text").alias("draw"),
        inline(find_candidates(text_or_empty())),
    )
    candidate_span = struct("kind", "start", "end")
    is_match = exists(
        "spans",
        lambda span: struct(span["kind"], span["start"], span["end"]) == candidate_span,
    )
    labelled = candidates.select(
        "draw", "kind", "features", coalesce(is_match, lit(False)).alias("label")
    )
    sample = labelled.orderBy(*labelled.columns).limit(max_candidates).collect()
    if not sample:
        return PiiDetector(
            BoostedTrees((0.0,)), Calibration((0.0,), 0.0), dict.fromkeys(KINDS, np.inf)
        )
    text_hashes, kinds, features, labels = map(np.array, zip(*sample))
    held_out = text_hashes % _CALIBRATION_FOLDS == 0
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    margins, kinds, labels = (
        trees.margins(features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    calibration = Calibration.fit(labels, margins)
    probs = calibration(margins)
    thresholds = {
        kind: _find_precision_threshold(
            probs[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return PiiDetector(trees, calibration, thresholds)


def _find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    positive_probs = np.unique(probs[probs >= 0.5])
    cutoffs = [0.5, *positive_probs[1:]] if len(positive_probs) else []
    return float(
        next(
            (
                cutoff
                for cutoff in cutoffs
                if labels[probs >= cutoff].mean() >= precision
            ),
            np.inf,
        )
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Sort spans by start (longest, most confident first) and drop uncertain ones contained in an earlier span."""

    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["probability"],
            span.alias("span"),
        )

    def drop_covered(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span["certain"] | (span["end"] > max_ends[i]),
            )

        return let(_running_max_end(sorted_spans), filter_spans)

    return let(sort_array(transform(spans, with_sort_key))["span"], drop_covered)


def _running_max_end(sorted_spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(sorted_spans["end"], 0), greatest)


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(parts: Column) -> Column:
        max_ends = parts["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so the decoder does not strip one that starts the slice.
            encoded_slice = substring(parts["wide"], 4 * start + 1, 4 * (end - start))
            return decode(
                concat(lit("\ufeff".encode("utf-32-be")), encoded_slice), "UTF-32"
            )

        def redact_segment(span: Column, i: Column) -> Column:
            segment = concat(
                slice_text(max_ends[i], span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span["end"] > max_ends[i], segment)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    # UTF-32 allows constant-time indexing. UTF-8 would require a scan from the start of the text for every span.
    return let(
        struct(
            encode(text, "UTF-32").alias("wide"),
            _running_max_end(spans).alias("covered"),
        ),
        build_redacted_text,
    )
