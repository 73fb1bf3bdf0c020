"""Gap-weighted subsequence kernel (Lodhi et al., 2002) over terms, and a landmark-based support vector machine.

The similarity of two terms is based on their shared subsequences of three or four characters, with the start and end
markers counted as characters. Each skipped character applies a decay factor, so an insertion weakens a match without
breaking it. Subsequences are hashed to feature ids, and each term's feature vector is normalized to unit length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from lastleg.llm.batches import get_string_buffers, lengths_to_offsets, concat_ranges
from lastleg.llm.words import Words, hash_windows

LENGTHS = (3, 4)
MAX_SKIPPED = 2
GAP_DECAY = 0.7

_FEATURE_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BOUNDARY_CODE_POINT = ord("\n")
_CODE_POINT_LIMIT = 0x110000
_LONG_WORD_LENGTH = 20
_TERM_BATCH_SIZE = 2**13
_NEWTON_STEPS = 12


@dataclass(frozen=True)
class Terms:
    """Lowercase alphanumeric strings stored as code points, each enclosed in two boundary markers."""

    characters: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def __getitem__(self, indices: np.ndarray | slice) -> "Terms":
        lengths = np.diff(self.starts)[indices]
        return Terms(
            self.characters[concat_ranges(self.starts[:-1][indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def __add__(self, other: "Terms") -> "Terms":
        starts = np.concatenate([self.starts[:-1], other.starts + self.starts[-1]])
        return Terms(np.concatenate([self.characters, other.characters]), starts)

    def with_insertion(self, share: float) -> "Terms":
        """Return the terms with a placeholder that matches no letter inserted at relative position ``share``."""
        positions = (
            self.starts[:-1]
            + 1
            + np.rint(share * (np.diff(self.starts) - 2)).astype(np.int64)
        )
        placeholders = _CODE_POINT_LIMIT + np.arange(len(self))
        return Terms(
            np.insert(self.characters, positions, placeholders),
            self.starts + np.arange(len(self.starts)),
        )

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
        """Yield, for each gap pattern: the feature id at every start position, a mask of the subsequences that fit
        within their term, the subsequence length, and the number of skipped characters.
        """
        size = len(self.characters)
        remaining = (
            np.repeat(self.starts[1:], np.diff(self.starts)) - np.arange(size)
        ).astype(np.int32)
        padded = np.pad(self.characters, (0, max(LENGTHS) + MAX_SKIPPED))
        prefixes = [(self.characters * _HASH_MULTIPLIER, 1, 0)]
        while prefixes:
            hashes, length, skipped = prefixes.pop()
            if length in LENGTHS:
                yield hashes >> (
                    32 - _FEATURE_BITS
                ), remaining >= length + skipped, length, skipped
            if length < max(LENGTHS):
                mixed = hashes ^ (hashes >> 15)
                for gaps in range(skipped, MAX_SKIPPED + 1):
                    prefixes.append(
                        (
                            (mixed + padded[length + gaps :][:size]) * _HASH_MULTIPLIER,
                            length + 1,
                            gaps,
                        )
                    )

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the term index and dense id of each n-gram of ``length`` characters. Equal n-grams share an id."""
        term_ids = self.owners()
        hashes = hash_windows(self.characters, length)
        in_bounds = term_ids[: len(hashes)] == term_ids[length - 1 :]
        return (
            term_ids[: len(hashes)][in_bounds],
            np.unique(hashes[in_bounds], return_inverse=True)[1],
        )

    def owners(self) -> np.ndarray:
        """Return the term index for each character position."""
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    def norms(self) -> np.ndarray:
        """Return the L2 norm of each term's feature vector, assuming no subsequence repeats. An unusually long term
        may be a single repeated syllable, so its norm grows linearly with length, as it would for such a vector.
        """
        lengths, inverse = np.unique(np.diff(self.starts), return_inverse=True)
        patterns = [
            (length + skipped, GAP_DECAY**skipped)
            for _, _, length, skipped in self[:0].subsequences()
        ]
        squared_norms = sum(
            np.maximum(lengths - span + 1, 0) * weight**2 for span, weight in patterns
        )
        return np.sqrt(squared_norms * np.maximum(lengths / _LONG_WORD_LENGTH, 1))[
            inverse
        ]

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the kernel's feature vectors in sparse COO format: term indices, feature ids and weights."""
        term_id_by_position = self.owners()
        entries = (
            (
                term_id_by_position[mask],
                feature_ids[mask],
                np.full(np.count_nonzero(mask), GAP_DECAY**skipped),
            )
            for feature_ids, mask, _, skipped in self.subsequences()
        )
        term_ids, feature_ids, weights = map(np.concatenate, zip(*entries))
        flat_indices, inverse = np.unique(
            term_ids << _FEATURE_BITS | feature_ids, return_inverse=True
        )
        term_ids, feature_ids = np.divmod(flat_indices, 2**_FEATURE_BITS)
        return (
            term_ids,
            feature_ids,
            np.bincount(inverse, weights) / self.norms()[term_ids],
        )


@dataclass(frozen=True)
class Bags:
    """Bag-of-terms representation of texts. Each distinct word is tokenized once, into one or more terms."""

    terms: Terms
    word_of_term: np.ndarray
    words: np.ndarray  # vocabulary index of the word at each position
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Tokenize texts. Spaced-out letters form one word. A punctuated word gives its parts and their joined form."""
        tokens = Words.of(texts)
        first_byte = tokens.data[tokens.starts[:-1]]
        length = np.diff(tokens.starts)
        is_char = (length == 2) & _alphanumeric_mask()[first_byte]
        can_merge = is_char | (length == 3) & ~_alphanumeric_mask()[
            tokens.data[tokens.starts[:-1] + 1]
        ] & (first_byte < 128)
        is_word_start = np.ones(len(tokens.starts), bool)
        is_word_start[1:-1] = ~(is_char[:-1] & can_merge[1:])
        is_word_start[tokens.text_starts] = True
        merged = Words(
            tokens.data,
            tokens.starts[is_word_start],
            np.cumsum(is_word_start)[tokens.text_starts] - 1,
        )
        vocabulary, word_ids = merged.distinct()
        return cls(*_build_terms(vocabulary), word_ids, merged.text_starts)

    def strongest(self, term_scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring term, or -1 if it has no terms."""
        order = np.argsort(term_scores, kind="stable")
        word_ranks = np.full(self.words.max(initial=-1) + 1, -1, np.int32)
        np.maximum.at(
            word_ranks, self.word_of_term[order], np.arange(len(order), dtype=np.int32)
        )
        max_ranks = np.maximum.reduceat(
            np.append(word_ranks[self.words], -1), self.text_starts
        )[:-1]
        return np.append(order, -1)[
            np.where(np.diff(self.text_starts) > 0, max_ranks, -1)
        ]

    def count(self, term_mask: np.ndarray) -> np.ndarray:
        """Count the words in each text that produce a term selected by ``term_mask``."""
        word_mask = (
            np.bincount(
                self.word_of_term[term_mask], minlength=self.words.max(initial=-1) + 1
            )
            > 0
        )
        return np.diff(lengths_to_offsets(word_mask[self.words])[self.text_starts])


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM. A term's margin is ``bias`` plus its kernel values with ``landmarks``, weighted by ``coefficients``."""

    landmarks: Terms
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        examples: Terms,
        is_positive: np.ndarray,
        costs: np.ndarray,
        landmarks: Terms,
    ) -> "KernelMachine":
        """Minimize the squared hinge loss with Newton's method in the Nystroem space spanned by the landmarks."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            compute_kernel_matrix(landmarks, landmarks)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        features = np.column_stack(
            [
                compute_kernel_matrix(examples, landmarks) @ whitening,
                np.ones(len(examples)),
            ]
        )
        features *= np.where(is_positive, 1, -1)[:, None]
        penalty, coef = np.append(np.ones(whitening.shape[1]), 1e-3), np.zeros(
            features.shape[1]
        )

        def loss(candidate: np.ndarray) -> float:
            return (
                penalty @ candidate**2
                + costs @ np.maximum(1 - features @ candidate, 0) ** 2
            )

        for _ in range(_NEWTON_STEPS):
            is_active = features @ coef < 1
            weighted = features[is_active].T * costs[is_active]
            step = (
                np.linalg.solve(
                    weighted @ features[is_active] + np.diag(penalty),
                    weighted.sum(axis=1),
                )
                - coef
            )
            if np.abs(step).max() < 1e-6:
                break
            coef = min(
                (coef + step / 2**n_halvings for n_halvings in range(6)), key=loss
            )
        return cls(landmarks, whitening @ coef[:-1], float(coef[-1]))

    def folded(self) -> np.ndarray:
        """Precompute the weighted sum of landmark feature vectors, so scoring cost is independent of their number."""
        landmark_ids, feature_ids, weights = self.landmarks.features()
        primal_weights = np.zeros(2**_FEATURE_BITS, np.float32)
        np.add.at(
            primal_weights,
            feature_ids,
            (weights * self.coefficients[landmark_ids]).astype(np.float32),
        )
        return primal_weights

    def margins(self, terms: Terms, primal_weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(terms))
        for offset in range(0, len(terms), _TERM_BATCH_SIZE):
            starts = terms.starts[offset : offset + _TERM_BATCH_SIZE + 1]
            batch = Terms(terms.characters[starts[0] : starts[-1]], starts - starts[0])
            position_scores = sum(
                primal_weights.take(feature_ids) * mask * np.float32(GAP_DECAY**skipped)
                for feature_ids, mask, _, skipped in batch.subsequences()
            )
            sums[offset : offset + len(batch)] = np.add.reduceat(
                position_scores, batch.starts[:-1], dtype=np.float64
            )
        return self.bias + sums / terms.norms()


def compute_kernel_matrix(left: Terms, right: Terms) -> np.ndarray:
    """Compute the kernel matrix by joining the sparse feature vectors of both sides on feature id."""
    columns, right_feature_ids, right_weights = right.features()
    order = np.argsort(right_feature_ids)
    columns = columns[order]
    right_feature_ids = right_feature_ids[order]
    right_weights = right_weights[order]
    blocks = []
    for offset in range(0, len(left), 512):
        batch = left[offset : offset + 512]
        rows, left_feature_ids, left_weights = batch.features()
        starts = np.searchsorted(right_feature_ids, left_feature_ids)
        counts = (
            np.searchsorted(right_feature_ids, left_feature_ids, side="right") - starts
        )
        matched = concat_ranges(starts, counts)
        cells = np.repeat(rows * len(right), counts) + columns[matched]
        blocks.append(
            np.bincount(
                cells,
                np.repeat(left_weights, counts) * right_weights[matched],
                len(batch) * len(right),
            )
        )
    return np.concatenate(blocks).reshape(len(left), len(right))


@cache
def _alphanumeric_mask() -> np.ndarray:
    """Return a mask of the alphanumeric code points in the Basic Multilingual Plane."""
    return np.char.isalnum(np.arange(2**16, dtype=np.uint32).view("U1"))


def _build_terms(vocabulary: pa.Array) -> tuple[Terms, np.ndarray]:
    data, offsets = get_string_buffers(vocabulary)
    data = data.copy()
    data[offsets[1:] - 1] = _BOUNDARY_CODE_POINT
    characters = np.frombuffer(
        data.tobytes().decode(errors="replace").lower().encode("utf-32-le"), "<u4"
    )
    alnum_positions = np.flatnonzero(_alphanumeric_mask().take(characters, mode="clip"))
    alnum_chars = characters[alnum_positions]
    part_starts = np.flatnonzero(np.diff(alnum_positions, prepend=-2) > 1)
    part_lengths = np.diff(part_starts, append=len(alnum_positions))
    part_word_ids = np.searchsorted(
        np.flatnonzero(characters == _BOUNDARY_CODE_POINT), alnum_positions[part_starts]
    )
    multipart_ids = np.flatnonzero(np.bincount(part_word_ids) > 1)
    starts = np.concatenate(
        [part_starts, part_starts[np.searchsorted(part_word_ids, multipart_ids)]]
    )
    lengths = np.concatenate(
        [
            part_lengths,
            np.bincount(part_word_ids, part_lengths)[multipart_ids].astype(np.int64),
        ]
    )

    offsets = lengths_to_offsets(lengths + 2)
    padded = np.full(offsets[-1], _BOUNDARY_CODE_POINT, np.uint32)
    padded[concat_ranges(offsets[:-1] + 1, lengths)] = alnum_chars[
        concat_ranges(starts, lengths)
    ]
    return Terms(padded, offsets), np.concatenate([part_word_ids, multipart_ids])
