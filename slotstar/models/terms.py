"""Dummy encoding of categorical factors and linear algebra on Gram matrices."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_element_at

from slotstar.functions.constants import typed_literal

INTERCEPT = "intercept"

# A term is collinear when the preceding terms leave at most this fraction of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def term_name(factor: str, level: str) -> str:
    return f"{factor}={level}"


@dataclass(frozen=True)
class DummyEncoding:
    """One dummy variable per factor level except the first (the baseline). Unknown levels map to the baseline."""

    levels: Mapping[str, Sequence[str]]

    @property
    def terms(self) -> list[str]:
        return [
            term_name(factor, level)
            for factor, levels in self.levels.items()
            for level in levels[1:]
        ]

    def effects(self, coefficients: Mapping[str, float]) -> list[Column]:
        """Return one coefficient lookup column per factor, with 0 for the baseline and for missing coefficients."""

        def lookup_coefficient(factor: str, levels: Sequence[str]) -> Column:
            by_level = {
                level: coefficients.get(term_name(factor, level), 0.0)
                for level in levels
            }
            return coalesce(
                try_element_at(typed_literal(by_level, "map<string,double>"), factor),
                lit(0.0),
            )

        return [
            lookup_coefficient(factor, levels[1:])
            for factor, levels in self.levels.items()
            if levels[1:]
        ]


def find_independent_terms(gram: np.ndarray) -> list[int]:
    """Return the indices of terms that are linearly independent of preceding terms, given their Gram matrix."""
    cholesky = np.zeros(gram.shape)
    independent_indices = []
    for i in range(len(gram)):
        residual = gram[i, i:] - cholesky[:i, i] @ cholesky[:i, i:]
        if residual[0] > _COLLINEARITY_TOLERANCE * gram[i, i]:
            independent_indices.append(i)
            cholesky[i, i:] = residual / np.sqrt(residual[0])
    return independent_indices


def invert_scaled(gram: np.ndarray) -> np.ndarray:
    """Invert a Gram matrix, scaling it to unit diagonal to preserve precision when term magnitudes differ widely."""
    norms = np.sqrt(np.maximum(np.diag(gram), np.finfo(float).tiny))
    scale = np.outer(norms, norms)
    return np.linalg.pinv(gram / scale, hermitian=True) / scale
