"""Clustering settings: defaults, validation and naming."""

import hashlib
import re
from dataclasses import dataclass, fields

import numpy as np
from pyspark.sql import Row

from segmill.errors import SettingsError
from segmill.functions.text import ALGORITHM_LABELS

RANDOM_STATE = 42
LINKAGES = ("ward", "complete", "average", "single")
METRICS = ("euclidean", "manhattan")
COSINE = "cosine"
COVARIANCE_TYPES = ("full", "tied", "diag", "spherical")

# The settings each algorithm uses; all others are ignored.
SETTINGS_BY_ALGORITHM = {
    "kmeans": ("n_clusters", "random_state", "n_init"),
    "agglomerative": ("n_clusters", "linkage", "metric", "resolution"),
    "dbscan": ("eps", "min_samples", "metric"),
    "gmm": ("n_clusters", "covariance_type", "random_state", "n_init"),
}

# The message for each validation error code, in reporting order.
_VALIDATION_MESSAGES = {
    "unknown_algorithm": f"the algorithm must be one of {', '.join(SETTINGS_BY_ALGORITHM)}",
    "too_few_clusters": "n_clusters must be a whole number of at least 2",
    "too_many_clusters": "n_clusters must be below the number of points",
    "bad_linkage": f"the linkage must be one of {', '.join(LINKAGES)}",
    "bad_metric": f"the metric must be one of {', '.join(METRICS)} and {COSINE}, and euclidean with ward",
    "bad_eps": "eps must be positive",
    "bad_min_samples": "min_samples must be at least 1",
    "bad_covariance": f"the covariance type must be one of {', '.join(COVARIANCE_TYPES)}",
    "bad_n_init": "n_init must be at least 1",
    "bad_resolution": "the resolution must be positive",
}


@dataclass(frozen=True)
class Settings:
    """A clustering configuration. Case, hyphens, spaces and underscores in ``algorithm`` are ignored.

    ``resolution`` is the maximum distance between points that hierarchical clustering treats as one initial
    group. If omitted, ``resolution`` and ``n_init`` use the algorithm's own default.
    """

    algorithm: str = "kmeans"
    n_clusters: int = 5
    linkage: str = "ward"
    metric: str = "euclidean"
    eps: float = 0.5
    min_samples: int = 4
    covariance_type: str = "full"
    random_state: int = RANDOM_STATE
    n_init: int | None = None
    resolution: float | None = None

    @classmethod
    def from_row(cls, row: Row) -> "Settings":
        """Build settings from a config row. Nulls use the defaults, except ``algorithm``, which has none."""
        field_names = {field.name for field in fields(cls)}
        overrides = {
            k: v for k, v in row.asDict().items() if k in field_names and v is not None
        }
        return cls(**{"algorithm": "", **overrides})

    @property
    def family(self) -> str | None:
        """The normalized algorithm name, or None if it is unknown."""
        name = re.sub("[-_ ]", "", self.algorithm.lower())
        return name if name in SETTINGS_BY_ALGORITHM else None

    @property
    def name(self) -> str:
        """The name a run is registered under, e.g. kmeans or agglomerative_ward."""
        return (
            f"{self.family}_{self.linkage}"
            if self.family == "agglomerative"
            else self.family
        )

    @property
    def label(self) -> str:
        """A human-readable description, e.g. 'DBSCAN (eps=0.5, min_samples=4)'."""
        details = {
            "dbscan": f"eps={self._text('eps')}, min_samples={self.min_samples}",
            "agglomerative": f"k={self.n_clusters}, linkage={self.linkage}",
        }.get(self.family, f"k={self.n_clusters}")
        for name in ("metric", "covariance_type"):
            if name in SETTINGS_BY_ALGORITHM[self.family] and getattr(
                self, name
            ) != getattr(Settings, name):
                details += f", {name}={getattr(self, name)}"
        return f"{ALGORITHM_LABELS[self.family]} ({details})"

    @property
    def key(self) -> str:
        """A hash-based directory name shared only by equivalent settings."""
        serialized = ",".join(map(self._text, SETTINGS_BY_ALGORITHM[self.family]))
        return f"{self.family}-{hashlib.sha256(serialized.encode()).hexdigest()[:16]}"

    def problem(self, n_points: int) -> str | None:
        """Return the first validation error code for a dataset of ``n_points``, or None if valid."""
        used_settings = SETTINGS_BY_ALGORITHM.get(self.family, ())
        is_integer = isinstance(self.n_clusters, int)
        is_ward = "linkage" in used_settings and self.linkage == "ward"
        violations = {
            "unknown_algorithm": self.family is None,
            "too_few_clusters": "n_clusters" in used_settings
            and not (is_integer and self.n_clusters >= 2),
            "too_many_clusters": "n_clusters" in used_settings
            and is_integer
            and self.n_clusters >= n_points,
            "bad_linkage": "linkage" in used_settings and self.linkage not in LINKAGES,
            "bad_metric": "metric" in used_settings
            and self.metric not in (("euclidean",) if is_ward else (*METRICS, COSINE)),
            "bad_eps": "eps" in used_settings and not self.eps > 0,
            "bad_min_samples": "min_samples" in used_settings and self.min_samples < 1,
            "bad_covariance": "covariance_type" in used_settings
            and self.covariance_type not in COVARIANCE_TYPES,
            "bad_n_init": "n_init" in used_settings
            and self.n_init is not None
            and self.n_init < 1,
            "bad_resolution": "resolution" in used_settings
            and self.resolution is not None
            and not self.resolution > 0,
        }
        return next(
            (
                error_code
                for error_code in _VALIDATION_MESSAGES
                if violations[error_code]
            ),
            None,
        )

    def check(self, n_points: int) -> None:
        """Raise ``SettingsError`` for the first validation error, if any."""
        if error_code := self.problem(n_points):
            raise SettingsError(
                f"{error_code}: {_VALIDATION_MESSAGES[error_code]}; got {self} for {n_points} points."
            )

    def _text(self, name: str) -> str:
        """Format a setting as a string, using positional notation for floats and an empty string for None."""
        value = getattr(self, name)
        if value is None:
            return ""
        return (
            np.format_float_positional(value, trim="0")
            if name in ("eps", "resolution")
            else str(value)
        )
