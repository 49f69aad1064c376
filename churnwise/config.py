"""Defaults of the retention workload, in one place.

Every operator takes its settings as arguments; these are the values the
jobs use when the caller gives none.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 23 model features, in the order of the user feature table.
FEATURES: tuple[str, ...] = (
    "total_events",
    "total_sessions",
    "active_days",
    "tenure_days",
    "days_since_last_activity",
    "avg_events_per_session",
    "total_songs",
    "total_listen_time",
    "avg_song_length",
    "unique_artists",
    "unique_songs",
    "thumbs_up_count",
    "thumbs_down_count",
    "add_to_playlist_count",
    "add_friend_count",
    "logout_count",
    "help_page_views",
    "error_rate",
    "is_paid",
    "paid_ratio",
    "events_last_7d",
    "events_last_30d",
    "songs_last_30d",
)

# What the features describe, in the same order.
FEATURE_GROUPS: dict[str, tuple[str, ...]] = {
    "activity": FEATURES[:6],
    "listening": FEATURES[6:11],
    "engagement": FEATURES[11:15],
    "friction": FEATURES[15:18],
    "plan": FEATURES[18:20],
    "windows": FEATURES[20:],
}

# Features stored as doubles; all others are counts (BIGINT), apart from is_paid (INT).
DOUBLE_FEATURES: frozenset[str] = frozenset(
    {"avg_events_per_session", "total_listen_time", "avg_song_length", "error_rate", "paid_ratio"}
)

# Columns of a user table that are never model inputs: the key, the label,
# and serving-system columns that would leak the label or carry no signal.
NON_INPUT_COLUMNS: tuple[str, ...] = ("userId", "churn", "churn_score", "last_auth_status", "extracted_at")

# Defaults filled into null event columns during cleaning.
EVENT_DEFAULTS: dict[str, str] = {
    "level": "free",
    "gender": "unknown",
    "last_auth": "Logged Out",
    "page": "unknown",
}


@dataclass(frozen=True)
class PageNames:
    """Exact page names the behavioural features count (case-sensitive)."""

    song: str = "NextSong"
    thumbs_up: str = "ThumbsUp"
    thumbs_down: str = "ThumbsDown"
    add_to_playlist: str = "AddToPlaylist"
    add_friend: str = "AddFriend"
    logout: str = "Logout"
    help: str = "Help"


@dataclass(frozen=True)
class FeatureConfig:
    """How the user feature table is cut from the event log."""

    snapshot_quantile_tenths: int = 8  # history ends at the 0.8 quantile of event time
    windows_days: tuple[int, int] = (7, 30)
    paid_level: str = "paid"
    ok_status: int = 200
    pages: PageNames = field(default_factory=PageNames)


@dataclass(frozen=True)
class ModelConfig:
    """Settings of the churn forest and its evaluation."""

    model_type: str = "RandomForest"
    n_estimators: int = 100
    max_depth: int = 5
    min_samples_leaf: int = 5
    max_features: int = 4  # candidate features per split: floor(sqrt(23))
    cv_folds: int = 3
    threshold: float = 0.3  # evaluation cut-off: predicted churn when probability > 0.3
    serving_threshold: float = 0.5  # serving cut-off: the likelier class
    display_threshold: float = 0.5  # verdict shown to people: churned when probability >= 0.5
    seed: int = 42
    max_bins: int = 32
    boosting_rounds: int = 20  # trees of a gradient-boosted model, and how much each one adds
    boosting_step: float = 0.1
    fit_rows_per_task: int = 100_000  # the layout follows from the rows, so a seed gives one forest


@dataclass(frozen=True)
class DriftConfig:
    """Drift test and retraining rule."""

    alpha: float = 0.05
    min_drifted_features: int = 3
    exact_max_rows: int = 10_000  # exact KS p-value while both samples are at most this size
    series_terms: int = 100


DEFAULT_FEATURES = FeatureConfig()
DEFAULT_MODEL = ModelConfig()
DEFAULT_DRIFT = DriftConfig()
