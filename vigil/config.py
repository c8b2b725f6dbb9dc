"""Settings of one monitored model.

A :class:`MonitorConfig` names the columns of the inference log, the features to
score, the lookbacks and the alert thresholds.  It is plain driver-side
configuration: it is validated once, turned into literals or into a tiny
settings table, and never touches the data itself.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass, field
from datetime import datetime, time, timedelta, timezone

MODEL_TYPES = ("llm_agent", "classification", "regression")
TIME_GRAINS = ("day", "hour")

# Certainty phrases that mark an answer as overconfident, matched as whole words
# and ignoring case.
CERTAINTY_PHRASES = (
    "always",
    "never",
    "guaranteed",
    "definitely",
    "certainly",
    "proven",
    "without a doubt",
)

# Characters stripped from both ends of a word before it is compared.
TOKEN_STRIP_CHARS = ".,!?;:()[]{}\"'"


def utc(dt: datetime) -> datetime:
    """Return ``dt`` as an aware UTC datetime; naive values are read as UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def lookback_cutoff(as_of: datetime, days: int | None) -> datetime | None:
    """Midnight UTC of ``as_of``'s date minus ``days`` days (inclusive bound).

    ``None`` disables the lookback.
    """
    if days is None:
        return None
    day = utc(as_of).date()
    return datetime.combine(day, time(0), tzinfo=timezone.utc) - timedelta(days=days)


@dataclass(frozen=True)
class MonitorConfig:
    """Everything one monitoring run needs to know about a model."""

    model_name: str = "my_model_or_agent"
    model_type: str = "llm_agent"
    time_grain: str = "day"
    agent_filter: str | None = None
    numeric_features: tuple[str, ...] = ("feature_1", "feature_2", "feature_3")
    categorical_features: tuple[str, ...] = ("feature_cat_1", "feature_cat_2")
    prediction_column: str | None = None
    label_column: str | None = None
    response_column: str | None = "response"
    context_column: str | None = "retrieved_context"
    baseline_lookback_days: int | None = 30
    scoring_lookback_days: int | None = 7
    as_of: datetime | None = None
    scoring_ingested_before: datetime | None = None
    psi_warn: float = 0.10
    psi_crit: float = 0.25
    hallucination_warn: float = 0.05
    hallucination_crit: float = 0.10
    # Column roles of the input tables.
    id_column: str = "request_id"
    timestamp_column: str = "event_ts"
    ingested_column: str = "ingested_ts"
    agent_column: str = "agent_name"
    # Statistic parameters.
    bins: int = 10
    exact_edges: bool = True
    quantile_error: float = 0.001
    eps: float = 1e-6
    min_token_length: int = 3
    grounding_threshold: float = 0.20
    certainty_phrases: tuple[str, ...] = field(default=CERTAINTY_PHRASES)

    def __post_init__(self) -> None:
        if self.model_type not in MODEL_TYPES:
            raise ValueError(f"unknown model type {self.model_type!r}; expected one of {MODEL_TYPES}")
        if self.time_grain not in TIME_GRAINS:
            raise ValueError(f"unknown time grain {self.time_grain!r}; expected one of {TIME_GRAINS}")
        if self.model_type in ("classification", "regression") and not (
            self.prediction_column and self.label_column
        ):
            raise ValueError(f"{self.model_type} needs prediction_column and label_column")
        if self.model_type == "llm_agent" and not self.response_column:
            raise ValueError("llm_agent needs response_column")
        for days in (self.baseline_lookback_days, self.scoring_lookback_days):
            if days is not None and days <= 0:
                raise ValueError("lookbacks must be positive")
        if not self.psi_warn < self.psi_crit:
            raise ValueError("psi_warn must be below psi_crit")
        if not self.hallucination_warn < self.hallucination_crit:
            raise ValueError("hallucination_warn must be below hallucination_crit")
        if self.bins < 2:
            raise ValueError("bins must be at least 2")
        object.__setattr__(self, "numeric_features", tuple(self.numeric_features))
        object.__setattr__(self, "categorical_features", tuple(self.categorical_features))
        object.__setattr__(self, "certainty_phrases", tuple(self.certainty_phrases))
        # Resolve the run time once so every part of a run sees the same instant.
        as_of = utc(self.as_of) if self.as_of is not None else datetime.now(timezone.utc)
        object.__setattr__(self, "as_of", as_of)
        if self.scoring_ingested_before is not None:
            object.__setattr__(self, "scoring_ingested_before", utc(self.scoring_ingested_before))

    def replace(self, **changes) -> "MonitorConfig":
        return dataclasses.replace(self, **changes)

    @property
    def baseline_cutoff(self) -> datetime | None:
        return lookback_cutoff(self.as_of, self.baseline_lookback_days)

    @property
    def scoring_cutoff(self) -> datetime | None:
        return lookback_cutoff(self.as_of, self.scoring_lookback_days)

    @property
    def has_context(self) -> bool:
        return self.model_type == "llm_agent" and self.context_column is not None

    @property
    def performance_metric(self) -> str | None:
        return {"classification": "accuracy", "regression": "mae"}.get(self.model_type)
