"""Response quality and model performance per scoring row and per period.

Per-row inputs come from :class:`vigil.operators.scope.Scope` (``_response``,
``_context``, ``_correct``, ``_abs_err``).  The quality proxies and the
performance figures of a period are one grouped aggregation, so the scoring rows
are shuffled once (as partial aggregates) for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.config import MonitorConfig
from vigil.functions.text import TEXT_FLAG_COLUMNS, token_set, with_text_flags
from vigil.operators.scope import MODEL, PERIOD


def quality_flags(scoring: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """Adds ``response_length``, ``response_tokens``, ``shared_tokens``,
    ``is_grounded_proxy``, ``hallucination_proxy`` and ``overconfident_language_flag``.

    Without a context column the two grounding flags are null; for models that are
    not LLM agents every quality column is null.
    """
    flagged = with_text_flags(scoring, F.col("_response"), F.col("_context"), "_t_", cfg.min_token_length,
                              cfg.grounding_threshold, cfg.certainty_phrases)
    has_ctx, is_llm = F.col("_has_context"), F.col("_is_llm")
    cols = []
    for name in TEXT_FLAG_COLUMNS:
        gate = is_llm if name in ("response_length", "overconfident_language_flag") else has_ctx
        cols.append(F.when(gate, F.col(f"_t_{name}")).cast("int").alias(name))
    return flagged.select(*scoring.columns, *cols)


def period_metrics(flags: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per model and period: counts, quality rates, accuracy and MAE in one aggregation."""
    keys = keys or [MODEL, PERIOD]
    return flags.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count(F.lit(1)).alias("prediction_count"),
        F.avg("response_length").alias("avg_response_length"),
        F.avg("hallucination_proxy").alias("hallucination_rate_proxy"),
        F.avg("overconfident_language_flag").alias("overconfidence_rate"),
        F.avg("_correct").alias("accuracy"),
        F.avg("_abs_err").alias("mae"),
    )


def token_pairs(scoring: DataFrame, text_column: str, cfg: MonitorConfig, id_column: str = "request_id") -> DataFrame:
    """Distinct ``(request_id, token)`` over all scoring rows of each request."""
    tokens = scoring.select(F.col(id_column), F.explode(token_set(F.col(text_column), cfg.min_token_length)).alias("token"))
    return tokens.distinct()
