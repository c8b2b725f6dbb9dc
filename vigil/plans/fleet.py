"""Monitoring many models from a table of monitor settings.

Settings rows are checked in Spark first; invalid rows are reported and skipped,
so one bad row never stops the other models.  The valid rows become
:class:`MonitorConfig` objects (settings are configuration, a handful of rows) and
all models run as one plan over a single scan of each input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.config import MODEL_TYPES, TIME_GRAINS, MonitorConfig


def _problem(condition: Column, message: str) -> Column:
    return F.when(condition, F.lit(message))


def validate_configs(configs: DataFrame, log_columns: list[str]) -> DataFrame:
    """``(model_name, is_valid, problem)`` for every settings row.

    A row is valid when its model type and grain are known (case-sensitive), every
    column it names exists in the log, the model type has the columns it needs,
    lookbacks are positive and each warning threshold is below its critical one.
    """
    known = F.array(*[F.lit(c) for c in log_columns])
    named = F.concat(
        F.coalesce(F.col("numeric_features"), F.array().cast("array<string>")),
        F.coalesce(F.col("categorical_features"), F.array().cast("array<string>")),
        F.filter(F.array(F.col("prediction_column"), F.col("label_column"),
                         F.col("response_column"), F.col("context_column")), lambda c: c.isNotNull()),
    )
    missing = F.array_except(named, known)
    mtype, grain = F.col("model_type"), F.col("time_grain")
    supervised = mtype.isin("classification", "regression")
    problems = F.concat_ws(
        "; ",
        _problem(~F.coalesce(mtype.isin(*MODEL_TYPES), F.lit(False)),
                 F.format_string("unknown model_type '%s'", mtype)),
        _problem(~F.coalesce(grain.isin(*TIME_GRAINS), F.lit(False)),
                 F.format_string("unknown time_grain '%s'", grain)),
        F.when(F.size(missing) > 0, F.concat(F.lit("unknown columns: "), F.array_join(missing, ", "))),
        _problem(supervised & (F.col("prediction_column").isNull() | F.col("label_column").isNull()),
                 "prediction_column and label_column are required"),
        _problem((mtype == "llm_agent") & F.col("response_column").isNull(), "response_column is required"),
        _problem(~F.coalesce((F.col("baseline_lookback_days") > 0) & (F.col("scoring_lookback_days") > 0), F.lit(False)),
                 "lookbacks must be positive"),
        _problem(~F.coalesce(F.col("psi_warn") < F.col("psi_crit"), F.lit(False)),
                 "psi_warn must be below psi_crit"),
        _problem(~F.coalesce(F.col("hallucination_warn") < F.col("hallucination_crit"), F.lit(False)),
                 "hallucination_warn must be below hallucination_crit"),
    )
    return configs.select(
        "model_name",
        (problems == "").alias("is_valid"),
        F.when(problems != "", problems).alias("problem"),
    )


def configs_from_table(configs: DataFrame, log_columns: list[str], as_of: datetime) -> list[MonitorConfig]:
    """The valid settings rows as :class:`MonitorConfig` objects, in model-name order."""
    checked = validate_configs(configs, log_columns).filter("is_valid").select("model_name")
    rows = configs.join(checked, "model_name", "left_semi").orderBy("model_name").collect()
    out = []
    for r in rows:
        mtype = r["model_type"]
        out.append(MonitorConfig(
            model_name=r["model_name"],
            model_type=mtype,
            time_grain=r["time_grain"],
            agent_filter=r["agent_name"],
            numeric_features=tuple(r["numeric_features"] or ()),
            categorical_features=tuple(r["categorical_features"] or ()),
            prediction_column=r["prediction_column"],
            label_column=r["label_column"],
            response_column=r["response_column"] if mtype == "llm_agent" else None,
            context_column=r["context_column"] if mtype == "llm_agent" else None,
            baseline_lookback_days=int(r["baseline_lookback_days"]),
            scoring_lookback_days=int(r["scoring_lookback_days"]),
            psi_warn=float(r["psi_warn"]),
            psi_crit=float(r["psi_crit"]),
            hallucination_warn=float(r["hallucination_warn"]),
            hallucination_crit=float(r["hallucination_crit"]),
            as_of=as_of,
        ))
    return out


def prediction_drift_configs(configs: list[MonitorConfig]) -> list[MonitorConfig]:
    """The supervised models of ``configs`` with the prediction column as their only feature:
    categorical for classifiers, numeric for regressors."""
    out = []
    for c in configs:
        if c.model_type == "classification":
            out.append(c.replace(numeric_features=(), categorical_features=(c.prediction_column,)))
        elif c.model_type == "regression":
            out.append(c.replace(numeric_features=(c.prediction_column,), categorical_features=()))
    return out
