"""What lies behind a bad figure: why answers count as hallucinated, and which classes a classifier confuses.

Both count log rows per agent and hour before matching them to models, as the fleet's metrics do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import grounded_flag, grounding_counts, token_set
from vigil.operators.scope import MODEL, PERIOD
from vigil.plans.fleet_plan import FleetPlan

AGENT_HOUR = ["_agent", "_hour"]
CAUSES = ("no_answer", "no_context", "wrong_context", "ignored_context")


def _cause(response: Column, context: Column, prompt: Column, threshold: float) -> Column:
    """The first cause that fits an ungrounded answer; null for a grounded one.  All three are word sets."""
    def empty(words: Column) -> Column:
        return F.coalesce(F.size(words) == 0, F.lit(True))

    grounded = grounded_flag(*grounding_counts(response, context), threshold)
    on_topic = grounded_flag(*grounding_counts(prompt, context), threshold)
    return (F.when(grounded == 1, F.lit(None).cast("string")).when(empty(response), CAUSES[0]).when(empty(context), CAUSES[1])
            .when(~empty(prompt) & (on_topic == 0), CAUSES[2]).otherwise(CAUSES[3]))


def hallucination_causes(plan: FleetPlan, prompt_column: str = "prompt") -> DataFrame:
    """Each LLM model's hallucination rate per period, split by cause; the four rates add up to it.

    An ungrounded answer has the first of these causes that fits: there is no answer; there is no
    context; the context is about something else, as it holds too few of the prompt's words; or the
    answer ignores its context.  Texts without words count as missing.  ``plan`` holds LLM models
    with a context column.
    """
    ids, pairs, cfg = [*AGENT_HOUR, "_lookback"], plan.scope.text_pairs(), plan.cfg
    columns = list(dict.fromkeys(c for pair in pairs for c in (*pair, prompt_column)))
    # Each text is split into words once per row, whichever models read it.
    words = plan.log_rows.select(*ids, *[token_set(F.col(c).cast("string"), cfg.min_token_length).alias(f"_words_{c}") for c in columns])
    causes = [F.struct(F.lit(i).alias("pair"), _cause(*[F.col(f"_words_{c}") for c in (*pair, prompt_column)], cfg.grounding_threshold).alias("cause"))
              for i, pair in enumerate(pairs)]
    counts = words.select(*ids, F.inline(F.array(*causes))).groupBy(*ids, "pair", "cause").agg(F.count("*").alias("n"))
    own = plan.per_model(counts).filter(F.col("pair") == F.col("_texts"))

    def rate(rows: Column) -> Column:
        return F.sum(F.when(rows, F.col("n")).otherwise(0)) / F.sum("n")

    return own.groupBy(MODEL, PERIOD).agg(
        F.sum("n").alias("request_count"), rate(F.col("cause").isNotNull()).alias("hallucination_rate_proxy"),
        *[rate(F.col("cause") == c).alias(f"{c}_rate") for c in CAUSES])


def _confusions(plan: FleetPlan, rows: DataFrame, by: list[str], baseline: bool) -> DataFrame:
    """How often each prediction met each label, per model and period (all of the baseline)."""
    pairs = [F.struct(F.lit(i).alias("pair"), F.col(label).cast("string").alias("label"), F.col(prediction).cast("string").alias("prediction"))
             for i, (_, prediction, label) in enumerate(plan.label_pairs())]
    labelled = rows.select(*by, F.inline(F.array(*pairs))).filter(F.col("label").isNotNull())
    counts = labelled.groupBy(*by, "pair", "label", "prediction").agg(F.count("*").alias("n"))
    return plan.per_model(counts, baseline=baseline).filter(F.col("pair") == F.col("_labels"))


def _class_scores(confusions: DataFrame, keys: list[str]) -> DataFrame:
    """Counts, recall, precision and the commonest mistake of every class that occurs as a label or prediction."""
    cells = confusions.groupBy(*keys, "label", "prediction").agg(F.sum("n").alias("n"))
    sides = F.array(*[F.struct(F.col(c).alias("class_name"), F.lit(c == "label").alias("labelled")) for c in ("label", "prediction")])
    both = cells.select("*", F.inline(sides)).filter(F.col("class_name").isNotNull())
    labelled, right = F.col("labelled"), F.col("label") == F.col("prediction")
    return both.groupBy(*keys, "class_name").agg(
        F.sum(F.when(labelled, F.col("n")).otherwise(0)).alias("label_count"),
        F.sum(F.when(~labelled, F.col("n")).otherwise(0)).alias("prediction_count"),
        F.sum(F.when(labelled & right, F.col("n")).otherwise(0)).alias("_right"),
        F.min(F.when(labelled & ~right, F.struct(-F.col("n"), F.col("prediction").alias("name"))))["name"].alias("confused_with"),
    ).select("*", F.try_divide("_right", "label_count").alias("recall"), F.try_divide("_right", "prediction_count").alias("precision"))


def classifier_errors(plan: FleetPlan) -> DataFrame:
    """Recall and precision per classifier, period and class, beside those of its baseline.

    Only reviewed rows count.  Classes are compared exactly, and a missing prediction is a miss.
    ``confused_with`` is the commonest wrong prediction for the class, ties to the first name.
    ``plan`` holds classifiers only.
    """
    now = _class_scores(_confusions(plan, plan.log_rows, [*AGENT_HOUR, "_lookback"], False), [MODEL, PERIOD])
    before = _class_scores(_confusions(plan, plan.baseline_rows, AGENT_HOUR, True), [MODEL]).select(
        MODEL, "class_name", F.col("recall").alias("baseline_recall"), F.col("precision").alias("baseline_precision"))
    return now.join(before, [MODEL, "class_name"], "left").select(
        MODEL, PERIOD, "class_name", "label_count", "prediction_count", "recall", "precision", "baseline_recall", "baseline_precision", "confused_with")
