"""All models of a settings table in one plan that counts log rows before it matches them to models.

A row can belong to many models: its agent's own ones and every pooled one.  Copying rows to
models would multiply the log, so rows are first counted per agent and hour::

    log ─┬─ categories per agent, hour and feature ────────┐
         ├─ numeric values, placed between all models' bin edges ─┼─ matched to models ─ shares ─ PSI
         └─ quality and performance sums per agent and hour ──────┴─ matched to models ─ period metrics

A model's value lies in the same bin as any other value between the same two edges, whichever
model they come from, so one value of each gap stands for all of them.

The plan covers one run or a whole schedule of them.  In a schedule, every run would recompute all
periods inside its lookback and replace them, so only the last run that covers a period counts.  That run
follows from the period's day by arithmetic; the rows it had not seen yet and the baseline days
it no longer saw are left out, and no period is computed twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.config import MonitorConfig, lookback_cutoff, utc
from vigil.functions.text import with_text_flags
from vigil.operators import drift, edges as edges_op, report, values
from vigil.operators.drift import ROLE, SNAPSHOT
from vigil.operators.scope import MODEL, PERIOD, Scope, period_start
from vigil.operators.values import SIDE
from vigil.plans.monitor import publish
from vigil.session import materialize
from vigil.sources import sinks

DAY = 86_400_000_000  # microseconds
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
NO_LOOKBACK_DAYS = 100_000
INPUT, PREDICTION = "input", "prediction"
#: Quality measures of one pair of texts and their columns among its text flags.
TEXT_MEASURES = {"avg_response_length": "response_length", "hallucination_rate_proxy": "hallucination_proxy",
                 "overconfidence_rate": "overconfident_language_flag"}


def micros(moment: datetime) -> int:
    return (utc(moment) - EPOCH) // timedelta(microseconds=1)


@dataclass(frozen=True)
class Schedule:
    """Runs at every ``step`` from ``first`` to ``last``.

    With ``landed_only``, each run sees only the log rows that had landed before it.
    """

    first: datetime
    last: datetime
    step: timedelta = timedelta(hours=1)
    landed_only: bool = True

    @classmethod
    def once(cls, as_of: datetime) -> "Schedule":
        """One run that sees the whole log."""
        return cls(as_of, as_of, landed_only=False)

    def last_run(self, day: Column, lookback_days: int | Column) -> Column:
        """Time in microseconds of the last run whose lookback holds the UTC day that starts at ``day``; null if none."""
        lookback = lookback_days if isinstance(lookback_days, Column) else F.lit(lookback_days)
        until = F.least(F.lit(micros(self.last)), day + (lookback.cast("long") + 1) * DAY - 1)
        since = until - F.lit(micros(self.first))
        return F.when(since >= 0, until - F.pmod(since, F.lit(self.step // timedelta(microseconds=1))))

    def days(self) -> list[datetime]:
        """A run time on each day that has one."""
        count = (self.last - self.first) // self.step
        every = max(1, timedelta(days=1) // self.step)
        runs = [self.first + i * self.step for i in range(0, count, every)]
        return [*runs, self.first + count * self.step]


class FleetPlan:
    """The monitoring job of several configured models over one run or a schedule of runs.

    ``with_predictions`` also scores each supervised model's prediction column against its baseline;
    that PSI stays out of the feature figures and can raise a period's status.
    """

    def __init__(self, baseline: DataFrame, log: DataFrame, configs: list[MonitorConfig],
                 schedule: Schedule | None = None, with_predictions: bool = False):
        self.scope = Scope.many(configs)
        self.cfg = self.scope.template
        self.schedule = schedule or Schedule.once(self.cfg.as_of)
        self.with_predictions = with_predictions
        self.spark: SparkSession = log.sparkSession
        self._baseline, self._log = baseline, log
        self._pooled = any(c.agent_filter is None for c in configs)
        self._steps: dict[str, DataFrame] = {}

    def _once(self, name, build):
        if name not in self._steps:
            self._steps[name] = build()
        return self._steps[name]

    # ------------------------------------------------------------------ settings
    def _features(self) -> list[tuple[MonitorConfig, str, str, str]]:
        """Every model's features with their type and role."""
        found = [(c, f, kind, INPUT) for c in self.scope.configs
                 for kind in ("numeric", "categorical") for f in dict.fromkeys(getattr(c, f"{kind}_features"))]
        if self.with_predictions:
            kinds = {"classification": "categorical", "regression": "numeric"}
            found += [(c, c.prediction_column, kinds[c.model_type], PREDICTION) for c in self.scope.configs if c.model_type in kinds]
        return found

    def feature_columns(self, kind: str) -> list[str]:
        return list(dict.fromkeys(f for _, f, k, _ in self._features() if k == kind))

    def _models(self, kind: str | None = None, snapshots: bool = False) -> DataFrame:
        """The settings as a broadcast table: per model, or per model and feature of ``kind``, and per baseline snapshot."""
        rows = [(c, None, None) for c in self.scope.configs] if kind is None else [(c, f, r) for c, f, k, r in self._features() if k == kind]
        out = []
        for c, feature, role in rows:
            for snapshot in self._snapshots(c) if snapshots else [None]:
                out.append((c.model_name, c.agent_filter, c.time_grain, c.scoring_lookback_days or NO_LOOKBACK_DAYS,
                            c.baseline_lookback_days or NO_LOOKBACK_DAYS, feature, role, snapshot, self._text_pair(c), self._label_pair(c)))
        schema = (f"{MODEL} string, _only string, _grain string, _lookback int, _baseline_days int, feature_name string, {ROLE} string, "
                  f"{SNAPSHOT} long, _texts int, _labels int")
        return F.broadcast(self.spark.createDataFrame(out, schema))

    def _text_pair(self, c: MonitorConfig) -> int | None:
        return self.scope.text_pairs().index((c.response_column, c.context_column if c.has_context else None)) if c.model_type == "llm_agent" else None

    def label_pairs(self) -> list[tuple[str, str, str]]:
        return list(dict.fromkeys((c.model_type, c.prediction_column, c.label_column) for c in self.scope.configs if c.model_type != "llm_agent"))

    def _label_pair(self, c: MonitorConfig) -> int | None:
        return None if c.model_type == "llm_agent" else self.label_pairs().index((c.model_type, c.prediction_column, c.label_column))

    # ------------------------------------------------------------------ baseline snapshots
    @property
    def _baseline_span(self) -> tuple[int, int]:
        """First day of the baseline, and the day after its last one."""
        if "_span" not in self.__dict__:
            day = F.unix_micros(period_start(F.col(self.cfg.timestamp_column), "day"))
            low, high = self._baseline.agg(F.min(day), F.max(day)).first()
            self._span = (0, 0) if low is None else (low, high + DAY)
        return self._span

    def _snapshots(self, c: MonitorConfig) -> list[int]:
        """First baseline days that the runs of a model see; runs that see the same rows share one."""
        low, high = self._baseline_span
        days = c.baseline_lookback_days or NO_LOOKBACK_DAYS
        return sorted({min(max(micros(lookback_cutoff(run, days)), low), high) for run in self.schedule.days()})

    def _snapshot(self, hour: Column) -> Column:
        """The baseline snapshot that a model's period is compared with."""
        low, high = self._baseline_span
        run = self.schedule.last_run(_day(hour), F.col("_lookback"))
        return F.least(F.greatest(_day(run) - F.col("_baseline_days").cast("long") * DAY, F.lit(low)), F.lit(high))

    # ------------------------------------------------------------------ rows
    def _own_agents(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("_agent", F.col(self.cfg.agent_column).cast("string"))
        return df if self._pooled else df.filter(F.col(self.cfg.agent_column).isin(sorted({c.agent_filter for c in self.scope.configs})))

    @property
    def baseline_rows(self) -> DataFrame:
        """Baseline rows that any run sees, with ``_agent`` and ``_hour`` (in microseconds)."""
        ts = F.col(self.cfg.timestamp_column)
        seen = min(s for c in self.scope.configs for s in self._snapshots(c))
        rows = self._baseline.filter(ts >= F.lit(EPOCH + timedelta(microseconds=seen)))
        return self._own_agents(rows).withColumn("_hour", _day(F.unix_micros(ts)))

    @property
    def log_rows(self) -> DataFrame:
        """Log rows inside any run's lookback, with ``_agent``, ``_hour`` and ``_lookback``.

        Models with different lookbacks have different last runs, so a row is repeated for each distinct one.
        """
        ts = F.col(self.cfg.timestamp_column)
        lookbacks = sorted({c.scoring_lookback_days or NO_LOOKBACK_DAYS for c in self.scope.configs})
        # A literal of the column's own type reaches the scan.
        rows = self._own_agents(self._log.filter(ts >= F.lit(lookback_cutoff(self.schedule.first, lookbacks[-1]))))
        hour = F.unix_micros(period_start(ts, "hour"))
        rows = rows.withColumn("_hour", hour).withColumn("_lookback", F.explode(F.array(*map(F.lit, lookbacks))))
        run = self.schedule.last_run(_day(F.col("_hour")), F.col("_lookback"))
        landed = F.unix_micros(F.col(self.cfg.ingested_column)) < run if self.schedule.landed_only else run.isNotNull()
        return rows.filter(landed)

    # ------------------------------------------------------------------ drift
    def per_model(self, counts: DataFrame, kind: str | None = None, baseline: bool = False) -> DataFrame:
        """``counts`` once for each model (and feature role) that they belong to.

        They come from :attr:`log_rows` or :attr:`baseline_rows`, grouped by ``_agent``, ``_hour`` and for
        the log ``_lookback``; with a ``kind`` of features, also by ``feature_name``.  Counts of the log get
        their model's period and baseline snapshot, those of the baseline the snapshots that hold them.
        """
        models = self._models(kind, snapshots=baseline).alias("m")
        cond = F.col("m._only").isNull() | (F.col("m._only") == F.col("c._agent"))
        if kind is not None:
            cond &= F.col("m.feature_name") == F.col("c.feature_name")
        cond &= F.col("c._hour") >= F.col(f"m.{SNAPSHOT}") if baseline else F.col("m._lookback") == F.col("c._lookback")
        matched = counts.alias("c").join(models, cond).select("c.*", *[f"m.{c}" for c in models.columns if c not in counts.columns])
        return matched if baseline else self._periods(matched)

    @property
    def baseline_values(self) -> DataFrame:
        """``(model_name, snapshot, role, feature_name, value, n)``: the baseline's numeric values, counted."""
        def build():
            long = values.numeric_values(self.baseline_rows, self.feature_columns("numeric"), ["_agent", "_hour"])
            counts = long.groupBy("_agent", "_hour", "feature_name", "value").agg(F.count("*").alias("n"))
            return self.per_model(counts, "numeric", baseline=True).groupBy(MODEL, SNAPSHOT, ROLE, "feature_name", "value").agg(F.sum("n").alias("n"))
        return self._once("baseline_values", build)

    @property
    def edges(self) -> DataFrame:
        """Bin edges per model, baseline snapshot and feature; a few numbers each, written once."""
        return self._once("edges", lambda: materialize(edges_op.usable_features(edges_op.exact_edges(self.baseline_values, self.cfg.bins))))

    def placed(self, long: DataFrame, edges: DataFrame, how: str = "inner") -> DataFrame:
        """``long`` with ``_cell``: which gap between the edges of all models a value lies in, or which edge it equals."""
        cuts = edges.select("feature_name", F.explode("edges").alias("edge")).groupBy("feature_name").agg(F.array_sort(F.collect_set("edge")).alias("_cuts"))
        most = (self.cfg.bins + 1) * sum(len(self._snapshots(c)) for c in self.scope.configs)
        found = long.join(F.broadcast(cuts), "feature_name", how).withColumn("_cell", F.lit(0))
        # Binary search for the number of edges up to the value, one projection per halving.
        for power in reversed(range(most.bit_length())):
            ahead = F.get("_cuts", F.col("_cell") + (1 << power) - 1) <= F.col("value")
            found = found.withColumn("_cell", F.col("_cell") + F.when(ahead, 1 << power).otherwise(0))
        on_edge = F.coalesce(F.get("_cuts", F.col("_cell") - 1) == F.col("value"), F.lit(False))
        return found.withColumn("_cell", 2 * F.col("_cell") - on_edge.cast("int")).drop("_cuts")

    @property
    def observations(self) -> DataFrame:
        """``(model_name, snapshot, role, side, metric_time, feature_name, feature_type, bucket, n)`` of both sides."""
        def build():
            ids = ["_agent", "_hour", "_lookback"]
            columns = [MODEL, SNAPSHOT, ROLE, SIDE, PERIOD, "feature_name", "feature_type", "bucket", "n"]
            no_period = F.lit(None).cast("timestamp")
            parts = []
            if numeric := self.feature_columns("numeric"):
                edges = F.broadcast(self.edges.drop("edge_count"))
                keys = [MODEL, SNAPSHOT, ROLE, "feature_name"]
                bucket = edges_op.bucket_of(F.col("value"), F.col("edges"), self.cfg.bins)
                placed = self.placed(values.numeric_values(self.log_rows, numeric, ids), self.edges)
                counts = placed.groupBy(*ids, "feature_name", "_cell").agg(F.count("*").alias("n"), F.min("value").alias("value"))
                scored = self.per_model(counts, "numeric").join(edges, keys)
                base = self.baseline_values.join(edges, keys).withColumn(SIDE, F.lit("baseline")).withColumn(PERIOD, no_period)
                parts += [d.withColumn("bucket", bucket).withColumn("feature_type", F.lit("numeric")) for d in (scored, base)]
            if categorical := self.feature_columns("categorical"):
                counts = values.categorical_values(self.log_rows, categorical, ids).groupBy(*ids, "feature_name", "bucket").agg(F.count("*").alias("n"))
                base = values.categorical_values(self.baseline_rows, categorical, ids[:2]).groupBy(*ids[:2], "feature_name", "bucket").agg(F.count("*").alias("n"))
                base = self.per_model(base, "categorical", baseline=True).withColumn(SIDE, F.lit("baseline")).withColumn(PERIOD, no_period)
                parts += [d.withColumn("feature_type", F.lit("categorical")) for d in (self.per_model(counts, "categorical"), base)]
            found = parts[0].select(*columns)
            for part in parts[1:]:
                found = found.unionByName(part.select(*columns))
            return found
        return self._once("observations", build)

    def _periods(self, matched: DataFrame) -> DataFrame:
        """Scoring counts with their model's period and baseline snapshot."""
        period = F.when(F.col("_grain") == "hour", F.col("_hour")).otherwise(_day(F.col("_hour")))
        return matched.drop(SNAPSHOT).withColumn(PERIOD, F.timestamp_micros(period)).withColumn(
            SNAPSHOT, self._snapshot(F.col("_hour"))).withColumn(SIDE, F.lit("scoring"))

    @property
    def detail(self) -> DataFrame:
        """PSI and drift status per model, feature and period, with the feature's role if predictions are scored."""
        def build():
            psi = drift.psi(drift.distributions(self.observations), self.cfg.eps)
            return report.feature_detail(psi, self.scope, [ROLE] if self.with_predictions else [])
        return self._once("detail", build)

    # ------------------------------------------------------------------ quality and performance
    @property
    def period_metrics(self) -> DataFrame:
        """Per model and period: counts, quality rates, accuracy and error, from sums per agent and hour."""
        df, sums, picks = self.log_rows, [F.count("*").alias("_rows")], {m: [] for m in (*TEXT_MEASURES, "accuracy", "mae")}
        for i, (response, context) in enumerate(self.scope.text_pairs()):
            df = with_text_flags(df, F.col(response).cast("string"), F.col(context).cast("string") if context else None, f"_text{i}_",
                                 self.cfg.min_token_length, self.cfg.grounding_threshold, self.cfg.certainty_phrases)
            for measure, column in TEXT_MEASURES.items():
                picks[measure].append(("_texts", i, F.col(f"_text{i}_{column}")))
        for i, (kind, prediction, label) in enumerate(self.label_pairs()):
            if kind == "classification":
                picks["accuracy"].append(("_labels", i, F.when(F.col(prediction) == F.col(label), 1.0).otherwise(0.0)))
            else:
                picks["mae"].append(("_labels", i, F.abs(F.col(prediction).try_cast("double") - F.col(label).try_cast("double"))))
        for measure, options in picks.items():
            for _, i, value in options:
                sums += [F.sum(value.cast("double")).alias(f"_{measure}{i}_sum"), F.count(value).alias(f"_{measure}{i}_n")]
        counts = df.groupBy("_agent", "_hour", "_lookback").agg(*sums)
        matched = self.per_model(counts)
        total = [F.sum("_rows").alias("request_count"), F.sum("_rows").alias("prediction_count")]
        for measure, options in picks.items():
            of_model = {part: F.lit(None).cast("double") for part in ("sum", "n")}
            for which, i, _ in options:
                of_model = {part: F.when(F.col(which) == i, F.col(f"_{measure}{i}_{part}")).otherwise(c) for part, c in of_model.items()}
            total.append(F.try_divide(F.sum(of_model["sum"]), F.sum(of_model["n"])).alias(measure))
        return matched.groupBy(MODEL, PERIOD).agg(*total)

    def metrics(self, detail: DataFrame | None = None) -> DataFrame:
        """The metrics rows of all models; pass the stored detail table to avoid recomputing drift."""
        summary = report.drift_summary(self.detail if detail is None else detail)
        return report.monitoring_metrics(summary, self.period_metrics, self.scope, report.metric_extras(self.scope))

    def publish(self, targets: sinks.Targets, views: bool = True) -> DataFrame:
        """Write the detail and metrics tables and the views; returns the stored metrics."""
        return publish(self, targets, views)


def _day(moment: Column) -> Column:
    """Start of the UTC day of a time in microseconds."""
    return moment - F.pmod(moment, F.lit(DAY))
