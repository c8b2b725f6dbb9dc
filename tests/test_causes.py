"""Missing features, causes of hallucination and classifier errors, against plain Python over each model's own rows."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vigil import MonitorPlan, jobs
from vigil.functions.numbers import as_double
from vigil.functions.text import token_set
from vigil.plans.causes import classifier_errors
from vigil.plans.fleet import configs_from_table
from vigil.plans.fleet_plan import FleetPlan
from vigil.plans.missing import missing_features
from vigil.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def plans(spark, folder):
    """Each configured model on its own."""
    inputs = tables.load_inputs(spark, folder)
    configs = configs_from_table(tables.read_table(spark, folder, "monitor_configs"), inputs[1].columns, jobs.AS_OF)
    return {c.model_name: (c, MonitorPlan(*inputs, c)) for c in configs}


def share(part, whole):
    return part / whole if whole else None


def scored_missing(cfg, plan):
    """Every column of the missing-feature rows of one model, from its collected values."""
    for feature, kind in [(f, "numeric") for f in cfg.numeric_features] + [(f, "categorical") for f in cfg.categorical_features]:
        def column(rows):
            if kind == "numeric":
                return as_double(F.col(feature), rows.schema[feature].dataType)
            return F.nullif(F.col(feature), F.lit("NULL"))
        old = [r[0] for r in plan.baseline_rows.select(column(plan.baseline_rows)).collect()]
        new = defaultdict(list)
        for period, value in plan.scoring_rows.select("metric_time", column(plan.scoring_rows)).collect():
            new[period].append(value)
        known = [v for v in old if v is not None and v == v]
        before = share(len(old) - len(known), len(old))
        for period, found in new.items():
            present = [v for v in found if v is not None and v == v]
            inside = (lambda v: min(known) <= v <= max(known)) if kind == "numeric" else set(known).__contains__
            unseen = sum(not known or not inside(v) for v in present)
            now, psi = 1 - len(present) / len(found), 0.0
            for a, e in ((now, before or 0.0), (1 - now, 1 - before if old else 0.0)):
                a, e = max(a, 1e-6), max(e, 1e-6)
                psi += (a - e) * math.log(a / e)
            status = "critical" if psi >= cfg.psi_crit else "warning" if psi >= cfg.psi_warn else "normal"
            yield (cfg.model_name, period, feature, kind), (now, before, psi, status, share(unseen, len(present)))


def assert_same(found, want):
    assert found.keys() == want.keys()
    for key, row in want.items():
        for a, b in zip(found[key], row, strict=True):
            assert a == (pytest.approx(b, abs=1e-9) if isinstance(b, float) else b), key


def test_missing_features(spark, folder, plans):
    found = {tuple(r[:4]): tuple(r[4:]) for r in jobs.missing_feature_alerts(spark, folder).collect()}
    chosen = ("warranty_llm", "intent_classifier", "handle_time_regressor_hot")
    want = dict(row for name in chosen if name in plans for row in scored_missing(*plans[name]))
    assert want
    assert_same({k: v for k, v in found.items() if k[0] in chosen}, want)


def test_hallucination_causes(spark, folder, plans):
    found = {tuple(r[:2]): tuple(r[2:]) for r in jobs.split_hallucination_causes(spark, folder).collect()}
    want = {}
    for name, (cfg, plan) in plans.items():
        if cfg.model_type != "llm_agent" or not cfg.has_context:
            continue
        causes = defaultdict(Counter)
        for period, *texts in plan.scoring_rows.select("metric_time", *[token_set(c) for c in ("response", "retrieved_context", "prompt")]).collect():
            response, context, prompt = (set(t or ()) for t in texts)
            if response and len(response & context) / len(response) >= 0.20:
                causes[period]["grounded"] += 1
            else:
                off_topic = prompt and len(prompt & context) / len(prompt) < 0.20
                causes[period]["answer" if not response else "context" if not context else "wrong" if off_topic else "ignored"] += 1
        for period, n in causes.items():
            total = n.total()
            want[name, period] = (total, 1 - n["grounded"] / total, *[n[c] / total for c in ("answer", "context", "wrong", "ignored")])
    assert want
    assert_same(found, want)
    metrics = {(r.model_name, r.metric_time): r.hallucination_rate_proxy for r in jobs.monitor_configured_models(spark, folder).collect()}
    assert all(row[1] == pytest.approx(metrics[key]) and sum(row[2:]) == pytest.approx(row[1]) for key, row in found.items())


def class_table(pairs):
    """``{class: (label count, prediction count, recall, precision, confused with)}`` of reviewed (label, prediction) pairs."""
    out = {}
    for name in {c for pair in pairs for c in pair if c is not None}:
        labelled, predicted = [p for t, p in pairs if t == name], [t for t, p in pairs if p == name]
        wrong = Counter(p for p in labelled if p not in (None, name))
        out[name] = (len(labelled), len(predicted), share(labelled.count(name), len(labelled)), share(predicted.count(name), len(predicted)),
                     min(wrong, key=lambda p: (-wrong[p], p), default=None))
    return out


def test_classifier_errors(spark, folder, plans):
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.explain_classifier_errors(spark, folder).collect()}
    want = {}
    for name, (cfg, plan) in plans.items():
        if cfg.model_type != "classification":
            continue
        before = class_table([tuple(r) for r in plan.baseline_rows.filter("label_class is not null").select("label_class", "pred_class").collect()])
        periods = defaultdict(list)
        for period, *pair in plan.scoring_rows.filter("label_class is not null").select("metric_time", "label_class", "pred_class").collect():
            periods[period].append(tuple(pair))
        for period, pairs in periods.items():
            for c, row in class_table(pairs).items():
                want[name, period, c] = (*row[:4], *before.get(c, (None,) * 5)[2:4], row[4])
    assert want
    assert_same(found, want)


def test_models_without_baseline_rows(spark, folder, plans):
    log = tables.load_inputs(spark, folder)[1]
    configs = [cfg for cfg, _ in plans.values() if cfg.model_type == "classification"]
    plan = FleetPlan(log.limit(0), log, configs)
    rows = missing_features(plan).collect()
    assert rows and all(r.baseline_missing_share is None and r.unseen_share in (1.0, None) and r.drift_status == "critical" for r in rows)
    assert all(r.baseline_recall is None and r.baseline_precision is None for r in classifier_errors(plan).collect())
