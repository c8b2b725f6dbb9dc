"""vigil: model and LLM-agent monitoring on Spark.

Compares a production inference log with a baseline table and reports, per day or
hour, feature and prediction drift (PSI and Kolmogorov-Smirnov), response-quality
proxies (grounding in retrieved context, overconfident language), accuracy or mean
absolute error, and a normal / warning / critical status.
"""

from vigil.config import MonitorConfig
from vigil.operators.scope import Scope
from vigil.plans.monitor import MonitorPlan, run_monitor
from vigil.sources.sinks import Targets

__all__ = ["MonitorConfig", "MonitorPlan", "Scope", "Targets", "run_monitor"]
