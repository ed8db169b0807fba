"""Look up a job of the library by name."""

from __future__ import annotations

import importlib

MODULES = ["prospecta.plans.funnel", "prospecta.plans.leads", "prospecta.plans.attribution",
           "prospecta.plans.campaign", "prospecta.plans.reporting", "prospecta.plans.loads",
           "prospecta.plans.checks", "prospecta.plans.history", "prospecta.plans.cohorts", "prospecta.plans.reports", "prospecta.plans.ingest",
           "prospecta.streaming.status", "prospecta.streaming.activity",
           "prospecta.streaming.lead_ingest"]


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)
