"""prospecta: a PySpark engine for sales-funnel and lead-attribution data.

It turns CRM lifecycle messages, contact-centre and web leads and
effective-dated master tables into one row per sales prospect (funnel status,
cost centre, first-touch marketing source, creating campaign and reporting
dates) and loads that row incrementally into fact tables with a load ledger,
schema synchronisation and data-quality checks.

Every job is a composition of DataFrame operators built from Spark's own
expressions; nothing passes row by row through Python.
"""

__version__ = "0.1.0"
