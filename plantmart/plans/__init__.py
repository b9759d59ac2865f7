"""Warehouse plans: dimensions, facts, analytic queries, reports, models and the ETL run."""
