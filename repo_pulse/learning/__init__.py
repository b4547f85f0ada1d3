"""Spark ML models that complement the heuristics and KPIs."""
