"""Spark ML counterparts to the rule-based scores and heuristics."""
