"""Scoring, clustering and regression models that complement the rule-based audit tests."""
