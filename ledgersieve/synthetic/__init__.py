"""Seeded synthetic versions of confidential ERP tables, with labelled anomalies for audit tests."""
