"""Readers for raw tables and API responses, and writers for result tables."""
