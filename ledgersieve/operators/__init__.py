"""Audit tests and cleaning steps, implemented as DataFrame transformations.

All except the cleaning and profiling steps expect silver tables with decimal monetary columns.
"""
