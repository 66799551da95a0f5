"""Analytic operators over readings: each is a ``DataFrame -> DataFrame`` function."""
