"""Composed jobs: full-refresh load, published views, feed export, dashboard data, upserts."""
