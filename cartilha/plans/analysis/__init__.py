"""Analyses of results against targets by year, territory and school context."""
