"""Typed readers of the raw tables and sinks that store results."""
