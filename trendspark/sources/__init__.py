"""Typed readers of the raw tables and the jobs that clean them into tables."""
