"""Composite reports: snapshot pipeline, detection query, lifecycle reports."""
