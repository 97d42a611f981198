"""Validate, train, serve and audit a tabular classifier on Apache Spark."""

from coppice.spec import ForestSettings, Gate, SplitSettings, TableSpec

__all__ = ["ForestSettings", "Gate", "SplitSettings", "TableSpec"]
