"""Reusable relational operators built from Spark DataFrame primitives."""

from . import aggregates, hierarchy, joins, unions, windows

__all__ = ["aggregates", "hierarchy", "joins", "unions", "windows"]
