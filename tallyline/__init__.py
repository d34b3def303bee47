"""Spark jobs over line-oriented feeds: titles and prose, link graphs, visitor logs, posts and taxi trips."""

__version__ = "0.2.0"
