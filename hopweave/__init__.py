"""Graph analytics on Spark DataFrames: search, components, triangles and derived algorithms."""

from hopweave.graph import Graph, SimpleGraph

__all__ = ["Graph", "SimpleGraph"]
