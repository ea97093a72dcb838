"""graphyard: directed property-graph analytics as Spark DataFrame jobs.

Graphs are pairs of DataFrames (vertices with ``id``, edges with ``src`` and ``dst``).
Operators are joins, aggregations and windows, so Spark plans and distributes all the work;
iterative algorithms checkpoint every round in the session's ``spark.checkpoint.dir``.
"""

from graphyard.graph import Graph, property_graph

__all__ = ["Graph", "property_graph"]
