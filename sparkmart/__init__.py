"""sparkmart: turn raw relational exports of a question-and-answer community into
a clean, constrained layer and a dimensional warehouse, with Spark doing the work.

Sub-packages:

* ``functions``  column expressions (time conversion, tag parsing, flags)
* ``operators``  reusable DataFrame -> DataFrame operators (joins, keys, integrity, graph)
* ``sources``    raw-table readers, JDBC, literal code tables, publishing
* ``plans``      the clean layer, the warehouse, analytic queries and loads
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
