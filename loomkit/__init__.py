"""loomkit: text, log, ranking, graph, sort and checksum jobs as Spark DataFrame plans.

Subpackages:

* ``sources``   – typed readers over tables and raw text, and text/table sinks.
* ``functions`` – column expressions (tokenizers, host cleaners, record parsers).
* ``operators`` – reusable DataFrame operators (ranking, graph, sort, checksum, merge).
* ``plans``     – the end-to-end batch jobs, one function per query.
* ``streaming`` – Structured Streaming versions of the counting and log jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
