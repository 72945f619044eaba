"""touchline: football match analytics on Spark.

Ingests league result feeds whose headers drift, gates and loads them into a raw
match table, stages typed matches and builds league tables, recent form and
scoring marts, plus the dashboard reports, data-quality checks and history
views that sit on top of them. Every operator is a DataFrame -> DataFrame
function made of native Spark expressions, so Catalyst plans the whole job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
