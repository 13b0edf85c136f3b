"""ampline: layered (Bronze, Silver, Gold) electric-vehicle and charging-station
pipelines written as Spark DataFrame and Structured Streaming jobs.

Sub-packages:

* ``functions``  column expressions shared by every layer (JSON positions,
  text normalisation, exact rounding, JSON text builders).
* ``sources``    typed readers and writers: project tables, landed JSON
  documents, materialised and exported tables.
* ``operators``  DataFrame -> DataFrame building blocks: cleansing, change
  data capture, Gold aggregates, reports, data quality and audit.
* ``streaming``  Structured Streaming versions of the incremental steps.
* ``plans``      jobs that compose operators over a set of input tables.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
