"""rotaflow: relative-rotation analytics for equities on Apache Spark.

Price bars for many securities go in; out come relative-strength trails
(ratio and momentum against a benchmark index), the resampled bars and
percent changes around them, the reference tables that name securities,
and the incremental loads that keep price stores current.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column``)
function so that Catalyst plans the whole job: filters reach the Parquet
scan, dimensions are broadcast only when the planner has checked their
size, and hot keys are pre-aggregated before any shuffle.
"""

__version__ = "0.1.0"
