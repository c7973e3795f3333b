"""staytrace: cohort selection and event-timeline analytics on Spark.

The library selects anchored episodes (intensive-care stays) with inclusion
and exclusion rules timed relative to each episode's start, gathers their
measurements from many wide tables into one numbered timeline, and reports
on it.  Every step is a DataFrame transformation built from native Spark
expressions, so Catalyst and adaptive execution plan it at any scale.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
