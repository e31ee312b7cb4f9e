"""Station availability analytics on Spark.

Raw bike-share feed records are cleaned into a deduplicated availability
series and a current station dimension, rolled up into hourly and
weekday-by-hour marts, checked with declarative data-quality rules, and
reported on.  Everything is expressed with the DataFrame API so Catalyst
plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
