"""salesmart: a Spark-native retail sales analytics library.

Raw (bronze) retail tables are checked, cleaned, deduplicated and joined into
an enriched sales fact (silver), summarised into gold tables, and reported on.
Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark's own DataFrame API, so Catalyst plans it and the work is distributed.
"""

__version__ = "0.1.0"
