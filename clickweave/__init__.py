"""clickweave: click-stream analytics on Apache Spark.

Login, logout and button events are read from a Kafka-shaped topic table or
from typed click files, validated, and then

* filtered by expression or SQL (``operators.selection``),
* matched against ordered two-step patterns such as short sessions and
  credit-card interest (``operators.patterns``),
* turned into running counters per event kind that are kept as time series
  (``operators.counters``), and
* served to dashboard requests over those series (``operators.dashboard``).

Every job is a DataFrame plan; ``plans`` holds batch jobs that read a folder of
Parquet tables and ``streaming`` holds their Structured Streaming forms.
"""

__version__ = "0.1.0"
