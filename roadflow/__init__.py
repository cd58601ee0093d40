"""roadflow: Spark jobs for a road-traffic feed system.

The library turns the raw inputs of a ring-road traffic feed (live incident and
traffic-status messages, landed XML snapshots, the daily-totals history and the
yearly accident CSV files) into typed serving tables, archives and reports.

Layout:

- ``roadflow.functions``: column expressions (text, time, measures, hashing, geo).
- ``roadflow.sources``: readers and decoders that turn raw inputs into typed rows.
- ``roadflow.operators``: DataFrame transformations (lifecycle, congestion, totals...).
- ``roadflow.sinks``: archive, serving-table and document writers.
- ``roadflow.streaming``: Structured Streaming consumers and producers.
- ``roadflow.plans``: ready-made jobs and reports, one function of
  ``(spark, data_dir)`` each, reading the raw tables under ``data_dir``.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code inside Python UDF closures, so executors run the
# same code as the caller whether or not the package is installed on them.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
