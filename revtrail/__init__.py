"""revtrail: affiliate-revenue analytics on Spark.

The library cleans affiliate orders, web sessions, tracking touches, the finance
commission sheet and accounting invoices; credits each order to the session and
campaign that earned it; reconciles daily commission against invoices; flags
unusual commission days; enforces column contracts and profiles gaps in the
tracking identifiers.  Every operator is a pure function from DataFrames to a
DataFrame, so callers compose them into one logical plan that Catalyst optimises
as a whole.  Nothing in ``revtrail.operators`` triggers a Spark action.

Sub-packages:

* ``sources``   - declared schemas, table readers, export ingestion and the
                  versioned table sink.
* ``functions`` - column expressions shared by the operators (channel, safe
                  division, half-even percentages, UTC dates, text formats).
* ``operators`` - the modelling, reconciliation, anomaly, quality, profiling,
                  graph, sketch and learning operators.
* ``plans``     - runnable jobs: read the raw tables under a folder, run the
                  operators, publish marts.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
