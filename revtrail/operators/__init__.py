"""The models and reports, as pure functions from DataFrames to DataFrames.

* ``staging``             - typed, renamed views of the raw sources.
* ``attribution``         - newest order versions, the identity bridge, tiered
                            order attribution and the conversion fact table.
* ``attribution_reports`` - counts, lags, lost links and campaign reports.
* ``reconciliation``      - the daily mart, reconciliation, check rows, rollups.
* ``finance_reports``     - reconciliation reports and the firm scorecard.
* ``anomalies``           - trailing-mean anomaly scoring and reports.
* ``quality``             - column rules and the project's contract tests.
* ``checks``              - quarantine, violations, freshness and check rows.
* ``profiling``           - identifier gaps and distributions.
* ``identity_graph``      - connected identity groups and graph credit.
* ``sketches``            - approximate distinct counts, quantiles, heavy hitters.
* ``learning``            - the session conversion classifier.
* ``forecast``            - daily commission forecasts and their backtest.
"""
