"""The whole build: stage the sources, publish the four marts, run all tests.

Marts are built in dependency order and each later mart reads the published
version of the one before it, so what the reconciliation sees is exactly what
readers of the daily mart see.  Every mart is published as a whole new version
(see ``revtrail.sources.sinks``): readers never see a mix of old and new rows,
and a run stopped part-way and started again commits the same four tables.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.operators import reconciliation as recon
from revtrail.operators import staging
from revtrail.operators.quality import PROJECT_RULES
from revtrail.plans.common import attribution_models, output_path, publish, run_and_report
from revtrail.plans.finance import RUN_AT
from revtrail.sources.tables import read_sources

MARTS = [
    "f_conversion_attribution",
    "f_commission_daily",
    "f_commission_reconciliation",
    "f_dq_commission_checks",
]


def build_all_marts(
    spark: SparkSession,
    root: str,
    run_at: str | _dt.datetime | None = RUN_AT,
    out: str | None = None,
) -> DataFrame:
    """Build and publish the four marts under ``out``, then run the 34 tests.

    Returns one row per mart with the number of rows written, counted from the
    published versions.  Test results are published under ``out/contract_tests``;
    failures are logged and never stop the build.
    """
    base = output_path(spark, "marts", out)
    raw = read_sources(
        spark, root, ["checkouts", "touches", "web_sessions", "firms", "ledger", "invoices"]
    )
    models = attribution_models(raw)
    models["stg_ledger"] = staging.stage_ledger(raw["ledger"])
    stg_invoices = staging.stage_invoices(raw["invoices"])

    # The bridge feeds both the facts and its own tests; keep it for the second use.
    bridge = models["links"].persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = {}
        written["f_conversion_attribution"] = publish(
            models["conversion_facts"], posixpath.join(base, "f_conversion_attribution")
        )
        written["f_commission_daily"] = publish(
            recon.commission_daily(models["stg_ledger"]), posixpath.join(base, "f_commission_daily")
        )
        written["f_commission_reconciliation"] = publish(
            recon.reconciliation_facts(
                recon.reconcile_commission(written["f_commission_daily"], stg_invoices)
            ),
            posixpath.join(base, "f_commission_reconciliation"),
        )
        written["f_dq_commission_checks"] = publish(
            recon.reconciliation_checks(written["f_commission_reconciliation"], run_at),
            posixpath.join(base, "f_dq_commission_checks"),
        )

        tested = dict(
            models,
            bridge=bridge,
            conversion_facts=written["f_conversion_attribution"],
            commission_daily=written["f_commission_daily"],
            dq_checks=written["f_dq_commission_checks"],
        )
        run_and_report(
            tested, sorted({r.model for r in PROJECT_RULES}), posixpath.join(base, "contract_tests")
        )
    finally:
        bridge.unpersist()
    counts = [
        written[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in MARTS
    ]
    return reduce(DataFrame.unionByName, counts)
