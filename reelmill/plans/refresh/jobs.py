"""Entry point for the scheduled daily refresh job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from reelmill.plans.refresh import stages
from reelmill.sources.workspace import Workspace


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Load new ids, parse the latest pages, store details for currently listed films and report their ratings.

    A failing stage raises and stops the downstream stages. The job is idempotent, so it is safe to rerun.
    ``day`` identifies the run and defaults to the latest scrape date. ``n_fetched`` counts the ids stored
    by that day's run. The report overwrites the ``daily_report`` table.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    day = (
        day
        or workspace.read("cinema_pages").agg(to_date(F.max("scraped_at"))).first()[0]
    )
    run_id = f"refresh {day}"
    workspace.report("daily_refresh/load_ids", **stages.load_ids(workspace))
    workspace.report(
        "daily_refresh/match_programmes", **stages.match_programmes(workspace)
    )
    workspace.report(
        "daily_refresh/store_details", **stages.store_details(workspace, run_id)
    )
    return stages.write_report(workspace, run_id)
