"""Reconcile a partner's running totals against the stored reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from filmlake.plans.revenue.countries import with_unified_country


def reconcile_reports(
    partner_reports: DataFrame, reports: DataFrame, country_mapping: DataFrame
) -> DataFrame:
    """Count matching, mismatched and single-source dates for each film and market that the partner reports.

    ``gap`` is the difference (partner minus stored) with the largest magnitude; ties go to the earliest date.
    Markets are normalized with ``country_mapping`` from ``countries.build_country_mapping``. Each source
    contributes its maximum total per date. The sources are unioned and aggregated rather than joined,
    so a film may have any number of reports.
    """

    def select_totals(df: DataFrame, source: str) -> DataFrame:
        totals = df.selectExpr(
            "film_id", "country", "date", f"gross_up_to_date AS {source}"
        ).dropna()
        return with_unified_country(totals, country_mapping)

    combined = select_totals(partner_reports, "partner").unionByName(
        select_totals(reports, "stored"), allowMissingColumns=True
    )
    daily_totals = combined.groupBy(
        "film_id", col("country").alias("market"), "date"
    ).agg(F.max("partner").alias("partner"), F.max("stored").alias("stored"))
    gap_struct = "struct(-abs(CAST(partner AS DECIMAL(20)) - stored), date, try_subtract(partner, stored) AS gap)"
    summary = daily_totals.groupBy("film_id", "market").agg(
        expr("count_if(partner = stored) AS equal_days"),
        expr("count_if(partner <> stored) AS differing_days"),
        expr("count_if(stored IS NULL) AS partner_only_days"),
        expr("count_if(partner IS NULL) AS stored_only_days"),
        expr(f"min({gap_struct}) FILTER (WHERE partner <> stored) AS widest"),
    )
    partner_summary = summary.filter(
        "equal_days + differing_days + partner_only_days > 0"
    )
    return partner_summary.withColumns(
        {"gap_date": col("widest.date"), "gap": col("widest.gap")}
    ).drop("widest")
