"""Public-service request counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.topk import top_k

# Status of a refused request.
REFUSED = "отклонена"


def service_counts(requests: DataFrame) -> DataFrame:
    """Rows per exact service name; null names form one group and every row counts."""
    return requests.groupBy("service_name").agg(F.count("*").alias("n"))


def top_services(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest groups of :func:`service_counts`; the null group competes too."""
    return top_k(service_counts(requests), k, [F.col("n").desc(), F.col("service_name").asc_nulls_last()])


def approx_top_services(requests: DataFrame, k: int = 10) -> DataFrame:
    """About the ``k`` most requested services, from a bounded-size frequent-items sketch."""
    from feedmart.operators.approx import approx_top_counts
    return approx_top_counts(requests.select("service_name"), "service_name", k)


def service_bulletin(requests: DataFrame) -> DataFrame:
    """Requests and refusals per month: by service and district, by service, by district and in all (``level``).

    Repeated rows of a request count once. A column that a level does not group by is null, as is the group of nulls.
    """
    month = F.trunc(F.col("requested_at").cast("date"), "month")
    refused = F.coalesce(F.col("status") == REFUSED, F.lit(False))
    distinct = requests.select("request_id", month.alias("month"), "service_name", "district", refused.alias("refused")).distinct()
    # Counted by pair first, so that the totals add up few rows.
    pairs = distinct.groupBy("month", "service_name", "district").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("refused").alias("r"))
    m, s, d = F.col("month"), F.col("service_name"), F.col("district")
    totals = pairs.groupingSets([[m, s, d], [m, s], [m, d], [m]], m, s, d).agg(
        F.grouping("service_name").alias("no_service"), F.grouping("district").alias("no_district"),
        F.sum("n").alias("n_requests"), F.sum("r").alias("n_refused"))
    all_services, all_districts = F.col("no_service") == 1, F.col("no_district") == 1
    level = (F.when(all_services & all_districts, "month").when(all_services, "district").when(all_districts, "service")
             .otherwise("service_district"))
    return totals.select("month", level.alias("level"), "service_name", "district", "n_requests", "n_refused")
