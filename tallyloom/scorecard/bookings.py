"""Monthly bookings of won deals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import safe_divide, allocate_evenly, sum_if
from tallyloom.functions.periods import month_start
from tallyloom.operators.joins import lookup
from tallyloom.operators.reshape import unpivot_metrics
from tallyloom.sales import picklists as crm

# Deal-level totals, which must not be double counted when joined to lines.
HEADER_TOTALS = (
    "total_services_net",
    "total_revenues",
    "total_software_net",
    "total_amount",
    "current_arr",
)

# Solution families and solutions with a dedicated bookings metric.
EVENTS_FAMILY = "Conference and Events"
RESIDENT_LIFE_FAMILY = "ResLife"
RESIDENT_LIFE_SOLUTIONS = (
    "Community Management Solution",
    "Conduct Solution",
    "Employment Solution",
)

# Maps each monthly bookings column to its scorecard metric name.
METRIC_NAMES = {
    "software": "Software Bookings",
    "pmc": "PMC Bookings",
    "renewal": "Renewal Bookings",
    "conference": "Conference & Events Bookings",
    "resident_life": "Resident Life Bookings",
    "new_logos": "Off-Campus New Logos",
    "contract_duration": "PMC Contract Duration",
}

_DEAL_COLUMNS = ("record_type_name", "order_type", "close_date", "subscription_term")
_LINE_COLUMNS = (
    "total_price_net",
    "product_family",
    "product_name",
    "solution_family",
    "product_solution",
)


def filter_booked_deals(opportunities: DataFrame, bookings_start: date) -> DataFrame:
    is_won = F.col("stage") == crm.CLOSED_WON
    return opportunities.filter(is_won & (F.col("close_date") >= bookings_start))


def build_booked_lines(
    opportunities: DataFrame, lines: DataFrame, bookings_start: date
) -> DataFrame:
    """Return one row per booked deal and line, with header totals allocated evenly across rows."""
    deals = _summarize_deals(opportunities, lines, bookings_start).select(
        "opportunity_id",
        *_DEAL_COLUMNS,
        "has_lines",
        *(
            allocate_evenly(column, "deal_rows").alias(column)
            for column in HEADER_TOTALS
        ),
    )
    # Use an inner join and a union: an outer join from deals could not split a skewed deal's lines.
    with_lines = lookup(lines, deals, "opportunity_id", "inner")
    without_lines = deals.filter(~F.col("has_lines"))
    return with_lines.unionByName(without_lines, allowMissingColumns=True).select(
        "opportunity_id", "line_item_id", *_DEAL_COLUMNS, *HEADER_TOTALS, *_LINE_COLUMNS
    )


def compute_monthly_bookings(
    opportunities: DataFrame, lines: DataFrame, bookings_start: date
) -> DataFrame:
    """Compute the seven bookings metrics in wide format for months with a software booking.

    A deal's line allocations sum to its header totals, so metrics are aggregated from one row per
    deal. This keeps them exact and avoids shuffling the lines.
    """
    record_type = F.col("record_type_name")
    order_type = F.col("order_type")
    is_direct = record_type.isin(crm.COMMUNITY_RELATIONS, crm.NEW_BUSINESS)
    is_software = is_direct & ~order_type.isin(
        crm.DOWNSELL, crm.OFF_CAMPUS, crm.RENEWAL
    )
    is_expansion = (record_type == crm.COMMUNITY_RELATIONS) & ~order_type.isin(
        crm.DOWNSELL, crm.DEBOOKING, crm.CONVERSION
    )
    is_new_logo = (
        is_direct & (order_type == crm.OFF_CAMPUS) & (F.col("greatest_line_net") >= -1)
    )

    def null_if_zero(column: str) -> Column:
        return F.nullif(F.col(column), F.lit(0))

    uplift = null_if_zero("total_amount") - null_if_zero("current_arr")
    listing_net = F.zeroifnull("total_revenues") - F.zeroifnull("total_services_net")
    amounts = {
        "software": sum_if(is_software, null_if_zero("total_software_net")),
        "pmc": sum_if(_is_listing(), listing_net),
        "renewal": sum_if((record_type == crm.RENEWAL) & (uplift > 0), uplift),
        "conference": sum_if(is_expansion, "events_net"),
        "resident_life": sum_if(is_expansion, "resident_life_net"),
    }
    return (
        _summarize_deals(opportunities, lines, bookings_start)
        .groupBy("plan_month")
        .agg(
            *(amount.cast("double").alias(name) for name, amount in amounts.items()),
            sum_if(is_new_logo, F.lit(1)).alias("new_logos"),
            _line_weighted_term().alias("contract_duration"),
            F.bool_or(is_software).alias("has_software"),
        )
        .filter("has_software")
        .drop("has_software")
    )


def bookings_metrics(
    opportunities: DataFrame, lines: DataFrame, bookings_start: date
) -> DataFrame:
    """Unpivot `compute_monthly_bookings` to the long format used by the scorecard."""
    monthly_bookings = compute_monthly_bookings(
        opportunities, lines, bookings_start
    ).withColumns({"metric_group": F.lit("Bookings"), "data_source": F.lit("CRM")})
    metric_exprs = {
        metric: F.col(name).cast("double") for name, metric in METRIC_NAMES.items()
    }
    id_columns = ["metric_group", "data_source", "plan_month"]
    return unpivot_metrics(
        monthly_bookings, id_columns, metric_exprs, "metric", "actual_value"
    )


def compute_listing_terms(
    opportunities: DataFrame, lines: DataFrame, bookings_start: date
) -> DataFrame:
    """Compute each month's mean listing term per deal and the scorecard's line-weighted mean."""
    listings = _summarize_deals(
        opportunities.filter(_is_listing()), lines, bookings_start
    )
    return listings.groupBy("plan_month").agg(
        F.count("*").alias("opportunities"),
        F.sum("subscription_term").alias("total_term"),
        F.avg("subscription_term").alias("mean_term"),
        _line_weighted_term().alias("line_weighted_term"),
    )


def _summarize_deals(
    opportunities: DataFrame, lines: DataFrame, bookings_start: date
) -> DataFrame:
    """Join booked deals to their line aggregates. A deal without lines counts as one row."""
    family = F.col("solution_family")
    is_resident_life = (family == RESIDENT_LIFE_FAMILY) & F.col(
        "product_solution"
    ).isin(*RESIDENT_LIFE_SOLUTIONS)
    per_deal = lines.groupBy("opportunity_id").agg(
        F.count("*").alias("line_count"),
        F.max("total_price_net").alias("greatest_line_net"),
        sum_if(family == EVENTS_FAMILY, "total_price_net").alias("events_net"),
        sum_if(is_resident_life, "total_price_net").alias("resident_life_net"),
    )
    deals = filter_booked_deals(opportunities, bookings_start).join(
        per_deal, "opportunity_id", "left"
    )
    return deals.withColumns(
        {
            "plan_month": month_start("close_date"),
            "has_lines": F.isnotnull("line_count"),
            "deal_rows": F.coalesce("line_count", F.lit(1)),
        }
    )


def _is_listing() -> Column:
    is_sale = ~F.col("order_type").isin(crm.DOWNSELL, crm.RENEWAL)
    return (F.col("record_type_name") == crm.PMC_LISTING) & is_sale


def _line_weighted_term() -> Column:
    has_listing_term = _is_listing() & F.isnotnull("subscription_term")
    weighted_term = F.col("subscription_term") * F.col("deal_rows")
    return safe_divide(
        sum_if(has_listing_term, weighted_term), sum_if(has_listing_term, "deal_rows")
    )
