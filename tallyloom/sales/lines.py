"""Filter reportable line items and allocate deal- and account-level measures across them.

Line counts per deal and account are aggregated and joined to the deals, so allocations are
computed once per deal. This avoids holding a large account in a single window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.measures import allocate_evenly
from tallyloom.operators.joins import HotKeys, find_hot_keys, lookup
from tallyloom.operators.ranking import add_row_numbers
from tallyloom.sales import picklists as crm
from tallyloom.sales.cases import latest_cancellations
from tallyloom.sources.scratch import materialize

# Both spellings of the product excluded from sales reports.
EXCLUDED_PRODUCTS = ("CoverPlan", "Cover Plan")

# Maps each allocated measure to the line count column it is divided by.
ALLOCATION_DIVISORS = {
    "cancellation_arr": "account_id_rows",
    "account_beds": "account_short_name_rows",
    "account_total_arr": "account_short_name_rows",
    "current_arr": "opportunity_row_count",
    "full_ramp_value": "opportunity_row_count",
    "quote_beds": "opportunity_row_count",
    "total_amount": "opportunity_row_count",
    "total_revenues": "opportunity_row_count",
    "total_service_hours": "opportunity_row_count",
    "total_services_net": "opportunity_row_count",
}

# Measures whose null allocations are filled with 0.
ZERO_FILL_COLUMNS = ("total_revenues", "total_services_net")

ALLOCATION_COLUMNS = (
    *(f"{measure}_amortized" for measure in ALLOCATION_DIVISORS),
    "account_row_number",
    "opportunity_row_count",
    "opportunity_row_number",
)

# Maximum lines per deal for which row numbers can be collected into a single array.
MAX_COLLECTED_LINES = 5_000

# A line matches its deal only if it has the deal's current close date.
_DEAL_JOIN_KEYS = ["opportunity_id", "close_date"]


def filter_non_test_deals(opportunities: DataFrame) -> DataFrame:
    """Return deals whose account is explicitly flagged as non-test."""
    return opportunities.filter(F.col("account_is_test") == "false")


def filter_reportable_deals(opportunities: DataFrame) -> DataFrame:
    """Return non-test deals, excluding renewals for less than the current ARR."""
    is_below_arr = F.zeroifnull("total_amount") < F.zeroifnull("current_arr")
    is_renewal = F.col("record_type_name").eqNullSafe(crm.RENEWAL)
    return filter_non_test_deals(opportunities).filter(~(is_renewal & is_below_arr))


def join_lines(
    deals: DataFrame, lines: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Inner join reportable lines to their deals."""
    return lookup(
        _filter_reportable_lines(lines), deals, _DEAL_JOIN_KEYS, "inner", hot=hot_keys
    )


def count_lines(deals: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `opportunity_row_count` to `deals`, dropping deals with no reportable lines."""
    counts = _filter_reportable_lines(lines).groupBy(*_DEAL_JOIN_KEYS).count()
    return deals.join(
        counts.withColumnRenamed("count", "opportunity_row_count"), _DEAL_JOIN_KEYS
    )


def amortized_amount(measure: str) -> Column:
    """Return the per-line allocation of a measure in `ALLOCATION_DIVISORS`."""
    allocation = allocate_evenly(measure, ALLOCATION_DIVISORS[measure])
    return F.zeroifnull(allocation) if measure in ZERO_FILL_COLUMNS else allocation


def market_category() -> Column:
    """Return the go-to-market category of a line that has been joined to its deal."""
    order_type = F.col("order_type")
    record_type = F.col("record_type_name")
    is_direct_sale = ~record_type.isin(crm.PARTNER_REVENUES, crm.PMC_LISTING)
    is_expansion = ~order_type.isin(
        crm.NEW, crm.SERVICES_ONLY, crm.RENEWAL, crm.DOWNSELL, crm.OFF_CAMPUS
    )
    category = (
        F.when(
            (order_type == crm.NEW)
            & is_direct_sale
            & (record_type != crm.PARTNER_DEAL),
            "New Logo",
        )
        .when(order_type == crm.CLOUD_MIGRATION, "Cloud Migrations (Upsell)")
        .when(order_type == crm.CONVERSION, "M&A")
        .when(is_expansion & is_direct_sale, "Upsell/Cross-Sell")
    )
    is_product_sale = (F.col("total_revenues") != 0) & (
        F.col("product_family") != crm.SERVICE
    )
    return F.coalesce(F.when(is_product_sale, category), F.lit("Other"))


def materialize_line_counts(deals: DataFrame, lines: DataFrame) -> DataFrame:
    """Materialize `count_lines` with only the columns needed for allocations and row numbers."""
    measures = [measure for measure in ALLOCATION_DIVISORS if measure in deals.columns]
    projected_deals = deals.select(
        *_DEAL_JOIN_KEYS, "account_id", "account_short_name", *measures
    )
    return materialize(count_lines(projected_deals, lines))


def compute_deal_allocations(
    deals_with_counts: DataFrame, account_cases: DataFrame
) -> DataFrame:
    """Compute each deal's per-line allocations and add its account's latest cancellation case.

    `deals_with_counts` is the output of `materialize_line_counts`.
    """

    def count_lines_by(account_key: str) -> DataFrame:
        line_count = F.sum("opportunity_row_count").alias(f"{account_key}_rows")
        return deals_with_counts.groupBy(account_key).agg(line_count)

    cases = latest_cancellations(account_cases).join(
        count_lines_by("account_id"), "account_id"
    )
    return (
        deals_with_counts.transform(lookup, cases, "account_id")
        .transform(lookup, count_lines_by("account_short_name"), "account_short_name")
        .select(
            "opportunity_id",
            "opportunity_row_count",
            "closed_type",
            "case_type",
            "contract_end_date",
            *(
                amortized_amount(measure).alias(f"{measure}_amortized")
                for measure in ALLOCATION_DIVISORS
            ),
        )
    )


def build_numbered_lines(
    deals: DataFrame, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Add row numbers per deal and account to the reportable lines, then join `headers`.

    The lines are numbered first, so that the wide headers are shuffled only once.
    """
    hot_keys = find_hot_keys(lines, "line_item_id", ["opportunity_id"])
    reportable_lines = join_lines(
        deals.select(*_DEAL_JOIN_KEYS, "account_short_name"), lines, hot_keys
    )
    large_deals = deals.filter(F.col("opportunity_row_count") > MAX_COLLECTED_LINES)
    if "opportunity_id" not in hot_keys.salts and large_deals.isEmpty():
        numbered = _number_lines_by_deal(deals, lines, reportable_lines, hot_keys.rows)
        return numbered.join(headers, "opportunity_id", "left")

    partition_keys = {
        "opportunity_row_number": ["opportunity_id"],
        "account_row_number": ["account_short_name"],
    }
    numbered = add_row_numbers(
        reportable_lines, partition_keys, ["line_item_id"], row_bound=hot_keys.rows
    )
    projected_lines = numbered.drop("close_date", "account_short_name")
    return lookup(projected_lines, headers, "opportunity_id", hot=hot_keys)


def compute_line_allocations(
    opportunities: DataFrame, lines: DataFrame, account_cases: DataFrame
) -> DataFrame:
    """Return the IDs and `ALLOCATION_COLUMNS` of every reportable line."""
    deals_with_counts = materialize_line_counts(
        filter_reportable_deals(opportunities), lines
    )
    allocated = build_numbered_lines(
        deals_with_counts,
        lines,
        compute_deal_allocations(deals_with_counts, account_cases),
    )
    return allocated.select("line_item_id", "opportunity_id", *ALLOCATION_COLUMNS)


def _number_lines_by_deal(
    deals: DataFrame, lines: DataFrame, reportable_lines: DataFrame, row_bound: int
) -> DataFrame:
    """Add deal and account row numbers to the reportable lines of small deals, partitioned by deal.

    Only IDs are numbered within accounts, so full rows are shuffled once. Both row numbers are
    ordered by line ID, so a deal's n-th line takes the n-th of that deal's account row numbers.
    """
    line_ids = materialize(
        reportable_lines.select("opportunity_id", "line_item_id", "account_short_name")
    )
    partition_keys = {"account_row_number": ["account_short_name"]}
    account_row_numbers = (
        add_row_numbers(line_ids, partition_keys, ["line_item_id"], row_bound=row_bound)
        .groupBy("opportunity_id")
        .agg(F.sort_array(F.collect_list("account_row_number")).alias("numbers"))
    )
    deal_dates = deals.select("opportunity_id", F.col("close_date").alias("deal_date"))
    # Use datediff: an equality would become a join key, so the join would also partition by date.
    is_current = F.datediff("close_date", "deal_date") == 0
    deal_row_number = F.row_number().over(
        Window.partitionBy("opportunity_id").orderBy("line_item_id")
    )
    return (
        _filter_reportable_lines(lines)
        .join(deal_dates, "opportunity_id")
        .filter(is_current)
        .withColumn("place", deal_row_number)
        .join(account_row_numbers, "opportunity_id")
        .withColumn("opportunity_row_number", F.col("place").cast("bigint"))
        .withColumn("account_row_number", F.element_at("numbers", F.col("place")))
        .drop("close_date", "deal_date", "place", "numbers")
    )


def _filter_reportable_lines(lines: DataFrame) -> DataFrame:
    for product_name in EXCLUDED_PRODUCTS:
        lines = lines.filter(~F.col("product_name").contains(product_name))
    return lines.withColumn("close_date", F.col("opportunity_close_date"))
