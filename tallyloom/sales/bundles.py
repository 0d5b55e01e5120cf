"""Market basket analysis of won deals: frequent product bundles and cross-sell rules."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import safe_divide
from tallyloom.sales.lines import join_lines, filter_reportable_deals
from tallyloom.sales.picklists import CLOSED_WON
from tallyloom.sources.scratch import materialize

MIN_SHARE, MIN_DEALS = 0.005, 5


def build_won_baskets(opportunities: DataFrame, lines: DataFrame) -> DataFrame:
    """Collect each won reportable deal's distinct products as `items`, bounded by catalog size."""
    won_deals = filter_reportable_deals(opportunities).filter(
        F.col("stage") == CLOSED_WON
    )
    won_lines = join_lines(won_deals, lines.filter(F.isnotnull("product_id")))
    return won_lines.groupBy("opportunity_id").agg(
        F.collect_set("product_id").alias("items")
    )


def mine_cross_sell_rules(
    baskets: DataFrame, min_share: float = MIN_SHARE, min_deals: int = MIN_DEALS
) -> DataFrame:
    """Mine association rules that predict each product in a frequent itemset from the others.

    An itemset of any size is frequent if it appears in at least `min_share` of the baskets and at
    least `min_deals` baskets. FP-growth finds these without enumerating each basket's subsets.
    """
    baskets = materialize(baskets.select("items"))
    basket_count = baskets.count()
    min_count = max(min_deals, ceil(Fraction(str(min_share)) * basket_count), 1)
    # Spark rounds minSupport up to a basket count; subtract 0.5 to avoid floating-point error.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    training_df = baskets if basket_count >= min_count else baskets.limit(0)
    raw_itemsets = FPGrowth(minSupport=min_support).fit(training_df).freqItemsets
    itemsets = materialize(
        raw_itemsets.select(F.sort_array("items").alias("items"), "freq")
    )

    rules = itemsets.filter(F.size("items") > 1).select(
        "items", F.col("freq").alias("deals"), F.explode("items").alias("added_product")
    )
    consequent = F.col("added_product")
    rule_columns = {
        "base": F.array_remove("items", consequent),
        "added": F.array(consequent),
    }
    confidence = safe_divide("deals", "base_deals")
    return (
        rules.withColumns(rule_columns)
        .join(itemsets.toDF("base", "base_deals"), "base")
        .join(itemsets.toDF("added", "added_deals"), "added")
        .select(
            F.array_join("base", " + ").alias("base_products"),
            "added_product",
            F.size("items").alias("bundle_size"),
            "deals",
            "base_deals",
            confidence.alias("confidence"),
            safe_divide(
                confidence, safe_divide("added_deals", F.lit(basket_count))
            ).alias("lift"),
        )
    )
