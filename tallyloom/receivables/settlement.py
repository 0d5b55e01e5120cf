"""Cash application: match credits to the bills they settle.

FIFO allocation needs no loop. Separate running totals of an account's bills and credits give each
entry a cumulative amount interval, and a credit is applied to every bill whose interval overlaps
its own. The running totals are computed in slices, so they tolerate any skew across accounts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup
from tallyloom.operators.ranking import add_row_numbers, add_running_totals
from tallyloom.operators.reshape import union_by_name
from tallyloom.sources.scratch import materialize

# A credit settles only bills of the same customer and billing entity.
ACCOUNT_KEYS = ("account_id", "entity")

_ENTRY_AMOUNT_TYPE = "decimal(18,2)"
_FIFO_ORDER = ("undated", "day", "entry_id")


def get_entries_as_of(receivable_entries: DataFrame, as_of: date) -> DataFrame:
    """Return distinct entries that have an amount and are undated or dated on or before `as_of`.

    Positive entries are bills and negative entries are credits. For a credit, `day` is the entry
    date. For a bill, it is the due date, falling back to the entry date plus any payment terms.
    """
    entry_date = F.col("entry_date")
    is_bill = F.col("amount") > 0
    due_date = F.coalesce(
        "due_date", F.date_add(entry_date, F.zeroifnull("terms_days"))
    )
    filtered = receivable_entries.filter(
        F.isnotnull("amount") & (entry_date.isNull() | (entry_date <= as_of))
    )
    return filtered.select(
        "entry_id",
        "entry_type",
        "account_id",
        F.col("subsidiary").alias("entity"),
        "entry_date",
        F.when(is_bill, due_date).otherwise(entry_date).alias("day"),
        "amount",
        "applies_to_id",
        "opportunity_id",
    ).distinct()


def apply_cash(entries: DataFrame) -> DataFrame:
    """Allocate credits to bills from `get_entries_as_of`, returning amounts applied and days late.

    Credits are first applied, in order, to the bills they reference (`basis` "named"). Remaining
    credit is applied to open bills, earliest due first ("oldest"). Any excess becomes a row
    without a bill ("unapplied"). Undated entries sort last, and ties are broken by entry ID.
    """
    row_count = entries.count()
    items = entries.filter(F.col("amount") != 0).select(
        *ACCOUNT_KEYS,
        "entry_id",
        "day",
        "applies_to_id",
        F.isnull("day").alias("undated"),
        (F.col("amount") > 0).alias("is_bill"),
        F.abs("amount").alias("size"),
    )
    reference_matches = materialize(_match_by_reference(items, row_count))
    matches = union_by_name(
        [
            reference_matches,
            _match_fifo(_get_remaining_balances(items, reference_matches), row_count),
        ]
    )
    return matches.select(
        "credit_id",
        "bill_id",
        *ACCOUNT_KEYS,
        "basis",
        F.col("paid").cast(_ENTRY_AMOUNT_TYPE).alias("applied_amount"),
        F.datediff("credit_day", "bill_day").alias("days_late"),
    )


def _match_by_reference(items: DataFrame, row_bound: int) -> DataFrame:
    bills = items.filter("is_bill").select(
        *ACCOUNT_KEYS,
        *(F.col(name).alias(f"bill_{name}") for name in ("entry_id", "day", "size")),
    )
    credits = items.filter(~F.col("is_bill") & F.isnotnull("applies_to_id"))
    candidates = lookup(
        credits.withColumnRenamed("applies_to_id", "bill_id"),
        bills.withColumnRenamed("bill_entry_id", "bill_id"),
        ["bill_id", *ACCOUNT_KEYS],
        "inner",
        nulls_match=True,
    )
    amount = F.col("size")
    running_total = F.col("claimed")
    return (
        add_running_totals(
            candidates,
            {"claimed": ["bill_id"]},
            _FIFO_ORDER,
            amount,
            row_bound=row_bound,
        )
        .select(
            *ACCOUNT_KEYS,
            F.col("entry_id").alias("credit_id"),
            F.col("day").alias("credit_day"),
            "bill_id",
            "bill_day",
            F.lit("named").alias("basis"),
            (F.least(running_total, "bill_size") - (running_total - amount)).alias(
                "paid"
            ),
        )
        .filter(F.col("paid") > 0)
    )


def _get_remaining_balances(items: DataFrame, matches: DataFrame) -> DataFrame:
    entry_id = F.explode(F.array("credit_id", "bill_id"))
    applications = matches.select(entry_id.alias("entry_id"), "paid")
    applied_totals = applications.groupBy("entry_id").agg(F.sum("paid").alias("used"))
    return (
        items.join(applied_totals, "entry_id", "left")
        .withColumn(
            "size", (F.col("size") - F.zeroifnull("used")).cast(_ENTRY_AMOUNT_TYPE)
        )
        .filter(F.col("size") > 0)
        .drop("used", "applies_to_id")
    )


def _match_fifo(items: DataFrame, row_bound: int) -> DataFrame:
    """Match credits to bills in FIFO order by overlapping their cumulative amount intervals.

    Each overlap ends where one of its two items ends. That item's counterpart is the next item
    of the opposite type, ordered by interval end.
    """
    partition_keys = [*ACCOUNT_KEYS, "is_bill"]
    intervals = add_running_totals(
        items, {"end": partition_keys}, _FIFO_ORDER, F.col("size"), row_bound=row_bound
    )
    intervals = materialize(intervals.withColumn("start", F.col("end") - F.col("size")))
    rank_partitions = {"place": partition_keys, "place_of_both": ACCOUNT_KEYS}
    ranked = materialize(
        add_row_numbers(
            intervals, rank_partitions, ["end", "entry_id"], row_bound=row_bound
        )
    )

    counterparts = ranked.select(
        *ACCOUNT_KEYS,
        (~F.col("is_bill")).alias("is_bill"),
        "place",
        F.struct("entry_id", "day", "start").alias("partner"),
    )
    with_counterpart_rank = ranked.withColumn(
        "place", F.col("place_of_both") - F.col("place") + 1
    )

    def select_field(use_own_row: Column, name: str) -> Column:
        return F.when(use_own_row, F.col(name)).otherwise(F.col("partner")[name])

    is_bill = F.col("is_bill")
    applied = lookup(
        with_counterpart_rank,
        counterparts,
        ["place", *partition_keys],
        "inner",
        nulls_match=True,
    ).select(
        *ACCOUNT_KEYS,
        select_field(~is_bill, "entry_id").alias("credit_id"),
        select_field(~is_bill, "day").alias("credit_day"),
        select_field(is_bill, "entry_id").alias("bill_id"),
        select_field(is_bill, "day").alias("bill_day"),
        F.lit("oldest").alias("basis"),
        (F.col("end") - F.greatest("start", "partner.start")).alias("paid"),
    )

    bill_totals = (
        ranked.filter(is_bill).groupBy(*ACCOUNT_KEYS).agg(F.max("end").alias("owed"))
    )
    unapplied = lookup(
        ranked.filter(~is_bill), bill_totals, ACCOUNT_KEYS, nulls_match=True
    ).select(
        *ACCOUNT_KEYS,
        F.col("entry_id").alias("credit_id"),
        F.lit("unapplied").alias("basis"),
        (F.col("end") - F.greatest("start", "owed")).alias("paid"),
    )
    return union_by_name([applied, unapplied]).filter(F.col("paid") > 0)
