"""Seller fulfilment metrics for shipping and delivery reliability."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.columns import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    SHIPPING_LIMIT_DATE,
    ESTIMATED_DELIVERY_DATE,
    PURCHASED_AT,
)
from stallbook.functions.calendar import (
    SECONDS_PER_HOUR,
    days_between,
    month_key,
    seconds_between,
)
from stallbook.functions.money import coalesce_zero, safe_divide
from stallbook.functions.status import (
    is_late_delivery,
    event_time_as_of,
    is_delivered,
    is_active_as_of,
    is_unfulfillable,
)
from stallbook.operators.keyed import join_aggregated
from stallbook.operators.ordered import OrderedGroups
from stallbook.operators.orders import filter_delivered, shipments
from stallbook.operators.quantiles import distribution
from stallbook.period import ONE_DAY
from stallbook.sources.scratch import materialize

STAGES = {
    "approval_hours": (PURCHASED_AT, APPROVED_AT),
    "handling_hours": (APPROVED_AT, SHIPPED_AT),
    "transit_hours": (SHIPPED_AT, DELIVERED_AT),
}


def seller_on_time_scorecard(
    orders: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute each seller's on-time delivery rate and rank within its state.

    A late order is attributed to the seller if it missed its shipping deadline, and to the
    carrier if it met it.
    """
    delivered_orders = filter_delivered(
        orders, DELIVERED_AT, ESTIMATED_DELIVERY_DATE
    ).select("order_id", SHIPPED_AT, is_late_delivery().alias("is_late"))
    is_late = F.col("is_late")
    missed_deadline = days_between(SHIPPING_LIMIT_DATE, SHIPPED_AT) > 0
    measures = {
        "n_shipments": F.count("*"),
        "late_by_seller": F.count_if(is_late & missed_deadline),
        "late_by_carrier": F.count_if(is_late & ~missed_deadline),
        "late_unexplained": F.count_if(is_late & missed_deadline.isNull()),
        "on_time_rate": safe_divide(F.count_if(~is_late), F.count("*")),
    }
    scorecards = materialize(
        shipments(delivered_orders, items)
        .groupBy("seller_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(sellers, "seller_id", "left")
        .select("seller_id", "seller_state", *measures)
    )
    rate_distribution = distribution(scorecards, ["seller_state"], "on_time_rate")
    rank = (F.col("group_size") - F.col("at_or_below") + 1).cast("int")
    ranked = join_aggregated(
        scorecards, rate_distribution, ["seller_state", "on_time_rate"]
    )
    return ranked.select(*scorecards.columns, rank.alias("state_rank"))


def order_fulfilment_funnel(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute order counts and mean durations for each fulfilment stage, per seller and month."""
    durations = [
        F.when(
            F.col(end) >= F.col(start), seconds_between(start, end).cast("double")
        ).alias(name)
        for name, (start, end) in STAGES.items()
    ]
    stage_flags = {
        "n_approved": F.col(APPROVED_AT).isNotNull(),
        "n_shipped": F.col(SHIPPED_AT).isNotNull(),
        "n_delivered": F.col(DELIVERED_AT).isNotNull(),
        "n_lost": is_unfulfillable(),
    }
    order_stages = orders.filter(F.col(PURCHASED_AT).isNotNull()).select(
        "order_id",
        month_key(PURCHASED_AT).alias("refym"),
        *(flag.alias(name) for name, flag in stage_flags.items()),
        *durations,
    )
    return (
        shipments(order_stages, items, keep_itemless=True)
        .groupBy("seller_id", "refym")
        .agg(
            F.count("*").alias("n_orders"),
            *(F.count_if(name).alias(name) for name in stage_flags),
            *((F.avg(name) / SECONDS_PER_HOUR).alias(name) for name in STAGES),
        )
    )


def delivery_time_curve(orders: DataFrame, cutoff: date) -> DataFrame:
    """Estimate the cumulative share of orders delivered by days elapsed, per purchase month.

    A mean over delivered orders is biased low for recent months, whose slow orders are still
    open. This Kaplan-Meier estimate treats those orders as right-censored at ``cutoff``.
    Delivered orders with no delivery date, or with one before the purchase, are excluded.
    """
    delivery_date = F.to_date(event_time_as_of(DELIVERED_AT, cutoff))
    elapsed_days = days_between(PURCHASED_AT, F.coalesce(delivery_date, F.lit(cutoff)))
    is_missing_delivery_date = is_delivered() & F.col(DELIVERED_AT).isNull()
    month_window = Window.partitionBy("refym")
    survival_prob = F.product(1 - safe_divide("n_arrived", "n_under_way")).over(
        month_window.orderBy("days")
    )
    return (
        orders.filter(
            is_active_as_of(cutoff) & ~is_missing_delivery_date & (elapsed_days >= 0)
        )
        .groupBy(month_key(PURCHASED_AT).alias("refym"), elapsed_days.alias("days"))
        .agg(F.count("*").alias("n_orders"), F.count(delivery_date).alias("n_arrived"))
        .withColumn(
            "n_under_way", F.sum("n_orders").over(month_window.orderBy(F.desc("days")))
        )
        .withColumn("share_arrived", 1 - survival_prob)
        .filter(F.col("n_arrived") > 0)
        .select("refym", "days", "n_under_way", "n_arrived", "share_arrived")
    )


def seller_late_streaks(
    orders: DataFrame, items: DataFrame, min_length: int
) -> DataFrame:
    """Find each seller's streaks of at least ``min_length`` consecutive missed shipping deadlines.

    Uses gaps and islands: late shipments are grouped by the running count of on-time shipments.
    """
    shipped_orders = orders.filter(F.col(SHIPPED_AT).isNotNull()).select(
        "order_id", SHIPPED_AT
    )
    delays = (
        shipments(shipped_orders, items)
        .filter(F.col(SHIPPING_LIMIT_DATE).isNotNull())
        .select(
            "seller_id",
            SHIPPING_LIMIT_DATE,
            "order_id",
            days_between(SHIPPING_LIMIT_DATE, SHIPPED_AT).alias("delay"),
        )
    )
    is_late = F.col("delay") > 0
    sort_key = F.struct(SHIPPING_LIMIT_DATE, "order_id")
    return (
        OrderedGroups.of(delays, ["seller_id"], [SHIPPING_LIMIT_DATE, "order_id"])
        .with_running_sums(n_punctual=(~is_late).cast("int"))
        .rows()
        .filter(is_late)
        .groupBy("seller_id", "n_punctual")
        .agg(
            F.min(sort_key)["order_id"].alias("first_order_id"),
            F.max(sort_key)["order_id"].alias("last_order_id"),
            F.min(SHIPPING_LIMIT_DATE).alias("first_limit"),
            F.max(SHIPPING_LIMIT_DATE).alias("last_limit"),
            F.count("*").alias("n_shipments"),
            F.max("delay").alias("max_days_late"),
        )
        .filter(F.col("n_shipments") >= min_length)
        .drop("n_punctual")
    )


def seller_record_at_purchase(
    orders: DataFrame, items: DataFrame, lookback_days: int
) -> DataFrame:
    """Compute each seller's delivery metrics over the ``lookback_days`` before each of its orders.

    Rolling metrics are computed once per seller and day from daily counts, then joined to orders.
    """
    is_late = F.when(is_delivered(), is_late_delivery())
    order_dates = orders.select(
        "order_id",
        F.to_date(PURCHASED_AT).alias("purchase_date"),
        F.when(is_late.isNotNull(), F.to_date(DELIVERED_AT)).alias("arrival_date"),
        is_late.alias("is_late"),
    )
    seller_shipments = materialize(
        shipments(order_dates, items).select("seller_id", *order_dates.columns)
    )
    events = F.array(
        F.struct(F.col("purchase_date").alias("day"), F.lit(None).alias("is_late")),
        F.struct(F.col("arrival_date").alias("day"), "is_late"),
    )
    seller_window = Window.partitionBy("seller_id").orderBy(F.unix_date("day"))
    lookback_window = seller_window.rangeBetween(-lookback_days, -1)
    rolling_counts = (
        seller_shipments.select("seller_id", F.inline(events))
        .filter(F.col("day").isNotNull())
        .groupBy("seller_id", "day")
        .agg(
            F.count("is_late").alias("n_arrived"), F.count_if("is_late").alias("n_late")
        )
        .select(
            "seller_id",
            F.col("day").alias("purchase_date"),
            coalesce_zero(F.sum("n_arrived").over(lookback_window)).alias("n_recent"),
            coalesce_zero(F.sum("n_late").over(lookback_window)).alias("n_recent_late"),
        )
    )
    purchases = seller_shipments.select(
        "order_id", "seller_id", "purchase_date"
    ).dropna()
    return join_aggregated(
        purchases, rolling_counts, ["seller_id", "purchase_date"]
    ).withColumn("late_share", safe_divide("n_recent_late", "n_recent"))


def seller_daily_backlog(
    orders: DataFrame, items: DataFrame, cutoff: date
) -> DataFrame:
    """Compute each seller's daily backlog of approved orders awaiting carrier pickup.

    To avoid exploding shipments into one row per waiting day, each emits deltas only when it
    enters the backlog, becomes overdue and exits. Running sums per seller give the daily counts.
    Orders approved on a given day are the oldest from when all earlier orders have exited until
    the last of them exits. These intervals are disjoint and cover exactly the days with a backlog.
    """
    seller_window = Window.partitionBy("seller_id").orderBy("day")
    max_prior_exit_date = F.max("last_leaves").over(
        seller_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_ever_oldest = F.col("oldest_from") < F.col("last_leaves")
    backlog_dates = F.when(
        is_ever_oldest, F.sequence("oldest_from", F.date_sub("last_leaves", 1))
    )
    # Explode each row into one delta row, followed by one row per backlog date to report.
    exploded = (
        _backlog_deltas(orders, items, cutoff)
        .withColumn("oldest_from", F.greatest("day", max_prior_exit_date))
        .withColumnRenamed("day", "since")
        .withColumn(
            "days",
            F.array_prepend(F.coalesce(backlog_dates, F.array()), F.col("since")),
        )
        .select("*", F.posexplode("days").alias("copy", "day"))
    )
    is_delta_row = F.col("copy") == 0
    running_counts = {
        name: F.sum(F.when(is_delta_row, F.col(name))).over(seller_window)
        for name in ("n_waiting", "n_past_limit")
    }
    return (
        exploded.withColumns(running_counts)
        .filter(~is_delta_row)
        .select(
            "seller_id",
            F.col("day").alias("backlog_date"),
            *running_counts,
            days_between("since", "day").alias("oldest_days"),
        )
    )


def _backlog_deltas(orders: DataFrame, items: DataFrame, cutoff: date) -> DataFrame:
    """Compute the net change in waiting and overdue shipments per seller and day.

    ``last_leaves`` is the latest backlog exit date among the orders approved that day.
    """

    def build_delta(day: Column, waiting_delta: int, overdue_delta: int) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(waiting_delta).alias("waiting"),
            F.lit(overdue_delta).alias("past_limit"),
        )

    ship_date = F.to_date(F.coalesce(SHIPPED_AT, DELIVERED_AT))
    backlog_intervals = orders.filter(~is_unfulfillable()).select(
        "order_id",
        F.to_date(APPROVED_AT).alias("starts"),
        F.least(ship_date, F.lit(cutoff + ONE_DAY)).alias("leaves"),
    )
    entry_date = F.col("starts")
    exit_date = F.col("leaves")
    overdue_date = F.date_add(F.to_date(SHIPPING_LIMIT_DATE), 1)
    becomes_overdue = overdue_date < exit_date
    deltas = F.array(
        build_delta(entry_date, 1, 0),
        build_delta(exit_date, -1, 0),
        build_delta(
            F.when(becomes_overdue, F.greatest(entry_date, overdue_date)), 0, 1
        ),
        build_delta(F.when(becomes_overdue, exit_date), 0, -1),
    )
    return (
        shipments(backlog_intervals.filter(entry_date < exit_date), items)
        .select("seller_id", "leaves", F.inline(deltas))
        .filter(F.col("day").isNotNull())
        .groupBy("seller_id", "day")
        .agg(
            F.sum("waiting").alias("n_waiting"),
            F.sum("past_limit").alias("n_past_limit"),
            F.max(F.when(F.col("waiting") > 0, exit_date)).alias("last_leaves"),
        )
    )
