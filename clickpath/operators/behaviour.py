"""How tracker users behave over time: step funnels, retention and credited promotions.

Event times have whole seconds, so a user has at most 86,400 different times a
day.  Work on a single user is cut into days first: however large a share of all
events one user holds, no task sees more than a day of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.times import DAY_FMT, DAY_RE, strict_date, strict_timestamp

FUNNEL_STEPS = ("page_view", "加入购物车", "下单", "pay_success")  # viewed, put into the cart, ordered, paid
PAYMENT = "pay_success"
PROMOTIONS = ("click_banner", "push_open", "coupon_get", "share")
DAY_SECONDS = 86_400


def _steps_reached(moments: Column, n_steps: int) -> Column:
    """For each number of steps reached before a day, the number reached after it.

    ``moments`` are the day's events in order, as ``second * n_steps + step``:
    at equal times, earlier steps come first.
    """
    start = F.array(*[F.lit(k) for k in range(n_steps)])

    def advance(reached: Column, moment: Column) -> Column:
        return F.transform(reached, lambda k: k + (k == F.pmod(moment, F.lit(n_steps))).cast("int"))

    return F.aggregate(moments, start, advance)


def user_steps(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Per user with an event of the first step: ``outer_user_id, start_day, reached``.

    A user reaches a step with an event of its name that isn't earlier than the
    one taken for the step before.  Taking the earliest such event each time
    reaches as many steps as any choice.  Each day is reduced to what it does to
    a user who starts it at any step; a user's days are then put together in order.
    """
    if not steps or len(set(steps)) < len(steps):
        raise ValueError("a funnel needs steps of different names")
    n = len(steps)
    number = F.coalesce(*[F.when(F.col("event_name") == name, k) for k, name in enumerate(steps)])
    second = F.unix_timestamp(strict_timestamp(F.col("event_time")))
    moments = events.where(F.col("event_name").isin(*steps)).select("outer_user_id", (second * n + number).alias("moment"))
    first = F.min(F.when(F.pmod("moment", F.lit(n)) == 0, F.col("moment")))
    days = (
        moments.where("moment is not null")
        .groupBy("outer_user_id", F.floor(F.col("moment") / (n * DAY_SECONDS)).alias("day"))
        .agg(F.sort_array(F.collect_set("moment")).alias("moments"), first.alias("first"))
        .select("outer_user_id", "day", "first", _steps_reached(F.col("moments"), n).alias("after"))
    )
    users = days.groupBy("outer_user_id").agg(
        F.min("first").alias("first"), F.sort_array(F.collect_list(F.struct("day", "after"))).alias("days")
    )
    # A user past the last step stays there.
    reached = F.aggregate("days", F.lit(0), lambda k, day: F.coalesce(F.get(day["after"], k), k))
    start_day = F.to_date(F.timestamp_seconds(F.floor(F.col("first") / n)))
    return users.where("first is not null").select("outer_user_id", start_day.alias("start_day"), reached.alias("reached"))


def funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """``start_day, step, event_name, n_users``: how many users who start on a day reach each step."""
    counts = user_steps(events, steps).groupBy("start_day", "reached").agg(F.count(F.lit(1)).alias("n"))
    numbered = F.posexplode(F.array(*[F.lit(name) for name in steps])).alias("place", "event_name")
    return (
        counts.select("start_day", "reached", "n", numbered)
        .groupBy("start_day", (F.col("place") + 1).alias("step"), "event_name")
        .agg(F.sum(F.when(F.col("reached") > F.col("place"), F.col("n")).otherwise(0)).alias("n_users"))
    )


def retention(events: DataFrame) -> DataFrame:
    """``first_day, days_after, n_users, share`` of the users first active on a day who are active on a later one.

    A user costs one value per active day; only events whose day is a real date count.
    """
    day = strict_date(F.col("event_day"), DAY_FMT, DAY_RE).alias("day")
    active = events.select("outer_user_id", day).where("day is not null")
    users = active.groupBy("outer_user_id").agg(F.collect_set("day").alias("days"))
    pairs = users.select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    counts = pairs.groupBy("first", F.datediff("day", "first").alias("days_after")).agg(F.count(F.lit(1)).alias("n_users"))
    cohort = F.max("n_users").over(Window.partitionBy("first"))  # every user is active on the first day
    return counts.select(
        F.date_format("first", DAY_FMT).alias("first_day"), "days_after", "n_users", (F.col("n_users") / cohort).alias("share")
    )


def credited_payments(events: DataFrame, payment: str = PAYMENT, promotions: tuple[str, ...] = PROMOTIONS) -> DataFrame:
    """Every payment with the last promotion that its user responded to before, or at the same second.

    ``events`` has ``outer_user_id, event_id, event_name, event_time`` (text), one row per event.  Returns
    ``outer_user_id, event_id, event_time, promo_name, promo_time``; the last two are null without a
    promotion.  Of several promotions at one time, the smallest name counts.  A payment looks for its
    promotion within its own day, and otherwise takes the last one of the user's earlier days.
    """
    if payment in promotions:
        raise ValueError("a payment can't be its own promotion")
    moments = (
        events.where(F.col("event_name").isin(payment, *promotions))
        .withColumn("event_time", strict_timestamp(F.col("event_time")))
        .where("event_time is not null")
    )
    promos = (
        moments.where(F.col("event_name") != payment)
        .groupBy("outer_user_id", "event_time")
        .agg(F.min("event_name").alias("promo_name"))
        .withColumn("promo", F.struct(F.col("event_time").alias("time"), F.col("promo_name").alias("name")))
        .drop("promo_name")
    )
    payments = moments.where(F.col("event_name") == payment).drop("event_name")
    both = payments.unionByName(promos, allowMissingColumns=True).withColumns(
        {"day": F.to_date("event_time"), "is_payment": F.col("promo").isNull()}
    )
    so_far = Window.partitionBy("outer_user_id", "day").orderBy("event_time").rangeBetween(Window.unboundedPreceding, 0)
    same_day = both.withColumn("promo", F.last("promo", ignorenulls=True).over(so_far)).where("is_payment")
    # A row per user and day: the last promotion of the days before.
    earlier = Window.partitionBy("outer_user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("outer_user_id", "day").agg(F.max("promo").alias("latest"))
    before = days.select("outer_user_id", "day", F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    promo = F.coalesce("promo", "before")
    return same_day.join(before, ["outer_user_id", "day"]).select(
        "outer_user_id", "event_id", "event_time", promo["name"].alias("promo_name"), promo["time"].alias("promo_time")
    )
