"""Reports on the people behind the events of the published table: who comes back, and who is no shopper."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.times import day_of_seconds, local_seconds
from eventlake.operators.shopping import event_kind, event_seconds


def weekly_retention(published: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Of the users first seen in each week, how many are back each later week: first_week, weeks_later, n_users, share.

    Only rows from ``first_day`` to ``last_day`` count (day keys such as '2023/12/01', both
    included), so a wrong clock makes nobody an early user. Weeks begin on Monday. The days
    are partitions, so other days are not read, and each user is one row per week before
    anything is joined or ranked.
    """
    rows = published.where(F.col("date_partition").between(first_day, last_day) & F.col("user_id").isNotNull())
    week = F.to_date(F.date_trunc("week", F.to_date("date_partition", "yyyy/MM/dd")))
    seen = rows.select("user_id", week.alias("week")).distinct()
    seen = seen.withColumn("first_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.datediff("week", "first_week") / 7).cast("int")
    counts = seen.groupBy("first_week", later.alias("weeks_later")).agg(F.count("*").alias("n_users"))
    all_users = F.max(F.when(F.col("weeks_later") == 0, F.col("n_users"))).over(Window.partitionBy("first_week"))
    return counts.withColumn("share", F.col("n_users") / all_users)


def find_crawlers(
    published: DataFrame, per_minute: int = 30, hours_a_day: int = 20, views_without_cart: int = 200
) -> DataFrame:
    """Accounts that behave like programs rather than shoppers, with what gives them away.

    An account is listed if it has ``per_minute`` events in one minute, events in
    ``hours_a_day`` different hours of one local day, or ``views_without_cart`` views and
    never a cart. Columns: user_id, n_events, n_views, n_carts, most_in_minute,
    most_hours_in_day, and signs, an array of 'fast', 'sleepless' and 'never_carts'.
    Repeated lines and lines that came in two files count once; events without a readable
    time or a user don't count. Events are counted by minute, then by day, then by user, so
    that an account with a large part of all events is dealt to many tasks until few rows are left.
    """
    events = published.select("user_id", "user_session", "product_id", event_kind().alias("kind"), event_seconds().alias("at"))
    events = events.where("user_id IS NOT NULL AND at IS NOT NULL").distinct()
    local = local_seconds("at")
    minutes = events.groupBy("user_id", F.floor(local / 60).alias("minute")).agg(
        F.count("*").alias("n_events"), F.count_if(F.col("kind") == "view").alias("n_views"),
        F.count_if(F.col("kind") == "cart").alias("n_carts"))
    totals = [F.sum(c).alias(c) for c in ("n_events", "n_views", "n_carts")]
    hours = F.size(F.collect_set(F.floor(F.col("minute") / 60)))
    days = minutes.groupBy("user_id", day_of_seconds(F.col("minute") * 60).alias("day")).agg(
        *totals, F.max("n_events").alias("most_in_minute"), hours.alias("most_hours_in_day"))
    users = days.groupBy("user_id").agg(
        *totals, F.max("most_in_minute").alias("most_in_minute"), F.max("most_hours_in_day").alias("most_hours_in_day"))
    signs = {
        "fast": F.col("most_in_minute") >= per_minute,
        "sleepless": F.col("most_hours_in_day") >= hours_a_day,
        "never_carts": (F.col("n_carts") == 0) & (F.col("n_views") >= views_without_cart),
    }
    found = F.array_compact(F.array(*(F.when(holds, F.lit(name)) for name, holds in signs.items())))
    return users.withColumn("signs", found).where(F.size("signs") > 0)
