"""The behaviour measures of accounts, from their raw visits and purchases.

A visit is a run of an account's events without a long gap. Visits are found in two steps, so
that no task has to sort all events of one busy account: within each hour, then over the
first and last events of its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / 1e6


def find_visits(events: DataFrame, gap_hours: float = 6) -> DataFrame:
    """``user_id, begin, end, n_events`` of every longest run of a user's events without a gap
    above ``gap_hours``. ``events`` has ``user_id`` and ``ts``."""
    hourly = events.select("user_id", "ts", F.date_trunc("hour", "ts").alias("hour"))
    of_hour, hours = Window.partitionBy("user_id", "hour").orderBy("ts"), Window.partitionBy("user_id").orderBy("hour")
    is_far = lambda before: _seconds(before, F.col("ts")) > gap_hours * 3600
    # A first event of an hour needs the hours before; they tell by their last event.
    spans = hourly.groupBy("user_id", "hour").agg(F.min("ts").alias("ts"), F.max("ts").alias("last"))
    before = F.lag("last").over(hours)
    opens = F.when(before.isNull() | is_far(before), F.col("ts"))
    marked = hourly.withColumn("_before", F.lag("ts").over(of_hour))
    inside = marked.filter(is_far(F.col("_before"))).groupBy("user_id", "hour").agg(F.max("ts").alias("inner"))
    known = spans.withColumn("opens", opens).join(inside, ["user_id", "hour"], "left")
    begun = F.last(F.coalesce("inner", "opens"), ignorenulls=True).over(hours.rowsBetween(Window.unboundedPreceding, -1))
    known = known.select("user_id", "hour", F.coalesce("opens", begun).alias("carried"))
    own = F.last(F.when(is_far(F.col("_before")), F.col("ts")), ignorenulls=True).over(of_hour.rowsBetween(Window.unboundedPreceding, 0))
    visits = marked.withColumn("_own", own).join(known, ["user_id", "hour"]).groupBy("user_id", F.coalesce("_own", "carried").alias("begin"))
    return visits.agg(F.max("ts").alias("end"), F.count("*").alias("n_events"))


def behaviour_measures(events: DataFrame, gap_hours: float = 6) -> DataFrame:
    """One row per user: the eleven measures that risk labelling and scoring start from.

    Means are taken over the days or weeks with visits, or with purchases for money and
    buying; a measure is null where nothing counts. Visits belong to the day and ISO week in
    which they begin; work time is Monday to Friday from 9 to 18 o'clock. Bets are multiples
    ``k`` in the purchase's properties. Rows without a user or time are left out; exact copies
    count once."""
    events = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).distinct()
    visits = find_visits(events, gap_hours)
    at_work = (F.weekday("begin") < 5) & F.hour("begin").between(9, 17)
    week = F.date_trunc("week", "begin")
    by_day = visits.groupBy("user_id", week.alias("week"), F.to_date("begin").alias("day")).agg(
        F.count("*").alias("visits"), F.sum(_seconds(F.col("begin"), F.col("end"))).alias("seconds"),
        F.count_if(F.col("n_events") >= 3).alias("long"), F.count_if(at_work).alias("work"), F.count_if(~at_work).alias("off"),
    )
    visiting = by_day.groupBy("user_id").agg(
        F.avg("visits").alias("avgdailyvisit"), F.avg("seconds").alias("avgdailyvisittime"),
        (F.sum("long") / F.sum("visits")).alias("ratioofvisitwith3page"), F.avg("work").alias("avgdailyvisitsatworktime"),
        F.avg("off").alias("avgdailyvisitsatofftime"), (F.sum("off") / F.count_distinct("week")).alias("avgweekvisitsatofftime"),
    )
    value = F.when(F.col("value").isNull() | F.isnan("value"), 0.0).otherwise(F.col("value"))
    multiple = F.get_json_object("props", "$.k").try_cast("double")
    bought = events.filter(F.col("event_type") == "purchase").groupBy("user_id", F.date_trunc("week", "ts").alias("week"), F.to_date("ts").alias("day"))
    bought = bought.agg(
        F.sum(value).alias("money"), F.count("*").alias("n"), F.sum(multiple).alias("multiples"),
        F.count(multiple).alias("n_multiples"), F.max(multiple).alias("most"),
    )
    buying = bought.groupBy("user_id").agg(
        F.avg("money").alias("avgdailymoney"), F.max("money").alias("maxdailymoney"),
        F.try_divide(F.sum("multiples"), F.sum("n_multiples")).alias("avgbetmultiple"), F.max("most").alias("maxbetmultiple"),
        (F.sum("n") / F.count_distinct("week")).alias("avgweekbuycount"),
    )
    return visiting.join(buying, "user_id", "left").select(
        F.col("user_id").cast("string").alias("account"), "avgdailyvisit", "avgdailyvisittime", "ratioofvisitwith3page",
        "avgdailyvisitsatworktime", "avgdailyvisitsatofftime", "avgdailymoney", "avgweekvisitsatofftime", "maxdailymoney",
        "avgbetmultiple", "maxbetmultiple", "avgweekbuycount",
    )
