"""What visitors do: sessions and the funnel from viewing to buying.

A user can have any number of events, so no step needs all events of a user
in one task: events are ordered within short spans of time, and only one row
for each span is ordered across them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.functions.dates import MICROS_PER_DAY, epoch_micros_of, whole_days
from basketlens.sources.tables import read_table

MICROS_PER_MINUTE = 60_000_000
#: A session ends after this many minutes without an event.
SESSION_GAP_MINUTES = 30
#: Events of one user that are ordered at once span at most this long.
SPAN_MICROS = 60 * MICROS_PER_MINUTE
#: Days in which a visitor has to go on to the next steps.
FUNNEL_DAYS = 7


def _timed_events(events: DataFrame, *columns: str) -> DataFrame:
    """(user_id, at, ...) of events with a user and a time; `at` is in microseconds, UTC."""
    return events.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
        "user_id", epoch_micros_of(events, "ts").alias("at"), *columns
    )


def _starts(rows: DataFrame, group: Window, begin: str, end: Column, gap_micros: int) -> Column:
    """The `begin` of the first row of each run in which rows begin at most `gap_micros` after all ends before."""
    ordered = group.orderBy(begin)
    before = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return F.when(before.isNull() | (F.col(begin) - before > gap_micros), F.col(begin))


def user_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per visit of a user: first and last event, events and purchases.

    A visit goes on while each event comes at most `gap_minutes` after the one
    before, over midnight too. Events count by distinct event_id, purchases are
    events of type 'purchase'. Events without user or time are left out.

    Runs are found within spans of an hour first. What remains, a few runs an hour
    at most, is joined over the spans of each user.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    purchase = F.when(F.col("event_type") == "purchase", F.col("event_id")).alias("purchase_id")
    timed = _timed_events(events, "event_id", purchase).withColumn("span", F.floor(F.col("at") / SPAN_MICROS))
    within = Window.partitionBy("user_id", "span")
    started = timed.withColumn("starts", _starts(timed, within, "at", F.col("at"), gap))
    so_far = Window.unboundedPreceding, Window.currentRow
    runs = started.withColumn("run", F.max("starts").over(within.orderBy("at").rangeBetween(*so_far))).drop("starts")
    ends = runs.groupBy("user_id", "run").agg(F.max("at").alias("end"))
    by_user = Window.partitionBy("user_id")
    sessions = (
        ends.withColumn("starts", _starts(ends, by_user, "run", F.col("end"), gap))
        .withColumn("session", F.max("starts").over(by_user.orderBy("run").rowsBetween(*so_far)))
        .select("user_id", "run", "session")
    )
    return (
        runs.join(sessions, ["user_id", "run"])
        .groupBy("user_id", "session")
        .agg(
            F.max("at").alias("end"),
            F.count_distinct("event_id").alias("events"),
            F.count_distinct("purchase_id").alias("purchases"),
        )
        .select(
            "user_id",
            F.timestamp_micros("session").alias("session_start"),
            F.timestamp_micros("end").alias("session_end"),
            "events",
            "purchases",
        )
    )


def _with_next(timed: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the smallest `value` among the later events of the same user; null values do not count.

    Later events of the same day are looked through in order. All later days of
    the user come in as one row each.
    """
    valued = timed.withColumn("_day", whole_days(F.col("at"))).withColumn("_value", value)
    later_today = Window.partitionBy("user_id", "_day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("user_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        valued.groupBy("user_id", "_day")
        .agg(F.min("_value").alias("_first"))
        .select("user_id", "_day", F.min("_first").over(later_days).alias("_later"))
    )
    return (
        valued.withColumn("_today", F.min("_value").over(later_today))
        .join(days, ["user_id", "_day"])
        .select(*timed.columns, F.coalesce("_today", "_later").alias(name))
    )


def purchase_funnel(events: DataFrame, days: int = FUNNEL_DAYS) -> DataFrame:
    """Per UTC day, how many users viewed, then clicked, then bought within `days` of that view.

    Each step has to come later than the one before; other events may lie between.
    The next click after a view, and the next purchase after that click, decide: a
    later click never leads to an earlier purchase. A user counts once per day and step.
    """
    steps = _timed_events(events.where(F.col("event_type").isin("view", "click", "purchase")), "event_type").distinct()
    at, kind = F.col("at"), F.col("event_type")
    bought = _with_next(steps, F.when(kind == "purchase", at), "purchase_at")
    clicked = _with_next(bought, F.when(kind == "click", F.struct("at", "purchase_at")), "click")
    in_time = at + days * MICROS_PER_DAY
    per_user = (
        clicked.where(kind == "view")
        .groupBy(F.date_from_unix_date(whole_days(at).cast("int")).alias("day"), "user_id")
        .agg(
            F.max(F.col("click.at") <= in_time).alias("clicked"),
            F.max(F.col("click.purchase_at") <= in_time).alias("bought"),
        )
    )
    return per_user.groupBy("day").agg(
        F.count("*").alias("viewers"), F.count_if("clicked").alias("clickers"), F.count_if("bought").alias("buyers")
    )


def user_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_sessions(read_table(spark, folder, "events"))


def purchase_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_funnel(read_table(spark, folder, "events"))


USER_SESSIONS_SQL = """
WITH timed AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY ts) AS session
    FROM timed
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchases
FROM numbered
GROUP BY user_id, session
"""

PURCHASE_FUNNEL_SQL = """
WITH steps AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
views AS (SELECT CAST(ts AS DATE) AS day, user_id, ts FROM steps WHERE event_type = 'view'),
clicks AS (
    SELECT v.day, v.user_id, v.ts, c.ts AS clicked_at
    FROM views v JOIN steps c ON c.user_id = v.user_id AND c.event_type = 'click'
         AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 7 DAY
),
purchases AS (
    SELECT c.day, c.user_id
    FROM clicks c JOIN steps p ON p.user_id = c.user_id AND p.event_type = 'purchase'
         AND p.ts > c.clicked_at AND p.ts <= c.ts + INTERVAL 7 DAY
)
SELECT day, count(DISTINCT user_id) AS viewers,
       (SELECT count(DISTINCT user_id) FROM clicks c WHERE c.day = v.day) AS clickers,
       (SELECT count(DISTINCT user_id) FROM purchases p WHERE p.day = v.day) AS buyers
FROM views v
GROUP BY day
"""
