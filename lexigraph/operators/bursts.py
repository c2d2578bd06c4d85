"""Bursts: spans of hours in which a term is used far more than usual.

Each hour with tweets speaks for or against a burst of a term: its gain is the logarithm
of how much better twice the term's usual share explains the hour's tweets.  Starting a
burst costs the logarithm of the number of hours.  The bursts of a term are those whose
gains, less these costs, sum to the most.

Hours without the term only ever lose, so a burst begins and ends with an hour that has
it, and the best choice is found in one pass over these hours.  The reporting range bounds
their number, so the list of one term stays small however often it is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.tokens import tokens
from lexigraph.functions.tweet_time import hour_label
from lexigraph.operators.timeline import hourly_events
from lexigraph.session import checkpointed

_BURSTS = "array<struct<first_hour:string,last_hour:string,tweets:bigint,weight:double>>"
_CLOSED = f"struct<total:double,unused:int,bursts:{_BURSTS}>"
_OPEN = f"struct<total:double,unused:int,first_hour:string,tweets:bigint,weight:double,bursts:{_BURSTS}>"


def _hours(counts: DataFrame) -> DataFrame:
    """Each hour with its tweets, its place in time, and the number of hours and tweets in all."""
    before = Window.orderBy("month", "day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    return counts.where("term IS NULL").select(
        "month",
        "day",
        "hour",
        F.col("n").alias("d"),
        F.count("*").over(before).cast("int").alias("at"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.count("*").over(every).alias("n_hours"),
        F.sum("n").over(every).alias("n_tweets"),
    )


def _given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _best_bursts(hours: Column, other_gain: Column, start_cost: Column) -> Column:
    """The bursts of a term from its hours in time order.

    ``closed`` is the best choice of bursts so far, and ``open`` the best whose last burst
    holds the current hour.  Both compare by their total, then by the hours left unused.
    """
    none = F.array().cast(_BURSTS)
    low = F.lit(float("-inf"))
    start = F.struct(
        F.struct(F.lit(0.0), F.lit(0), none).cast(_CLOSED).alias("closed"),
        F.struct(low, F.lit(0), F.lit(""), F.lit(0), F.lit(0.0), none).cast(_OPEN).alias("open"),
        F.lit(0).alias("next"),
        F.lit(0).cast("bigint").alias("seen"),
    )

    def step(state: Column, x: Column) -> Column:
        closed, open_ = state["closed"], state["open"]
        gain = x["r"] * F.log(F.lit(2.0)) + (x["d"] - x["r"]) * other_gain
        more = (x["before"] - state["seen"]) * other_gain + gain
        longer = F.struct(
            open_["total"] + more,
            open_["unused"] - (x["at"] - state["next"]) - 1,
            open_["first_hour"],
            open_["tweets"] + x["r"],
            open_["weight"] + more,
            open_["bursts"],
        ).cast(_OPEN)
        fresh = F.struct(
            closed["total"] + gain - start_cost, closed["unused"] - 1, x["label"], x["r"], gain, closed["bursts"]
        ).cast(_OPEN)

        def end(now: Column) -> Column:
            burst = F.array(F.struct(now["first_hour"], x["label"], now["tweets"], now["weight"])).cast(_BURSTS)
            ended = F.struct(now["total"], now["unused"], F.concat(now["bursts"], burst)).cast(_CLOSED)
            return F.struct(
                F.greatest(closed, ended).alias("closed"),
                now.alias("open"),
                (x["at"] + 1).alias("next"),
                (x["before"] + x["d"]).alias("seen"),
            )

        return _given(F.greatest(longer, fresh), end)

    return F.aggregate(hours, start, step, lambda state: state["closed"]["bursts"])


def term_bursts(tweets: DataFrame) -> DataFrame:
    """(term, first_hour, last_hour, tweets, weight): the bursts of every term.

    ``tweets`` counts those in the burst that hold the term, each once however often it
    repeats the term; ``weight`` sums the gains of the burst's hours.  Hours without any
    tweet are left out.  Terms that half of all tweets hold have no bursts.
    """
    # Every tweet also counts for the null term, which gives the tweets of each hour.
    terms = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(tokens("text")))
    events = hourly_events(tweets, keep=(F.col("text"),)).select("month", "day", "hour", F.explode(terms).alias("term"))
    counts = checkpointed(events.groupBy("term", "month", "day", "hour").agg(F.count("*").alias("n")))
    label = hour_label(F.col("month"), F.col("day"), F.col("hour")).alias("label")
    # At most one row per hour of the reporting range, so it can always be broadcast.
    used = counts.where("term IS NOT NULL").join(F.broadcast(_hours(counts)), ["month", "day", "hour"])
    per_term = used.groupBy("term", "n_hours", "n_tweets").agg(
        F.sum("n").alias("held"), F.collect_list(F.struct("at", "before", "d", F.col("n").alias("r"), label)).alias("hours")
    )
    share = F.col("held") / F.col("n_tweets")
    start_cost = F.log(F.col("n_hours").cast("double"))
    # A tweet gains ln 2 at most, so terms in too few tweets can't pay for a burst.
    able = per_term.where((F.col("held") * 2 < F.col("n_tweets")) & (F.col("held") * F.log(F.lit(2.0)) > start_cost))
    bursts = _best_bursts(F.array_sort("hours"), F.log((1 - 2 * share) / (1 - share)), start_cost)
    return able.select("term", F.inline(bursts))
