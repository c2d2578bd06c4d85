"""Tweet-log jobs: parse with quarantine, hourly series overall and for the keywords.

The hourly jobs save the series as ``(M/DD HH,n)`` lines ordered by month, day and
hour as numbers, and return the counted table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from lexigraph.operators import bursts, retweets, timeline
from lexigraph.session import materialize, new_run_dir
from lexigraph.sources import text_files
from lexigraph.sources.tables import spread, tweet_log

_MONTH_LIST = "['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']"

_SPLIT_SQL = r"""
SELECT seq, received_at, raw, string_split(regexp_replace(raw, '\t+$', ''), chr(9)) AS f
FROM (SELECT * FROM tweet_log QUALIFY row_number() OVER (PARTITION BY seq) = 1)
"""

_TIME_OK = rf"""coalesce(
  len(string_split(f[3], ' ')) = 6
  AND list_contains({_MONTH_LIST}, string_split(f[3], ' ')[2])
  AND regexp_full_match(string_split(f[3], ' ')[3], '[0-9]{{1,2}}')
  AND TRY_CAST(string_split(f[3], ' ')[3] AS INT) BETWEEN 1 AND 31
  AND regexp_full_match(string_split(f[3], ' ')[4], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"""

TWEETS_FROM_TSV_SQL = rf"""
SELECT seq, received_at, f[1] AS id, f[2] AS name, f[3] AS time, f[4] AS text, {_TIME_OK} AS time_ok
FROM ({_SPLIT_SQL}) WHERE len(f) = 4
"""

TWEET_REJECTS_SQL = rf"""
SELECT seq, raw, CASE WHEN len(f) <> 4 THEN 'fields' ELSE 'time' END AS reason
FROM ({_SPLIT_SQL}) WHERE len(f) <> 4 OR NOT {_TIME_OK}
"""

_EVENTS_SQL = rf"""
SELECT * FROM (
  SELECT seq, text,
         list_position({_MONTH_LIST}, string_split(time, ' ')[2]) AS month,
         TRY_CAST(string_split(time, ' ')[3] AS INT) AS day,
         TRY_CAST(substring(string_split(time, ' ')[4], 1, 2) AS INT) AS hour
  FROM ({TWEETS_FROM_TSV_SQL}) WHERE time_ok
) WHERE month * 100 + day BETWEEN 123 AND 208
"""

HOURLY_COUNTS_SQL = rf"""
SELECT printf('%d/%02d %02d', month, day, hour) AS hour_label, count(*)::BIGINT AS n
FROM ({_EVENTS_SQL}) GROUP BY month, day, hour
"""

HOURLY_KEYWORD_COUNTS_SQL = rf"""
SELECT printf('%d/%02d %02d', month, day, hour) AS hour_label, count(*)::BIGINT AS n
FROM ({_EVENTS_SQL}) WHERE contains(lower(text), 'egypt') OR contains(lower(text), 'cairo')
GROUP BY month, day, hour
"""

HOURLY_COUNTS_STREAM_SQL = HOURLY_COUNTS_SQL
HOURLY_KEYWORD_COUNTS_STREAM_SQL = HOURLY_KEYWORD_COUNTS_SQL

HOURLY_KEYWORD_SHARE_SQL = rf"""
SELECT a.hour_label, a.n, coalesce(k.n, 0)::BIGINT AS k, coalesce(k.n, 0)::DOUBLE / a.n::DOUBLE AS share
FROM ({HOURLY_COUNTS_SQL}) a LEFT JOIN ({HOURLY_KEYWORD_COUNTS_SQL}) k ON k.hour_label = a.hour_label
"""

HOURLY_TOP_TERMS_SQL = rf"""
SELECT hour_label, rank, term, n FROM (
  SELECT hour_label, term, n, (row_number() OVER (PARTITION BY hour_label ORDER BY n DESC, term))::INT AS rank
  FROM (
    SELECT printf('%d/%02d %02d', month, day, hour) AS hour_label, term, count(*)::BIGINT AS n
    FROM (SELECT month, day, hour, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS term FROM ({_EVENTS_SQL}))
    GROUP BY ALL
  )
) WHERE rank <= 5
"""


def _influence_sql() -> str:
    """PageRank over retweets: one common table expression per iteration."""
    steps = "".join(
        f"""
m{i} AS MATERIALIZED (SELECT v.u, coalesce(sum(r.r / o.n), 0) AS m FROM v LEFT JOIN l ON l.v = v.u
  LEFT JOIN r{i - 1} r ON r.u = l.u LEFT JOIN o ON o.u = l.u GROUP BY v.u),
r{i} AS MATERIALIZED (SELECT u, 0.15 / k + 0.85 * (m + (1 - (SELECT sum(m) FROM m{i})) / k) AS r FROM m{i}, s),"""
        for i in range(1, retweets.ITERATIONS + 1)
    )
    return rf"""
WITH l AS MATERIALIZED (SELECT name AS u, regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1) AS v
  FROM ({TWEETS_FROM_TSV_SQL}) WHERE regexp_matches(text, '^RT @[A-Za-z0-9_]+:')),
v AS MATERIALIZED (SELECT u FROM l UNION SELECT v FROM l), o AS (SELECT u, count(*) AS n FROM l GROUP BY u),
s AS (SELECT count(*)::DOUBLE AS k FROM v), r0 AS (SELECT u, 1 / k AS r FROM v, s),{steps}
c AS (SELECT v AS u, count(*) AS n FROM l GROUP BY v)
SELECT r.u AS "user", coalesce(c.n, 0)::BIGINT AS retweeted, r.r AS rank
FROM r{retweets.ITERATIONS} r LEFT JOIN c ON c.u = r.u
"""


RETWEET_INFLUENCE_SQL = _influence_sql()


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(tweet_log(spark, data_dir))


def tweets_from_tsv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records split into four fields, with time_ok; rejects are quarantined."""
    run = new_run_dir(spark, "tweets_from_tsv")
    # Split (and de-duplicate) once for both outputs; a lost cached block is recomputed.
    rec = timeline.split_records(_log(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    timeline.rejected_records(rec).write.parquet(f"{run}/rejects")
    tweets = materialize(timeline.accepted_records(rec), f"{run}/tweets")
    rec.unpersist()
    return tweets


def tweet_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records with the reason: 'fields' or 'time'."""
    return timeline.tweet_rejects(_log(spark, data_dir))


def _save_series(spark: SparkSession, counts: DataFrame, label: str) -> DataFrame:
    run = new_run_dir(spark, label)
    saved = materialize(counts, f"{run}/counts")
    text_files.write_report(timeline.series_lines(saved), f"{run}/series", ["month", "day", "hour"])
    return saved.select("hour_label", "n")


def hourly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets per hour, 23 January to 8 February; saved as ``(M/DD HH,n)`` lines."""
    tweets = timeline.parse_tweets(_log(spark, data_dir), dedupe=False)
    return _save_series(spark, timeline.hourly_counts(tweets), "hourly_counts")


def hourly_keyword_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets per hour mentioning egypt or cairo; saved as ``(M/DD HH,n)`` lines."""
    tweets = timeline.parse_tweets(_log(spark, data_dir), dedupe=False)
    return _save_series(spark, timeline.hourly_keyword_counts(tweets), "hourly_keyword_counts")


def hourly_keyword_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each hour's tweets that mention a keyword."""
    return timeline.hourly_share(timeline.parse_tweets(_log(spark, data_dir), dedupe=False))


def hourly_top_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most used tokens of each hour."""
    return timeline.hourly_top_terms(timeline.parse_tweets(_log(spark, data_dir), dedupe=False), 5)


def term_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of hours in which a term was used far more than usual."""
    return bursts.term_bursts(timeline.parse_tweets(_log(spark, data_dir), dedupe=False))


def retweet_influence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of users over who retweets whom, with how often each is retweeted."""
    return retweets.influence(retweets.retweet_links(timeline.parse_tweets(_log(spark, data_dir))))
