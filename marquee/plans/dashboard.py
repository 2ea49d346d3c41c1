"""Dashboard reports over the loaded weekly charts, each a function of (spark, feed folder).

The loaded chart of a feed is the whole-week load of it (per week, rows of the smallest batch),
computed on the fly so a report never depends on a stage table having been written first. Each
report has a SQL statement beside it stating the same result over the raw feed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import charts
from marquee.plans.ingest import ALLTIME_SNAPSHOTS_SQL, LOADED_COUNTRY_SQL, LOADED_GLOBAL_SQL, stage_chart_alltime
from marquee.sources.tables import read_table


def loaded_global(spark: SparkSession, root: str) -> DataFrame:
    return charts.loaded_chart(read_table(spark, root, "chart_global"))


def loaded_country(spark: SparkSession, root: str) -> DataFrame:
    return charts.loaded_chart(read_table(spark, root, "chart_country"))





def latest_chart_row(spark: SparkSession, root: str) -> DataFrame:
    """Newest loaded global chart row of every show title."""
    return charts.latest_chart_row(loaded_global(spark, root))


LATEST_CHART_ROW_SQL = f"""
WITH {LOADED_GLOBAL_SQL},
rows AS (SELECT DISTINCT show_title, week, category, season_title, weekly_rank, cumulative_weeks_in_top_10
         FROM loaded_global),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY show_title ORDER BY week DESC, cumulative_weeks_in_top_10 DESC,
                               weekly_rank, category, season_title NULLS FIRST) AS rn
  FROM rows)
SELECT show_title, week, category, season_title, weekly_rank, cumulative_weeks_in_top_10 FROM ranked WHERE rn = 1
"""


def alltime_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every all-time snapshot row with the title's latest cumulative weeks in the weekly top 10."""
    stage = stage_chart_alltime(read_table(spark, root, "chart_alltime"))
    return charts.alltime_leaderboard(stage, latest_chart_row(spark, root))


ALLTIME_LEADERBOARD_SQL = f"""
WITH {LOADED_GLOBAL_SQL},
rows AS (SELECT DISTINCT show_title, week, category, season_title, weekly_rank, cumulative_weeks_in_top_10
         FROM loaded_global),
latest AS (
  SELECT show_title, cumulative_weeks_in_top_10 FROM (
    SELECT *, row_number() OVER (PARTITION BY show_title ORDER BY week DESC, cumulative_weeks_in_top_10 DESC,
                                 weekly_rank, category, season_title NULLS FIRST) AS rn FROM rows) WHERE rn = 1),
{ALLTIME_SNAPSHOTS_SQL}
SELECT s.extraction_date, s.category, s.rank, s.show_title,
       CASE WHEN starts_with(s.category, 'TV') THEN s.season_title END AS season_title,
       CAST(coalesce(l.cumulative_weeks_in_top_10, 1) AS BIGINT) AS cumulative_weeks_in_top_10
FROM snap s LEFT JOIN latest l USING (show_title)
"""


def top_view_rate(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Per category, the titles with the highest hours per view over all their charted weeks."""
    return charts.top_view_rate(loaded_global(spark, root), n)


TOP_VIEW_RATE_SQL = f"""
WITH {LOADED_GLOBAL_SQL},
sums AS (
  SELECT category, show_title, sum(weekly_hours_viewed) AS total_hours, sum(weekly_views) AS total_views
  FROM loaded_global GROUP BY category, show_title HAVING sum(weekly_views) > 0),
ranked AS (
  SELECT *, CAST(total_hours AS DOUBLE) / total_views AS view_rate FROM sums)
SELECT category, rank, show_title, CAST(total_hours AS BIGINT) AS total_hours, total_views, view_rate FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY view_rate DESC, show_title) AS INTEGER) AS rank
  FROM ranked) WHERE rank <= 5
"""


def country_top_titles(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Per country, the titles with the most global hours, with the dashboard's join fan-out."""
    return charts.country_top_titles(loaded_country(spark, root), loaded_global(spark, root), n, fanout=True)


def country_top_titles_distinct(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Per country, the titles with the most global hours, each title counted once."""
    return charts.country_top_titles(loaded_country(spark, root), loaded_global(spark, root), n, fanout=False)


def _country_top_sql(total: str) -> str:
    return f"""
WITH {LOADED_GLOBAL_SQL}, {LOADED_COUNTRY_SQL},
local AS (SELECT country_name, show_title, count(*) AS country_rows FROM loaded_country GROUP BY 1, 2),
ghours AS (SELECT show_title, sum(weekly_hours_viewed) AS global_hours, max(week) AS latest_week
         FROM loaded_global GROUP BY 1),
j AS (SELECT l.country_name, l.show_title, CAST({total} AS BIGINT) AS total_hours, g.latest_week
      FROM local l JOIN ghours g USING (show_title))
SELECT country_name, rank, show_title, total_hours, latest_week FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country_name ORDER BY total_hours DESC, show_title) AS INTEGER) AS rank
  FROM j) WHERE rank <= 5
"""


COUNTRY_TOP_TITLES_SQL = _country_top_sql("l.country_rows * g.global_hours")
COUNTRY_TOP_TITLES_DISTINCT_SQL = _country_top_sql("g.global_hours")


def weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly global hours of each title that charted in a country, per country."""
    return charts.weekly_trend(loaded_country(spark, root), loaded_global(spark, root))


WEEKLY_TREND_SQL = f"""
WITH {LOADED_GLOBAL_SQL}, {LOADED_COUNTRY_SQL},
local AS (SELECT country_name, show_title, count(*) AS country_rows FROM loaded_country GROUP BY 1, 2),
weekly AS (SELECT show_title, week, sum(weekly_hours_viewed) AS weekly_hours_viewed FROM loaded_global GROUP BY 1, 2)
SELECT l.country_name, l.show_title, w.week, CAST(w.weekly_hours_viewed AS BIGINT) AS weekly_hours_viewed,
       l.country_rows
FROM local l JOIN weekly w USING (show_title)
"""


def chart_countries(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct countries of the loaded country chart."""
    return charts.distinct_sorted(loaded_country(spark, root), "country_name")


CHART_COUNTRIES_SQL = f"""
WITH {LOADED_COUNTRY_SQL}
SELECT DISTINCT country_name FROM loaded_country WHERE country_name IS NOT NULL ORDER BY country_name
"""
