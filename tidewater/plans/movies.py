"""Film catalogue and rating analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import acronym, year_in_text
from tidewater.operators.aggregates import word_counts
from tidewater.operators.ranking import rank_by_value, top_k
from tidewater.operators.similarity import most_similar, recommend
from tidewater.session import prepare, read_table


def _ratings(spark, tables_dir) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "movie_ratings")


def _movies(spark, tables_dir) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "movies")


def title_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of all titles split on single spaces, counted case-sensitively, ranked."""
    counts = word_counts(_movies(spark, tables_dir), "title")
    return rank_by_value(counts, "occurrences").select("token", "occurrences", "rank")


def top_raters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` users with the most rating rows."""
    per_user = _ratings(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings"))
    return top_k(per_user, [F.col("ratings").desc(), F.col("user_id").asc()], k).select("rank", "user_id", "ratings")


def mean_rating_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean over all ratings of the films of each title year.

    Ratings are summed per film before the join, so the join and the final grouping
    see one row per film rather than one per rating."""
    per_film = _ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.sum("rating").alias("s"), F.count("rating").alias("n"), F.count(F.lit(1)).alias("_rows")
    )
    films = _movies(spark, tables_dir).select("movie_id", year_in_text("title").alias("year"))
    joined = per_film.join(films, "movie_id", "inner")
    return joined.groupBy("year").agg(
        F.try_divide(F.sum("s"), F.sum("n")).alias("mean_rating"), F.sum("n").cast("bigint").alias("ratings")
    )


def most_five_star_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The film with the most ratings of exactly 5.0, with its title."""
    fives = _ratings(spark, tables_dir).where(F.col("rating") == 5.0).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("five_star_ratings")
    )
    best = top_k(fives, [F.col("five_star_ratings").desc(), F.col("movie_id").asc()], 1)
    return best.join(_movies(spark, tables_dir).select("movie_id", "title"), "movie_id", "left").select(
        "movie_id", "title", "five_star_ratings"
    )


def rating_band(r) -> F.Column:
    """low up to 2, medium above 2 up to 4, high from 4.5 to 5; NULL otherwise."""
    r = F.col(r) if isinstance(r, str) else r
    return (
        F.when((r >= 0) & (r <= 2), "low")
        .when((r > 2) & (r <= 4), "medium")
        .when((r >= 4.5) & (r <= 5), "high")
    )


def rating_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per band, the unbanded as NULL."""
    return _ratings(spark, tables_dir).groupBy(rating_band("rating").alias("band")).agg(
        F.count(F.lit(1)).alias("ratings")
    )


def rater_lifetime_days(spark: SparkSession, tables_dir: str, more_than: int = 100) -> DataFrame:
    """Mean first-to-last rating span, in whole days, of users with many ratings."""
    per_user = _ratings(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), (F.max("rated_at") - F.min("rated_at")).alias("life")
    )
    return per_user.where(F.col("n") > more_than).agg(
        F.count(F.lit(1)).alias("users"), F.bround(F.avg("life") / 86400.0, 0).alias("mean_days")
    )


def movie_genre_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre named in the catalogue with the number of films listing it."""
    genres = _movies(spark, tables_dir).select(
        "movie_id", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre")
    )
    return genres.where(F.col("genre") != "").groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))


def similar_users(spark: SparkSession, tables_dir: str, probes=(414,)) -> DataFrame:
    """For each probe user, the other user with the most similar rating vector."""
    return most_similar(_ratings(spark, tables_dir), list(probes))


def film_recommendations(spark: SparkSession, tables_dir: str, neighbours: int = 20, films: int = 10) -> DataFrame:
    """Films that each user has not rated, best first, from what the users with the most
    similar taste rated."""
    found = recommend(_ratings(spark, tables_dir), _movies(spark, tables_dir), neighbours, films)
    return found.select("user_id", "rank", "movie_id", "title", "score")


def title_acronyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-case first characters of the words of each title."""
    return _movies(spark, tables_dir).select("movie_id", acronym("title").alias("acronym"))


# Reference SQL (DuckDB).
TITLE_WORD_COUNTS_SQL = """
WITH t AS (SELECT unnest(string_split(title, ' ')) AS token FROM movies),
c AS (SELECT token, count(*) AS occurrences FROM t WHERE token <> '' GROUP BY token)
SELECT token, occurrences, CAST(rank() OVER (ORDER BY occurrences DESC) AS INTEGER) AS rank FROM c
"""

TOP_RATERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank, user_id, count(*) AS ratings
FROM movie_ratings GROUP BY user_id ORDER BY ratings DESC, user_id LIMIT 5
"""

MEAN_RATING_BY_YEAR_SQL = """
WITH y AS (
  SELECT movie_id, coalesce(
    (SELECT CAST(min(v) AS VARCHAR) FROM range(1950, 2011) r(v) WHERE contains(title, CAST(v AS VARCHAR))),
    '1900') AS year
  FROM movies)
SELECT year, avg(rating) AS mean_rating, count(rating) AS ratings
FROM movie_ratings JOIN y USING (movie_id) GROUP BY year
"""

MOST_FIVE_STAR_TITLE_SQL = """
WITH f AS (SELECT movie_id, count(*) AS five_star_ratings FROM movie_ratings WHERE rating = 5.0 GROUP BY movie_id
           ORDER BY five_star_ratings DESC, movie_id LIMIT 1)
SELECT f.movie_id, m.title, f.five_star_ratings FROM f LEFT JOIN movies m USING (movie_id)
"""

RATING_BANDS_SQL = """
SELECT CASE WHEN rating >= 0 AND rating <= 2 THEN 'low' WHEN rating > 2 AND rating <= 4 THEN 'medium'
            WHEN rating >= 4.5 AND rating <= 5 THEN 'high' END AS band, count(*) AS ratings
FROM movie_ratings GROUP BY 1
"""

RATER_LIFETIME_DAYS_SQL = """
WITH u AS (SELECT user_id, count(*) AS n, max(rated_at) - min(rated_at) AS life FROM movie_ratings GROUP BY user_id)
SELECT count(*) AS users, round_even(avg(life) / 86400.0, 0) AS mean_days FROM u WHERE n > 100
"""

MOVIE_GENRE_SET_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT genre, count(*) AS movies FROM g WHERE genre <> '' GROUP BY genre
"""

SIMILAR_USERS_SQL = """
WITH latest AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS r
  FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id),
norms AS (SELECT user_id, sqrt(sum(r * r)) AS nrm FROM latest GROUP BY user_id),
probe AS (SELECT 414::BIGINT AS probe_user_id),
dots AS (
  SELECT p.probe_user_id, o.user_id, sum(pl.r * o.r) AS dot
  FROM probe p JOIN latest pl ON pl.user_id = p.probe_user_id
  JOIN latest o ON o.movie_id = pl.movie_id AND o.user_id <> p.probe_user_id
  GROUP BY ALL),
cands AS (
  SELECT p.probe_user_id, n.user_id, coalesce(d.dot, 0) / (pn.nrm * n.nrm) AS sim
  FROM probe p JOIN norms pn ON pn.user_id = p.probe_user_id AND pn.nrm > 0
  JOIN norms n ON n.user_id <> p.probe_user_id AND n.nrm > 0
  LEFT JOIN dots d ON d.probe_user_id = p.probe_user_id AND d.user_id = n.user_id),
best AS (SELECT probe_user_id, arg_max(user_id, (sim, -user_id)) AS similar_user_id, max(sim) AS similarity
         FROM cands GROUP BY probe_user_id)
SELECT p.probe_user_id, b.similar_user_id, b.similarity FROM probe p LEFT JOIN best b USING (probe_user_id)
"""

FILM_RECOMMENDATIONS_SQL = """
WITH latest AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS r
  FROM movie_ratings WHERE isfinite(rating) GROUP BY user_id, movie_id),
norms AS (SELECT user_id, sqrt(sum(r * r)) AS norm FROM latest GROUP BY user_id HAVING sum(r * r) > 0),
dots AS (
  SELECT a.user_id, b.user_id AS neighbour, sum(a.r * b.r) AS dot
  FROM latest a JOIN latest b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id GROUP BY ALL),
near AS (
  SELECT d.user_id, neighbour, dot / (a.norm * b.norm) AS similarity
  FROM dots d JOIN norms a ON a.user_id = d.user_id JOIN norms b ON b.user_id = neighbour
  WHERE round(dot / (a.norm * b.norm), 9) > 0
  QUALIFY row_number() OVER (PARTITION BY d.user_id ORDER BY round(similarity, 9) DESC, neighbour) <= 20),
scores AS (
  SELECT n.user_id, l.movie_id, round(sum(similarity * r), 9) AS score
  FROM near n JOIN latest l ON l.user_id = n.neighbour GROUP BY ALL)
SELECT s.user_id, CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY score DESC, s.movie_id) AS INTEGER) AS rank,
       s.movie_id, title, score
FROM scores s JOIN movies USING (movie_id)
WHERE score > 0 AND NOT EXISTS (FROM latest l WHERE l.user_id = s.user_id AND l.movie_id = s.movie_id)
QUALIFY rank <= 10
"""
