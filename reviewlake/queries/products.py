"""Product-level queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import families, scorecards, trends
from reviewlake.operators.silver import normalize_silver
from reviewlake.queries import sql_rules as sql
from reviewlake.queries.dashboards import PERFORMANCE_CLASS_SQL
from reviewlake.queries.marts import SILVER_NORMALIZED_SQL
from reviewlake.queries.sql_rules import is_non_blank, null_if_blank
from reviewlake.queries.tables import read_scored_reviews, read_table


def top_reviews_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top three positive and top three negative reviews by helpful votes."""
    return scorecards.top_reviews_per_product(
        read_table(spark, data_dir, "raw_reviews")
    )


TOP_REVIEWS_PER_PRODUCT_SQL = f"""
SELECT parent_asin, side, rk: row_number() OVER (PARTITION BY parent_asin, side
        ORDER BY helpful_vote DESC NULLS LAST, row_id DESC)::INT,
    row_id, helpful_vote, rating, title
FROM (SELECT *, side: {sql.STAR_CLASS} FROM {sql.DEDUPLICATED_REVIEWS})
WHERE {is_non_blank("parent_asin")} AND side <> 'neutral' QUALIFY rk <= 3"""


def product_lifetime_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime metrics for each product and rank products by review count."""
    return scorecards.lifetime_scorecard(read_scored_reviews(spark, data_dir))


PRODUCT_LIFETIME_SCORECARD_SQL = f"""
SELECT asin_unified, total_reviews: count(*), unique_reviewers: count(DISTINCT reviewer_id),
    first_review: min(review_date), last_review: max(review_date), avg_rating: avg(rating),
    median_rating: median(rating), avg_sentiment: avg(ensemble_score), nps_score: {sql.NPS},
    performance_category: {PERFORMANCE_CLASS_SQL}, volume_rank: rank() OVER (ORDER BY count(*) DESC)
FROM scored_reviews WHERE {is_non_blank("asin_unified")} GROUP BY asin_unified"""


def verified_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average ratings of verified and unverified reviews for each product."""
    silver = normalize_silver(read_table(spark, data_dir, "beauty_reviews"))
    return scorecards.verified_rating_gap(silver)


VERIFIED_RATING_GAP_SQL = f"""
WITH kinds AS (
    SELECT parent_asin, verified_flag, n: count(*), mean: avg(rating),
        noise: var_samp(rating) / count(*), varies: count(DISTINCT rating) > 1
    FROM ({SILVER_NORMALIZED_SQL})
    WHERE rating BETWEEN 1 AND 5 AND {is_non_blank("parent_asin")} GROUP BY ALL)
SELECT parent_asin, verified_reviews: v.n, unverified_reviews: u.n, verified_rating: v.mean,
    unverified_rating: u.mean, rating_gap: v.mean - u.mean,
    t_statistic: if(v.varies OR u.varies, rating_gap / sqrt(v.noise + u.noise), NULL)
FROM kinds v JOIN kinds u USING (parent_asin) WHERE v.verified_flag = 1 AND u.verified_flag = 0"""


def product_rating_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarters in which a product averaged at least one star below its prior average."""
    return trends.detect_rating_drops(read_table(spark, data_dir, "raw_reviews"))


PRODUCT_RATING_DROPS_SQL = f"""
WITH rated AS (
        SELECT parent_asin, rating, began: date_trunc('quarter', {sql.EVENT_TS}) FROM raw_reviews
        WHERE rating BETWEEN 1 AND 5 AND {is_non_blank("parent_asin")}),
    quarters AS (
        SELECT parent_asin, began, reviews: count(*), avg_rating: avg(rating)
        FROM rated GROUP BY ALL HAVING reviews >= 5)
SELECT q.parent_asin, year(q.began)::INT AS year, quarter(q.began)::INT AS quarter, reviews,
    avg_rating, earlier_reviews: count(*), earlier_rating: avg(rating)
FROM quarters q JOIN rated r ON r.parent_asin = q.parent_asin AND r.began < q.began
GROUP BY ALL HAVING earlier_reviews >= 5 AND round(earlier_rating - avg_rating, 9) >= 1"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ASINs into families: connected components of the ASIN-to-parent links in reviews."""
    return families.product_families(read_table(spark, data_dir, "raw_reviews"))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE
    coded AS (SELECT a: {null_if_blank("asin")}, b: {null_if_blank("parent_asin")} FROM raw_reviews),
    links AS (SELECT a, b FROM coded UNION SELECT b, a FROM coded),
    reach(code, other) AS (
        SELECT a, a FROM links WHERE a IS NOT NULL
        UNION SELECT code, b FROM reach JOIN links ON a = other WHERE b IS NOT NULL),
    members AS (SELECT code, family_code: min(other), family_size: count(*) FROM reach GROUP BY ALL)
FROM members JOIN (
    SELECT family_code, family_reviews: count(*)
    FROM coded JOIN members ON code = ifnull(a, b) GROUP BY ALL) USING (family_code)"""
