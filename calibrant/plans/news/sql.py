"""Reference DuckDB SQL for the news jobs. Tests run both on the same tables and compare the results."""

_RECORDS_CTE = r"""
objects AS (
    SELECT IF(json_valid(raw_line) AND ltrim(raw_line) LIKE '{%', raw_line, NULL) AS line FROM article_lines
),
articles AS (
    SELECT line ->> 'link' AS story_link, line ->> 'headline' AS headline, line ->> 'category' AS category,
           line ->> 'short_description' AS short_description, line ->> 'authors' AS authors,
           CASE WHEN regexp_full_match(line ->> 'date', '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
                THEN try_cast(left(line ->> 'date', 26) AS TIMESTAMP) END AS published_at
    FROM objects WHERE line IS NOT NULL
)"""

_TOP_TEN_CTE = """
top_ten AS (
    SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS label_code
    FROM (SELECT category FROM articles WHERE category IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
)"""

NEWS_LISTED_CATEGORIES_SCAN_SQL = f"""
WITH {_RECORDS_CTE} FROM articles WHERE category IN ('CIVIC AFFAIRS', 'CAFÉ LIFE', 'D.I.Y. HOME')"""

NEWS_JSONL_LOAD_SQL = f"""
WITH {_RECORDS_CTE}, {_TOP_TEN_CTE}
SELECT category, published_at, headline || ' ' || short_description AS article_text, label_code
FROM articles JOIN top_ten USING (category)"""

STREAM_NEWS_MONTHLY_COUNTS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT date_trunc('month', published_at)::DATE AS month_start, category, count(*) AS n_articles
FROM articles WHERE category IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL"""

TOP_CATEGORY_ARTICLES_SQL = f"""
WITH articles AS (FROM news_articles), {_TOP_TEN_CTE}
SELECT article_id, category, published_at, headline || ' ' || short_description AS article_text, label_code
FROM articles JOIN top_ten USING (category)"""

CATEGORY_DISTRIBUTION_SQL = """
SELECT category, count(*) AS n_articles, count(*) / sum(count(*)) OVER () AS frac,
       row_number() OVER (ORDER BY count(*) DESC, category) AS size_rank
FROM news_articles WHERE category IS NOT NULL GROUP BY category"""

MONTHLY_CATEGORY_SHARES_SQL = r"""
SELECT date_trunc('month', published_at)::DATE AS month_start,
       array_to_string([IF(i > 1 AND regexp_matches(category[i - 1], '\pL'), lower(category[i]), upper(category[i]))
                        FOR i IN range(1, length(category) + 1)], '') AS category_title,
       count(*) AS n_articles, (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_total,
       n_articles / month_total AS frac
FROM news_articles WHERE category IS NOT NULL AND published_at IS NOT NULL GROUP BY 1, 2"""

CUMULATIVE_ARTICLE_COUNTS_SQL = """
SELECT date_trunc('month', published_at)::DATE AS month_start, count(*) AS n_articles,
       (sum(count(*)) OVER (ORDER BY month_start))::BIGINT AS cumulative_articles
FROM news_articles WHERE category IS NOT NULL AND published_at IS NOT NULL GROUP BY 1"""
