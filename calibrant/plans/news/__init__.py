"""News article jobs, from raw file ingestion to calibrated category prediction sets."""

from calibrant.plans.news.corpus import (
    article_stratified_split,
    category_distribution,
    cumulative_article_counts,
    monthly_category_shares,
    top_category_articles,
)
from calibrant.plans.news.features import (
    article_tfidf,
    chi2_top_terms,
    unlabelled_article_features,
)
from calibrant.plans.news.ingest import (
    news_jsonl_load,
    news_listed_categories_scan,
    stream_news_monthly_counts,
)

__all__ = [
    "article_stratified_split",
    "article_tfidf",
    "category_distribution",
    "chi2_top_terms",
    "cumulative_article_counts",
    "monthly_category_shares",
    "news_jsonl_load",
    "news_listed_categories_scan",
    "stream_news_monthly_counts",
    "top_category_articles",
    "unlabelled_article_features",
]
