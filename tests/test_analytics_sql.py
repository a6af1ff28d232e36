"""Batch analytics jobs compared with reference SQL over the stored tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidewater.plans import cases, contacts, movies, site, streams, trade

PAIRS = [
    (cases.case_top_population_share, cases.TOP_POPULATION_SHARE_SQL),
    (cases.case_peak_days, cases.PEAK_DAYS_SQL),
    (cases.case_day_over_day, cases.DAY_OVER_DAY_SQL),
    (cases.report_date_styles, cases.REPORT_DATE_STYLES_SQL),
    (movies.title_word_counts, movies.TITLE_WORD_COUNTS_SQL),
    (movies.top_raters, movies.TOP_RATERS_SQL),
    (movies.mean_rating_by_year, movies.MEAN_RATING_BY_YEAR_SQL),
    (movies.most_five_star_title, movies.MOST_FIVE_STAR_TITLE_SQL),
    (movies.rating_bands, movies.RATING_BANDS_SQL),
    (movies.rater_lifetime_days, movies.RATER_LIFETIME_DAYS_SQL),
    (movies.movie_genre_set, movies.MOVIE_GENRE_SET_SQL),
    (movies.similar_users, movies.SIMILAR_USERS_SQL),
    (movies.film_recommendations, movies.FILM_RECOMMENDATIONS_SQL),
    (contacts.honorific_extract, contacts.HONORIFIC_SQL),
    (contacts.birth_date_parts, contacts.BIRTH_DATE_PARTS_SQL),
    (contacts.birth_date_valid, contacts.BIRTH_DATE_VALID_SQL),
    (contacts.stay_days_expand, contacts.STAY_DAYS_SQL),
    (contacts.plate_validation, contacts.PLATE_SQL),
    (contacts.phone_normalize, contacts.PHONE_SQL),
    (contacts.note_word_counts, contacts.NOTE_WORD_COUNTS_SQL),
    (contacts.impute_age_by_title, contacts.IMPUTE_AGE_SQL),
    (site.top_visitors, site.TOP_VISITORS_SQL),
    (site.traffic_source_types, site.TRAFFIC_SOURCE_TYPES_SQL),
    (site.visit_purchase_funnel, site.FUNNEL_SQL),
    (site.search_keyword_regions, site.KEYWORD_REGIONS_SQL),
    (site.news_url_filter, site.NEWS_URL_SQL),
    (site.visits_per_user, site.VISITS_PER_USER_SQL),
    (site.keyword_length_shares, site.KEYWORD_LENGTH_SQL),
    (site.user_lookup, site.USER_LOOKUP_SQL),
    (site.channel_revenue, site.CHANNEL_REVENUE_SQL),
    (site.hourly_activity, site.HOURLY_ACTIVITY_SQL),
    (trade.country_temperatures, trade.COUNTRY_TEMPERATURES_SQL),
    (streams.purchase_alert_messages, streams.ALERT_MESSAGES_SQL),
    (contacts.name_pairs, contacts.NAME_PAIRS_SQL),
    (trade.client_revenue, trade.CLIENT_REVENUE_SQL),
    (trade.nation_quantity_total, trade.NATION_QUANTITY_SQL),
    (trade.shopping_list, trade.SHOPPING_LIST_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    import os

    tables = os.path.join(data_root, folder)
    n = assert_same(job(spark, tables), tables, sql)
    if folder == "sf0.01":
        assert n > 0
