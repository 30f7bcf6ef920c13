import pytest

from martcraft.plans import customers as c
from tests.compare import assert_frames_match, duck

CASES = [
    (c.user_value_bands, c.USER_VALUE_BANDS_SQL, ["user_id"]),
    (c.top_spenders, c.TOP_SPENDERS_SQL, ["user_id"]),
    (c.order_frequency_bands, c.ORDER_FREQUENCY_BANDS_SQL, ["band"]),
    (c.repeat_purchase_rate, c.REPEAT_PURCHASE_RATE_SQL, None),
    (c.repeat_rate_by_level, c.REPEAT_RATE_BY_LEVEL_SQL, ["membership_level"]),
    (c.registration_cohort_summary, c.REGISTRATION_COHORT_SUMMARY_SQL, ["month"]),
    (c.level_user_profile, c.LEVEL_USER_PROFILE_SQL, ["membership_level"]),
    (c.age_distribution_stats, c.AGE_DISTRIBUTION_STATS_SQL, None),
    (c.age_group_counts, c.AGE_GROUP_COUNTS_SQL, ["age_group"]),
    (c.monthly_new_users, c.MONTHLY_NEW_USERS_SQL, ["month"]),
    (c.level_gender_spend, c.LEVEL_GENDER_SPEND_SQL, ["membership_level", "gender"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(fn(spark, data_dir), duck(data_dir), sql, key=key)
