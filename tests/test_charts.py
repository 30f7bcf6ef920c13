import math

import numpy as np
import pytest

from martcraft.plans import charts, cleaning
from tests.compare import assert_frames_match, duck


def _ages(spark, data_dir):
    df = cleaning.clean_shoppers_query(spark, data_dir).select("age").toPandas()
    return df["age"].dropna().astype(float).to_numpy()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_age_histogram_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ages = _ages(spark, data_dir)
    got = charts.age_histogram(spark, data_dir).toPandas()
    assert list(got["bin"]) == list(range(35))
    lo, hi = ages.min(), ages.max()
    width = (hi - lo) / 35 if hi > lo else 1.0
    idx = np.minimum(np.floor((ages - lo) / width).astype(int), 34)
    want = np.bincount(idx, minlength=35)
    assert list(got["users"]) == list(want)
    assert np.allclose(got["density"], want / (len(ages) * width))
    assert np.allclose(got["lower"], lo + np.arange(35) * width)


def test_age_density_brute_force(spark, sf001):
    ages = _ages(spark, sf001)
    got = charts.age_density_curve(spark, sf001).toPandas()
    assert len(got) == 300
    h = 0.3 * ages.std(ddof=1)
    xs = ages.min() + np.arange(300) * (ages.max() - ages.min()) / 299
    want = [np.exp(-(((x - ages) / h) ** 2) / 2).sum() / math.sqrt(2 * math.pi) / (len(ages) * h) for x in xs]
    assert np.allclose(got["x"], xs)
    assert np.allclose(got["density"], want, rtol=1e-9)


def test_price_rating_sample_is_reproducible_and_fitted(spark, sf001):
    a = charts.price_rating_sample_fit(spark, sf001).toPandas().sort_values("product_id")
    b = charts.price_rating_sample_fit(spark, sf001).toPandas().sort_values("product_id")
    assert list(a["product_id"]) == list(b["product_id"])
    n_candidates = cleaning.clean_products_query(spark, sf001).filter(
        "price is not null and rating_avg is not null").count()
    assert len(a) == min(2000, n_candidates) and a["product_id"].is_unique
    slope, icpt = np.polyfit(a["price"], a["rating_avg"], 1)
    assert np.allclose(a["fitted"], icpt + slope * a["price"])
    other = charts.price_rating_sample_fit(spark, sf001, seed=7).toPandas()
    assert len(other) == len(a)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_age_histogram_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(charts.age_histogram(spark, data_dir), duck(data_dir), charts.AGE_HISTOGRAM_SQL,
                        key=["bin"], atol=1e-9)
