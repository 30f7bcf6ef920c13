import numpy as np
import pytest

from martcraft.plans import basket, clustering, cleaning
from tests.compare import assert_frames_match, duck



@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_basket_family_matches_self_join(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    assert_frames_match(basket.subcategory_baskets(spark, data_dir), con, basket.SUBCATEGORY_BASKETS_SQL, key=["order_id", "subcategory"])
    assert_frames_match(basket.subcategory_association_rules(spark, data_dir), con, basket.ASSOCIATION_RULES_SQL, key=["a", "b"], atol=1.1e-4)
    assert_frames_match(basket.subcategory_cooccurrence(spark, data_dir), con, basket.COOCCURRENCE_SQL, key=["x", "y"])
    summary = basket.lift_summary(spark, data_dir).first()
    lifts = [r[0] for r in con.execute(f"SELECT lift FROM ({basket.ASSOCIATION_RULES_SQL})").fetchall()]
    assert summary["above_1"] == sum(1 for x in lifts if x > 1)
    assert summary["at_most_1"] == sum(1 for x in lifts if x <= 1)
    assert summary["mean_lift"] == pytest.approx(np.mean(lifts), abs=1e-4)


def _kmeans_cost(x, k, seeds=10):
    best = None
    for s in range(seeds):
        rng = np.random.default_rng(s)
        c = x[rng.choice(len(x), k, replace=False)]
        for _ in range(300):
            d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
            lab = d.argmin(1)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        cost = ((x - c[lab]) ** 2).sum()
        best = cost if best is None else min(best, cost)
    return best


def test_customer_clusters_laws(spark, sf001):
    out = clustering.customer_clusters(spark, sf001).toPandas()
    n_users = cleaning.clean_orders_query(spark, sf001).filter("order_date is not null").select("user_id").distinct().count()
    assert len(out) == n_users and out["user_id"].is_unique
    assert out["cluster"].nunique() <= 4 and out["cluster"].between(0, 3).all()
    x = out[["z_recency", "z_frequency", "z_monetary"]].to_numpy()
    assert np.allclose(x.mean(0), 0, atol=1e-9)
    means = {c: x[out["cluster"] == c].mean(0) for c in out["cluster"].unique()}
    own = np.array([((x[i] - means[c]) ** 2).sum() for i, c in enumerate(out["cluster"])])
    for m in means.values():
        assert (own <= ((x - m) ** 2).sum(1) + 1e-6).all()
    assert own.sum() <= 1.05 * _kmeans_cost(x, 4)
    prof = clustering.cluster_profile(spark, sf001).toPandas()
    assert prof["users"].sum() == n_users
    assert set(prof["name"]) <= set(clustering.CLUSTER_NAMES) | {clustering.CHURN_RISK_NAME}


def test_clusters_on_buyers_with_unknown_amounts(spark, odd_dir):
    """Every buyer gets one cluster and is nearest to its own cluster's mean."""
    from martcraft.plans import clustering
    from martcraft.sources.tables import ShopTables
    rows = clustering.customer_clusters_mart(ShopTables(spark, odd_dir).clean_orders, restarts=2).toPandas()
    means = rows.groupby("cluster")[list(clustering.Z)].mean()
    assert rows["user_id"].is_unique and not rows["cluster"].isna().any()
    distance = ((rows[list(clustering.Z)].to_numpy()[:, None] - means.to_numpy()) ** 2).sum(axis=2)
    own = distance[range(len(rows)), means.index.get_indexer(rows["cluster"])]
    assert (own <= distance.min(axis=1) + 1e-9).all()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_bought_together_matches_sql(spark, request, which):
    from martcraft.plans import basket
    data_dir = request.getfixturevalue(which)
    assert_frames_match(basket.bought_together_products(spark, data_dir), duck(data_dir), basket.BOUGHT_TOGETHER_PRODUCTS_SQL,
                        key=["product_id", "position"])
