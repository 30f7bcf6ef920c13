import pandas as pd
from pyspark.sql import Window, functions as F
from martcraft.operators.ranking import global_rank
from martcraft.operators.series import exponential_levels, trailing_mean, trailing_weighted_mean


def test_global_rank_matches_window_with_hot_value(spark):
    rows = [(i, 1 if i % 3 == 0 else i % 17) for i in range(3000)]
    df = spark.createDataFrame(rows, "uid long, v long")
    got = global_rank(df, ["v", "uid"], partitions=7).select("uid", "rank")
    want = df.select("uid", F.row_number().over(Window.orderBy("v", "uid")).alias("rank"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_global_rank_empty_and_single(spark):
    empty = spark.createDataFrame([], "uid long, v long")
    assert global_rank(empty, ["v", "uid"]).count() == 0
    one = spark.createDataFrame([(5, 1)], "uid long, v long")
    assert global_rank(one, ["v", "uid"]).first()["rank"] == 1


def test_moving_averages(spark):
    df = spark.createDataFrame([("2024-01", 10.0), ("2024-02", 20.0), ("2024-03", 40.0), ("2024-05", 10.0)],
                               "m string, x double")
    got = df.select("m", trailing_mean("x", "m", 3).alias("s3"),
                    trailing_weighted_mean("x", "m", 3).alias("w3")).orderBy("m").collect()
    assert [round(r["s3"], 6) for r in got] == [10.0, 15.0, round(70 / 3, 6), round(70 / 3, 6)]
    assert [round(r["w3"], 6) for r in got] == [10.0, round(50 / 3, 6), round(170 / 6, 6), round(130 / 6, 6)]


def test_exponential_levels(spark):
    xs = [100.0, 120.0, 90.0, 150.0]
    df = spark.createDataFrame([(f"2024-0{i + 1}", x) for i, x in enumerate(xs)], "m string, x double")
    got = exponential_levels(df, "x", "m", 0.3).orderBy("m").collect()
    level = xs[0]
    want = [level]
    for x in xs[1:]:
        level = 0.3 * x + 0.7 * level
        want.append(level)
    assert [round(r["level"], 9) for r in got] == [round(w, 9) for w in want]
    assert [r["is_last"] for r in got] == [False, False, False, True]


def test_group_quantiles_exact_with_hot_and_null_groups(spark):
    from martcraft.operators.ranking import group_quantiles
    rows = [(None if i % 7 == 0 else ("hot" if i % 3 else f"g{i % 4}"), float((i * 37) % 101) if i % 11 else None, i)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, v double, id long")
    got = {r["k"]: r for r in group_quantiles(df, ["k"], "v", {"q1": 0.25, "median": 0.5}).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "v", "id"])
    groups = pdf.dropna(subset=["v"]).groupby("k", dropna=False)["v"]
    want, lower = groups.median(), groups.quantile(0.25)
    assert len(got) == len(want)
    for k, v in want.items():
        key = None if (isinstance(k, float) and pd.isna(k)) else k
        assert abs(got[key]["median"] - v) < 1e-12 and abs(got[key]["q1"] - lower[k]) < 1e-12


def test_running_totals_match_windows_with_one_hot_group(spark):
    from martcraft.operators.ranking import running_totals
    rows = [(None if i % 9 == 0 else ("hot" if i % 4 else f"g{i % 5}"), None if i % 13 == 0 else (i * 31) % 47, i) for i in range(1500)]
    df = spark.createDataFrame(rows, "k string, v long, x long").repartition(6)
    for descending in (False, True):
        got = running_totals(df, ["k"], "v", {"x": F.sum("x")}, descending)
        order = Window.partitionBy("k").orderBy(F.desc_nulls_last("v") if descending else F.asc_nulls_first("v"))
        want = df.select("k", "v", F.sum("x").over(Window.partitionBy("k", "v")).alias("x"), F.sum("x").over(order).alias("x_so_far"),
                         F.sum("x").over(Window.partitionBy("k")).alias("x_total"), F.dense_rank().over(order).alias("place")).distinct()
        key = lambda r: str(tuple(r))
        assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_rank_correlation_matches_pandas(spark):
    from martcraft.operators.ranking import rank_correlation
    rows = [("hot" if i % 3 else None, (i * 17) % 23 if i % 10 else None, float((i * i) % 31 + i % 23)) for i in range(600)]
    rows += [("flat", 5, float(i)) for i in range(4)]
    got = {r["k"]: r["spearman"] for r in rank_correlation(spark.createDataFrame(rows, "k string, x long, y double"), ["k"], "x", "y").collect()}
    for key in ("hot", None):
        own = pd.DataFrame([r[1:] for r in rows if r[0] == key and r[1] is not None]).rank()
        assert abs(got[key] - own[0].corr(own[1])) < 1e-12
    assert got["flat"] is None
