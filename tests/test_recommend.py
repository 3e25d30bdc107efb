"""ALS training, scoring and exact top-k on a planted low-rank matrix."""

import numpy as np

from feeds import write_feed
from tidepool.operators.recommend import fit_als, recommend_top_k
from tidepool.plans import plays


def _planted(seed=3, users=40, items=25):
    rng = np.random.default_rng(seed)
    u = rng.uniform(0.5, 1.5, (users, 2))
    v = rng.uniform(0.5, 1.5, (items, 2))
    lines = []
    line_id = 0
    for i in range(users):
        for j in range(items):
            if rng.random() < 0.6:
                line_id += 1
                lines.append((line_id, f"{i + 1} {j + 1} {round(float(u[i] @ v[j]) * 3, 2)}"))
    return lines


def test_model_factors_predictions_and_holdout(spark, scratch):
    folder = write_feed(spark, scratch, "play_log", _planted())
    write_feed(spark, folder, "pair_requests", [(1, "1 1"), (2, "999 1"), (3, "1 999"), (4, "1"), (5, "2 3 4"), (6, "3 4")])
    factors = plays.play_als_fit(spark, folder, model_dir=scratch + "/factors")
    rows = factors.collect()
    assert {r["side"] for r in rows} == {"user", "item"}
    assert all(len(r["features"]) == 10 and all(np.isfinite(r["features"])) for r in rows)
    preds = {r["line_id"]: r for r in plays.play_als_predict(spark, folder).collect()}
    assert sorted(preds) == [1, 6]
    users = {r["id"]: np.array(r["features"]) for r in rows if r["side"] == "user"}
    items = {r["id"]: np.array(r["features"]) for r in rows if r["side"] == "item"}
    for r in preds.values():
        assert abs(float(users[r["user"]] @ items[r["item"]]) - r["prediction"]) < 1e-4
    holdout = plays.play_als_holdout_rmse(spark, folder).first()
    assert holdout["scored"] > 0 and holdout["rmse"] < holdout["baseline_rmse"]


def test_top_k_matches_brute_force_with_ties(spark):
    ratings = spark.createDataFrame(
        [(u, i, float((u * i) % 5 + 1)) for u in range(1, 15) for i in range(1, 30) if (u + i) % 3],
        "user int, item int, rating double",
    )
    model = fit_als(ratings, blocks=2)
    # Several blocks of users and of items.
    got = {(r["user"], r["rank"]): (r["item"], r["score"]) for r in recommend_top_k(model, 10, block_rows=6).collect()}
    assert len(got) == 10 * model.userFactors.count()
    items = model.itemFactors.orderBy("id").collect()
    ids = np.array([r["id"] for r in items])
    mat = np.array([r["features"] for r in items], dtype=np.float64)
    for r in model.userFactors.collect():
        scores = mat @ np.array(r["features"], dtype=np.float64)
        order = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))[:10]
        for rank, j in enumerate(order, start=1):
            item, score = got[(r["id"], rank)]
            assert item == ids[j] and abs(score - scores[j]) < 1e-9
