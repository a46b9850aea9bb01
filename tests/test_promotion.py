"""Model versions of jobs that run at once, and which version is in service."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from propspark.functions.scoring import FIXED_MODEL
from propspark.plans import training
from propspark.sources import stores


def append(spark, root, intercept=0.0):
    return stores.append_model(spark, root, "t", [0.0] * 5, [1.0] * 5, [0.0] * 5, intercept, 0.5, 0.5, 10, 2).first()["version"]


def test_jobs_at_once_store_different_versions(spark, tmp_path):
    root = str(tmp_path / "models")

    def job(k):
        stores.store_first_model(spark, root, FIXED_MODEL)
        return append(spark, root, k)

    with ThreadPoolExecutor(6) as pool:
        versions = list(pool.map(job, range(6)))
    assert len(set(versions)) == 6 and min(versions) > 1
    assert [stores.load_model(spark, root, v)["intercept"] for v in versions] == list(range(6))
    assert training.model_version(spark, root, 1) == FIXED_MODEL


def test_only_one_follows_a_served_version(spark, tmp_path):
    root = str(tmp_path / "models")
    assert stores.served_model_version(spark, root) == 1
    with ThreadPoolExecutor(4) as pool:
        done = list(pool.map(lambda v: stores.promote_model(spark, root, v, instead_of=1), (2, 3, 4, 5)))
    assert done.count(True) == 1
    assert stores.served_model_version(spark, root) == 2 + done.index(True)
    assert not stores.promote_model(spark, root, 9, instead_of=1)
    assert stores.promote_model(spark, root, 1, instead_of=2 + done.index(True))
    assert stores.served_model_version(spark, root) == 1


@pytest.fixture(scope="module")
def shop(spark):
    """Made-up events in which users buy what they look at often."""
    rows = [(100 * u + 10 * p + k, f"u_{u}", f"p_{p}", "purchase" if k == 2 and (u + p) % 2 else "view") for u in range(12) for p in range(6) for k in range(3 if (u + p) % 2 else 1)]
    products = [(f"p_{p}", "moda", 10.0 + p, 4.0, 0.5) for p in range(6)]
    return (
        spark.createDataFrame(rows, "event_id long, user_id string, product_id string, event_type string"),
        spark.createDataFrame(products, "product_id string, category string, price double, avg_rating double, popularity_score double"),
    )


def test_a_model_is_promoted_only_when_it_ranks_better(spark, tmp_path, shop, monkeypatch):
    root = str(tmp_path / "models")
    backwards = type(FIXED_MODEL)(FIXED_MODEL.means, FIXED_MODEL.scales, (-5.0, 0.0, 0.0, 0.0, 0.0), 0.0)
    monkeypatch.setattr(training, "FIXED_MODEL", backwards)
    first = training.train_and_promote(spark, *shop, models_root=root).first()
    assert (first["served_version"], first["new_version"], first["n_test"]) == (1, 2, 15)
    assert (first["served_auc"], first["new_auc"], first["promoted"]) == (0.0, 1.0, True)
    second = training.train_and_promote(spark, *shop, models_root=root).first()
    assert (second["served_version"], second["new_version"], second["promoted"]) == (2, 3, False)
    assert stores.served_model_version(spark, root) == 2
