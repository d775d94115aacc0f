"""Writers that meet in one catalog lose nothing and store no ingredient twice."""

import os

import pytest
from pyspark.sql import functions as F

from mise.plans import shared
from mise.sources.commits import committed_runs
from mise.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def rows(df):
    return sorted(map(tuple, df.collect()))


def use_after(spark, tables, target):
    runs = committed_runs(spark, target)
    return rows(shared.ingredient_use(*(shared.shared_table(spark, tables, name, runs)
                                        for name in ("ingredients", "recipe_ingredients"))))


def test_two_writers_end_like_one(spark, tables, work_dir):
    requests = read_table(spark, tables, "recipe_requests")
    shared.add_recipes(spark, tables, requests, f"{work_dir}/one")
    found = rows(shared.concurrent_recipe_ingest(spark, tables, f"{work_dir}/two"))
    assert found == use_after(spark, tables, f"{work_dir}/one")
    runs = committed_runs(spark, f"{work_dir}/two")
    assert [r.number for r in runs] == [1, 2]
    recipes, links = (shared.shared_table(spark, tables, name, runs)
                      for name in ("recipes", "recipe_ingredients"))
    assert recipes.groupBy("id").count().where("count > 1").count() == 0
    assert links.groupBy("recipe_id", "ingredient_id").count().where("count > 1").count() == 0


def test_an_overtaken_writer_starts_over(spark, small_dir, work_dir, monkeypatch):
    """The other writer commits while this one is at work, with the same new ingredients."""
    requests = read_table(spark, small_dir, "recipe_requests")
    odd, even = (requests.where(F.col("seq") % 2 == rest) for rest in (1, 0))
    folders, fresh = [], shared.new_run

    def interrupted(target):
        own = fresh(target)
        folders.append(own)
        if len(folders) == 1:
            shared.add_recipes(spark, small_dir, odd, target)
        return own

    monkeypatch.setattr(shared, "new_run", interrupted)
    shared.add_recipes(spark, small_dir, even, work_dir)
    assert len(folders) == 3 and len(committed_runs(spark, work_dir)) == 2
    monkeypatch.undo()
    shared.add_recipes(spark, small_dir, requests, f"{work_dir}/one")
    assert use_after(spark, small_dir, work_dir) == use_after(spark, small_dir, f"{work_dir}/one")
