"""Inputs that look right at first sight: deep trees, other JSON types, other time zones, misplaced lists."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from wxforge.operators import areas, pages
from wxforge.operators.responses import is_json_object
from wxforge.sinks import tables as sinks
from wxforge.sources.files import read_hourly_csv
from wxforge.sources.tables import read_parquet


def _chain(depth):
    node = None
    for level in range(depth, 1, -1):
        node = {"code": f"c{level}", "name": f"n{level}", "level": level, "pcode": f"c{level - 1}", "children": [node] if node else None}
    return json.dumps([node])


def test_deep_trees_keep_every_node_and_ancestor(spark):
    depth = 66
    roots = spark.createDataFrame([("c1", "n1", 1, "", _chain(depth))], "code string, name string, level int, pcode string, children string")
    nodes = areas.tree_nodes(roots)
    assert nodes.count() == depth
    assert areas.ancestors(nodes).count() == depth * (depth - 1) // 2


def test_unreadable_children_stop_the_job(spark):
    roots = spark.createDataFrame([("c1", "n1", 1, "", "[{broken")], "code string, name string, level int, pcode string, children string")
    with pytest.raises(Exception, match="not a JSON array"):
        areas.tree_nodes(roots).count()


def test_lists_outside_their_container_are_ignored(spark):
    part = '<div class="tian_three"><ul><li><div>2024-01-01</div></li></ul></div>'
    inside = f'<div class="main"><div class="main_left"><div>x</div>{part}</div></div>'
    outside = f'<div class="main"><div class="main_left"><div>x</div></div><div class="right">{part}</div></div>'
    bodies = spark.createDataFrame([(inside,), (outside,)], "body string")
    assert [r[0] is not None for r in bodies.select(pages.daily_list(F.col("body"))).collect()] == [True, False]


def test_a_table_being_replaced_is_not_read_as_empty(spark, scratch):
    path = f"{scratch}/t.parquet"
    spark.range(3).write.parquet(path)
    assert spark.read.parquet(sinks.replace_table(spark.range(5), path)).count() == 3
    assert read_parquet(spark, path).count() == 5
    assert read_parquet(spark, f"{scratch}/new.parquet", spark.range(1).schema).count() == 0
