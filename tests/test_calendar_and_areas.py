"""Gap finding, coverage, duplicates, the area tree and name matching on hand-built rows.

Names and codes below are made up for the test.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from wxforge.operators import areas
from tests.helpers import weather


def names(spark, values, col="area_name"):
    return spark.createDataFrame([(v,) for v in values], f"{col} string")


def tree_row(code, name, children):
    return (code, name, 1, "", None if children is None else json.dumps(children, ensure_ascii=False))


def node(code, name, level, pcode, children=None, **extra):
    n = {"code": code, "name": name, "level": level, "pcode": pcode, **extra}
    if children is not None:
        n["children"] = children
    return n


def test_post_order_and_shapes(spark):
    district = node("110101", "东区", 3, "110100")
    city = node("110100", "甲市", 2, "110000", [district])
    leaf_city = node("110200", "乙市", 2, "110000", children=None)
    null_kids = {**node("110300", "丙市", 2, None), "children": None}
    roots = spark.createDataFrame([tree_row("110000", "甲省", [city, leaf_city, null_kids]),
                                   tree_row("100000", "零省", [])],
                                  "code string, name string, level int, pcode string, children string")
    flat = areas.flatten_area_tree(roots)
    got = {r["code"]: (r["ord"], r["pcode"], r["n_children"], r["size"] - 1, r["depth"]) for r in flat.collect()}
    assert got == {"100000": (1, "", 0, 0, 1), "110101": (2, "110100", 0, 0, 3), "110100": (3, "110000", 1, 1, 2),
                   "110200": (4, "110000", 0, 0, 2), "110300": (5, "", 0, 0, 2), "110000": (6, "", 3, 4, 1)}
    anc = {(r["code"], r["ancestor_code"]): r["distance"] for r in areas.ancestors(areas.tree_nodes(roots)).collect()}
    assert anc == {("110101", "110100"): 1, ("110101", "110000"): 2, ("110100", "110000"): 1,
                   ("110200", "110000"): 1}


def test_unique_ambiguous_unmatched(spark):
    level2 = spark.createDataFrame([("1", "甲市"), ("2", "乙东市"), ("3", "乙西市")], "code string, name string")
    got = {r["name"]: (r["status"], r["code"]) for r in
           areas.match_area_unique(names(spark, ["甲", "甲市北区", "乙", "丙", ""], "name"), level2).collect()}
    assert got == {"甲": ("unique", "1"), "甲市北区": ("unique", "1"), "乙": ("ambiguous", None),
                   "丙": ("unmatched", None), "": ("unmatched", None)}


def test_first_match_and_conflicts(spark):
    flat = spark.createDataFrame([("c1", "甲县", 3, 1), ("c2", "甲市", 2, 2), ("c3", "乙市", 2, 3)],
                                 "code string, name string, level int, ord bigint")
    n = names(spark, ["甲", "丁"], "name")
    best = [tuple(r) for r in areas.match_area_first(n, flat).collect()]
    assert best == [("甲", "c1", "甲县", 3, 1)]
    conflicts = [tuple(r) for r in areas.match_conflicts(n, flat).collect()]
    assert conflicts == [("甲", "c1", "c2", "甲市", 2)]


def test_romanize_with_override(spark):
    readings = spark.createDataFrame([("长", "zhang", 1), ("长", "chang", 2), ("沙", "sha", 1)],
                                     "char string, reading string, rank int")
    none = spark.createDataFrame([], "name string, slug string")
    over = spark.createDataFrame([("长沙", "changsha")], "name string, slug string")
    n = names(spark, ["长沙", "长X"], "name")
    assert {r["name"]: r["slug"] for r in areas.romanize_names(n, readings, none).collect()} == {
        "长沙": "zhangsha", "长X": "zhangX"}
    got = {r["name"]: (r["slug"], r["overridden"]) for r in areas.romanize_names(n, readings, over).collect()}
    assert got == {"长沙": ("changsha", True), "长X": ("zhangX", False)}


def test_prefectures_short_names(spark):
    roots = spark.createDataFrame([tree_row("1", "甲省", [node("11", "长沙市", 2, "1"),
                                                         node("12", "湘西土家族苗族自治州", 2, "1")]),
                                   tree_row("2", "乙省", [node("21", "丙市", 2, "2")])],
                                  "code string, name string, level int, pcode string, children string")
    got = [tuple(r) for r in areas.list_prefectures(roots, ["甲省"]).orderBy("code").collect()]
    assert got == [("甲省", "11", "长沙市", "长沙"), ("甲省", "12", "湘西土家族苗族自治州", "湘西土家族苗族自治")]
    assert areas.list_prefectures(roots).where(F.col("province") == "乙省").count() == 1


def test_longest_dictionary_word_from_the_left_gives_the_readings(spark):
    readings = spark.createDataFrame([("长", "zhang", 1), ("长", "chang", 2), ("沙", "sha", 1), ("乐", "le", 1), ("乐", "la", 1), ("安", "an", 1)],
                                     "char string, reading string, rank int")
    words = spark.createDataFrame([("长沙", ["chang", "sha"]), ("沙乐安", ["sa", "yue", "an"]), ("乐安", ["yao", "an"]), ("长沙乐", ["x", None, "y"]),
                                   ("安长", ["an"]), ("安安", None), ("沙", ["no"])], "word string, readings array<string>")
    n = names(spark, ["长沙市", "长沙乐安市", "沙乐安", "沙乐安县", "长", "", "长x长", "安长安安市", "长沙市"], "name")
    got = sorted(tuple(r) for r in areas.romanize_by_words(n, readings, words).collect())
    assert got == sorted([("长沙市", "changsha"), ("长沙乐安市", "changshayaoan"), ("沙乐安", "shala"), ("沙乐安县", "sayuean"), ("长", ""),
                          ("", ""), ("长x长", "zhangx"), ("安长安安市", "anzhanganan")])


def test_context_readings_from_dictionary_words(spark):
    readings = spark.createDataFrame([("宝", "nian", 1), ("岚", "kong", 1), ("岚", "bao", 2), ("河", "nang", 1)],
                                     "char string, reading string, rank int")
    words = spark.createDataFrame([("宝岚", "nianbao")], "name string, slug string")
    n = names(spark, ["宝岚", "宝岚市", "岚河", "河岚"], "name")
    got = {r["name"]: (r["slug"], r["n_context"], r["dictionary_word"])
           for r in areas.romanize_in_context(n, readings, words).collect()}
    assert got == {"宝岚": ("nianbao", 0, True), "宝岚市": ("nianbao市", 1, False),
                   "岚河": ("kongnang", 0, False), "河岚": ("nangkong", 0, False)}


def test_context_romanization_beats_default_readings_on_held_out_words(spark, data_dir):
    import os
    from wxforge.sources.tables import Tables
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    words = t.slug_overrides.withColumn("fold", F.abs(F.xxhash64("name")) % 2)
    train, test = words.where("fold = 0").drop("fold"), words.where("fold = 1").drop("fold")
    held, want = test.select("name"), test.withColumnRenamed("slug", "want")
    with_context = areas.romanize_in_context(held, t.readings, train).join(want, "name") \
        .where(F.col("slug") == F.col("want")).count()
    none = spark.createDataFrame([], "name string, slug string")
    plain = areas.romanize_names(held, t.readings, none).join(want, "name") \
        .where(F.col("slug") == F.col("want")).count()
    assert with_context > plain
