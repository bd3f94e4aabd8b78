"""The regex page decoders agree with a real HTML tree walk on every landed page.

The walk uses the standard library's HTML parser and applies the selectors the
decoders stand for: main_left > tian_three > ul > li > div cells for month pages,
and tablebox table li a for the city index.
"""

import datetime as dt
import os
import re
from html.parser import HTMLParser

import pytest

from wxforge.plans import daily

# Unicode White_Space characters.
WS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000")


class Tree(HTMLParser):
    VOID = {"meta", "br", "img", "hr", "input", "link"}

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.root = {"tag": "#root", "attrs": {}, "children": [], "text": []}
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = {"tag": tag, "attrs": dict(attrs), "children": [], "text": []}
        self.stack[-1]["children"].append(node)
        if tag not in self.VOID:
            self.stack.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i]["tag"] == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1]["text"].append(data)


def parse(body):
    t = Tree()
    t.feed(body)
    return t.root


def classes(n):
    return (n["attrs"].get("class") or "").split()


def find_all(n, pred):
    out = []
    for c in n["children"]:
        if pred(c):
            out.append(c)
        out.extend(find_all(c, pred))
    return out


def text(n):
    return "".join(n["text"])


def month_page_items(body):
    """None when the page has no list; else the decoded items."""
    for left in find_all(parse(body), lambda n: n["tag"] == "div" and "main_left" in classes(n)):
        for three in [c for c in left["children"] if c["tag"] == "div" and "tian_three" in classes(c)]:
            uls = [c for c in three["children"] if c["tag"] == "ul"]
            if not uls:
                continue
            items = []
            for pos, li in enumerate(c for c in uls[0]["children"] if c["tag"] == "li"):
                cells = [text(d) for d in li["children"] if d["tag"] == "div"]
                items.append((pos, cells + [None] * (5 - len(cells))))
            return items
    return None


def temperature(s):
    if s is None:
        return None
    s = s.strip(WS)[:-1]
    return int(s) if re.fullmatch(r"[+-]?\d+", s) else None


def date_of(s):
    if s is None:
        return None
    tok = s.strip(WS).split(" ")[0]
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", tok)
    if not m:
        return None
    try:
        return dt.date(*map(int, m.groups()))
    except ValueError:
        return None


def strip(s):
    return None if s is None else s.strip(WS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_pages_match_a_tree_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = (spark.read.parquet(f"{root}/responses.parquet").where("kind = 'daily_page'")
            .select("key", "month", "status", "fetched_at", "body").distinct().collect())
    want = []
    for r in rows:
        if r["status"] != 200 or r["body"] is None:
            continue
        items = month_page_items(r["body"])
        if items is None:
            continue
        decoded = [(pos, date_of(c[0]), temperature(c[1]), temperature(c[2]), strip(c[3]), strip(c[4]))
                   for pos, c in items]
        if any(d[1] is None for d in decoded):
            continue
        want += [(r["key"], r["month"], r["fetched_at"].replace(tzinfo=None)) + d for d in decoded]
    got = [tuple(x) for x in daily.decode_daily_pages(spark, root).collect()]
    got = [g[:2] + (g[2].replace(tzinfo=None),) + g[3:] for g in got]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len(want) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_index_matches_a_tree_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = (spark.read.parquet(f"{root}/responses.parquet").where("kind = 'city_index' AND status = 200")
            .select("body").collect())
    want = set()
    for r in rows:
        if r["body"] is None:
            continue
        for box in find_all(parse(r["body"]), lambda n: "tablebox" in classes(n)):
            for table in find_all(box, lambda n: n["tag"] == "table")[:1]:
                for li in find_all(table, lambda n: n["tag"] == "li"):
                    for a in find_all(li, lambda n: n["tag"] == "a"):
                        parts = a["attrs"].get("href", "").split("/")
                        want.add((text(a).strip(WS), parts[-2] if len(parts) >= 2 else None))
    got = {(r["area_name"], r["slug"]) for r in daily.decode_city_index(spark, root).collect()}
    assert got == want and want
