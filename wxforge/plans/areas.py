"""Area jobs: the flat area table, ancestry, level lists, prefectures, slugs and name-to-code maps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.operators import areas as ops
from wxforge.operators.conform import conform, split_violations
from wxforge.sinks import tables as sinks
from wxforge.sources.tables import Tables, table_path


def flat_areas(t: Tables) -> DataFrame:
    """The flattened area tree (persisted: it feeds several joins)."""
    return ops.flatten_area_tree(t.area_tree)


def load_area_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per node of the area tree at any depth, with its post-order position."""
    return flat_areas(Tables(spark, root)).select("code", "name", "level", "pcode", "ord")


def run_load_areas(spark: SparkSession, root: str, location: str, quarantine_path: str,
                   now: dt.datetime | None = None) -> DataFrame:
    """Write the area table with id and create_time, in place of an earlier one; rows breaking limits go to the quarantine."""
    flat = load_area_table(spark, root)
    conformed = conform(flat, "area", now or dt.datetime.now()).persist()
    ok, bad = split_violations(conformed)
    ok = ok.withColumn("id", F.xxhash64("code", "ord"))
    sinks.replace_table(ok.select("id", "code", "name", "level", "pcode", "ord", "create_time"), table_path(location, "area"))
    sinks.quarantine(bad.select(F.lit("area").alias("kind"), F.col("code").alias("key"), F.lit(None).cast("date").alias("month"),
               F.lit(None).cast("int").alias("status"), F.lit(None).cast("timestamp").alias("fetched_at"),
               F.array_join("violations", "; ").alias("reason"),
               F.to_json(F.struct("code", "name", "level", "pcode", "ord")).alias("body")), quarantine_path, skip_stored=True)
    return bad


def area_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Every area paired with each ancestor reached through parent codes, with the distance."""
    nodes = ops.tree_nodes(Tables(spark, root).area_tree)
    return ops.ancestors(nodes)


def area_subtree_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per node occurrence: direct children, all descendants and depth."""
    return ops.subtree_sizes(flat_areas(Tables(spark, root)))


def areas_at_level(spark: SparkSession, root: str, level: int = 2) -> DataFrame:
    """All area nodes of one level (default 2, the cities)."""
    nodes = ops.tree_nodes(Tables(spark, root).area_tree)
    return ops.areas_at_level(nodes, level).select("code", "name", "pcode")


def _daily_names(t: Tables) -> DataFrame:
    return t.weather.select(F.col("area_name").alias("name")).where(F.char_length("name") > 0).distinct()


def map_area_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each daily-table name mapped to the first area, in tree order, whose name contains it."""
    t = Tables(spark, root)
    best = ops.match_area_first(_daily_names(t), flat_areas(t))
    return best.select(F.col("name").alias("area_name"), "code", F.col("area").alias("name"), "level", "ord")


def area_match_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Each extra area that also matched a daily-table name, beside the winner."""
    t = Tables(spark, root)
    return ops.match_conflicts(_daily_names(t), flat_areas(t)).withColumnRenamed("name", "area_name")


def daily_area_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Area codes reached by two or more spellings of the daily table's names."""
    t = Tables(spark, root)
    mapped = ops.match_area_first(_daily_names(t), flat_areas(t)).select("name", "code")
    counts = t.weather.groupBy(F.col("area_name").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    return (mapped.join(counts, "name")
            .groupBy("code")
            .agg(F.sort_array(F.collect_list("name")).alias("names"), F.sum("n").cast("long").alias("n_rows"))
            .where(F.size("names") >= 2))


def list_prefectures(spark: SparkSession, root: str, provinces: list[str] | None = None) -> DataFrame:
    """Direct children of the chosen provinces (default all), last character removed."""
    return ops.list_prefectures(Tables(spark, root).area_tree, provinces)


def romanize_area_names(spark: SparkSession, root: str) -> DataFrame:
    """A romanized slug for each short prefecture name, with whole-name overrides."""
    t = Tables(spark, root)
    names = ops.list_prefectures(t.area_tree).select(F.col("short_name").alias("name")).distinct()
    return ops.romanize_names(names, t.readings, t.slug_overrides)


def build_slug_map(spark: SparkSession, root: str, provinces: list[str] | None = None) -> DataFrame:
    """City name to slug pairs for the chosen provinces (default all)."""
    t = Tables(spark, root)
    names = ops.list_prefectures(t.area_tree, provinces).select(F.col("short_name").alias("name")).distinct()
    return ops.romanize_names(names, t.readings, t.slug_overrides).select("name", "slug")


def run_build_slug_map(spark: SparkSession, root: str, path: str, provinces: list[str] | None = None) -> DataFrame:
    """Build the slug pairs and save them as one JSON object at ``path``."""
    pairs = build_slug_map(spark, root, provinces)
    sinks.write_slug_map(pairs, path)
    return pairs


def level2_nodes(t: Tables) -> DataFrame:
    return ops.areas_at_level(ops.tree_nodes(t.area_tree), 2).select("code", "name")


def hourly_names(t: Tables) -> DataFrame:
    """Distinct non-empty hourly area names and archive response keys."""
    hours = t.weather_hour.select(F.col("area").alias("name"))
    keys = t.responses_of("history").select(F.col("key").alias("name"))
    return hours.unionByName(keys).where(F.char_length("name") > 0).distinct()


def match_hourly_areas(spark: SparkSession, root: str) -> DataFrame:
    """For every hourly area name: unique, unmatched or ambiguous against city-level areas."""
    t = Tables(spark, root)
    return ops.match_area_unique(hourly_names(t), level2_nodes(t)).withColumnRenamed("name", "area")


# ---- reference SQL (DuckDB, tables registered as views under their names) --------------------

LIST_PREFECTURES_SQL = r"""
SELECT t.name AS province, json_extract_string(c, '$.code') AS code, json_extract_string(c, '$.name') AS name,
       substring(json_extract_string(c, '$.name'), 1, greatest(length(json_extract_string(c, '$.name')) - 1, 0))
         AS short_name
FROM area_tree t, unnest(CAST(json_extract(t.children, '$[*]') AS JSON[])) u(c)
WHERE t.children IS NOT NULL
"""

# Every node of the area tree with its path (root rank by code, then child positions) and
# post-order position: ordering paths with a trailing maximum puts children before parents.
_TREE_NODES = r"""
tree(path, code, name, level, pcode, children) AS (
  SELECT [CAST(row_number() OVER (ORDER BY code, name) AS INTEGER)], code, name, level, coalesce(pcode, ''),
         CAST(children AS JSON)
  FROM area_tree
  UNION ALL
  SELECT list_append(path, CAST(i AS INTEGER)), json_extract_string(c, '$.code'), json_extract_string(c, '$.name'),
         CAST(json_extract(c, '$.level') AS INTEGER), coalesce(json_extract_string(c, '$.pcode'), ''),
         json_extract(c, '$.children')
  FROM (SELECT path, unnest(CAST(json_extract(children, '$[*]') AS JSON[])) AS c,
               generate_subscripts(CAST(json_extract(children, '$[*]') AS JSON[]), 1) - 1 AS i
        FROM tree WHERE children IS NOT NULL AND json_type(children) = 'ARRAY')
),
nodes AS (
  SELECT path, code, name, level, pcode, children,
         CAST(row_number() OVER (ORDER BY list_append(path, 2147483647)) AS BIGINT) AS ord
  FROM tree
)"""

TREE_NODES_CTE = _TREE_NODES

LOAD_AREA_TABLE_SQL = f"WITH RECURSIVE {_TREE_NODES} SELECT code, name, level, pcode, ord FROM nodes"

AREAS_AT_LEVEL_SQL = f"WITH RECURSIVE {_TREE_NODES} SELECT code, name, pcode FROM nodes WHERE level = 2"

AREA_SUBTREE_SIZES_SQL = f"""
WITH RECURSIVE {_TREE_NODES},
anc AS (SELECT list_slice(path, 1, k) AS p FROM (SELECT path, unnest(range(1, len(path))) AS k FROM nodes))
SELECT n.code, n.name,
       CAST(CASE WHEN json_type(n.children) = 'ARRAY' THEN json_array_length(n.children) ELSE 0 END AS INTEGER)
         AS n_children,
       CAST(coalesce(d.cnt, 0) AS INTEGER) AS n_descendants, CAST(len(n.path) AS INTEGER) AS depth
FROM nodes n LEFT JOIN (SELECT p, count(*) AS cnt FROM anc GROUP BY p) d ON d.p = n.path
"""

AREA_ANCESTORS_SQL = f"""
WITH RECURSIVE {_TREE_NODES},
nd AS (SELECT DISTINCT code, pcode FROM nodes),
edges AS (SELECT DISTINCT code, pcode AS parent FROM nd WHERE pcode <> '' AND pcode IN (SELECT code FROM nd)),
anc(code, ancestor_code, distance) AS (
  SELECT code, parent, 1 FROM edges
  UNION
  SELECT a.code, e.parent, a.distance + 1 FROM anc a JOIN edges e ON e.code = a.ancestor_code
)
SELECT code, ancestor_code, CAST(min(distance) AS INTEGER) AS distance FROM anc GROUP BY code, ancestor_code
"""

_DAILY_MATCHES = f"""
WITH RECURSIVE {_TREE_NODES},
names AS (SELECT DISTINCT area_name FROM weather WHERE area_name <> ''),
m AS (SELECT n.area_name, t.code, t.name, t.level, t.ord FROM names n JOIN nodes t ON contains(t.name, n.area_name))
"""

MAP_AREA_CODES_SQL = _DAILY_MATCHES + """
SELECT area_name, code, name, level, ord FROM m
QUALIFY row_number() OVER (PARTITION BY area_name ORDER BY ord) = 1
"""

AREA_MATCH_CONFLICTS_SQL = _DAILY_MATCHES + """
SELECT area_name, first(code ORDER BY ord) OVER (PARTITION BY area_name) AS winner_code, code AS other_code,
       name AS other_name, ord AS other_ord
FROM m QUALIFY ord > min(ord) OVER (PARTITION BY area_name)
"""

DAILY_AREA_ALIASES_SQL = _DAILY_MATCHES + """,
best AS (SELECT area_name, code FROM m QUALIFY row_number() OVER (PARTITION BY area_name ORDER BY ord) = 1)
SELECT b.code, list_sort(list(DISTINCT b.area_name)) AS names,
       (SELECT count(*) FROM weather w WHERE list_contains(list(DISTINCT b.area_name), w.area_name)) AS n_rows
FROM best b GROUP BY b.code HAVING count(DISTINCT b.area_name) >= 2
"""

MATCH_HOURLY_AREAS_SQL = f"""
WITH RECURSIVE {_TREE_NODES},
names AS (
  SELECT DISTINCT area AS name FROM weather_hour WHERE area <> ''
  UNION SELECT DISTINCT key FROM responses WHERE kind = 'history' AND key <> ''
),
cand AS (SELECT code, name FROM nodes WHERE level = 2 AND name <> ''),
m AS (SELECT n.name, c.code FROM names n JOIN cand c ON contains(c.name, n.name) OR contains(n.name, c.name))
SELECT n.name AS area,
       CASE count(DISTINCT m.code) WHEN 1 THEN 'unique' WHEN 0 THEN 'unmatched' ELSE 'ambiguous' END AS status,
       CAST(count(DISTINCT m.code) AS INTEGER) AS n_matches,
       CASE WHEN count(DISTINCT m.code) = 1 THEN min(m.code) END AS code
FROM names n LEFT JOIN m ON m.name = n.name GROUP BY n.name
"""

_ROMANIZED = r"""
pref AS (
  SELECT DISTINCT substring(json_extract_string(c, '$.name'), 1,
                            greatest(length(json_extract_string(c, '$.name')) - 1, 0)) AS name
  FROM area_tree t, unnest(CAST(json_extract(t.children, '$[*]') AS JSON[])) u(c)
  WHERE t.children IS NOT NULL
),
r1 AS (SELECT char, min(reading) AS reading FROM readings WHERE rank = 1 GROUP BY char),
chars AS (
  SELECT name, unnest(string_split(name, '')) AS ch, generate_subscripts(string_split(name, ''), 1) AS i
  FROM pref WHERE length(name) > 0
),
built AS (
  SELECT c.name, string_agg(coalesce(r.reading, c.ch), '' ORDER BY c.i) AS slug
  FROM chars c LEFT JOIN r1 r ON r.char = c.ch GROUP BY c.name
),
romanized AS (
  SELECT p.name, coalesce(o.slug, b.slug, '') AS slug, o.slug IS NOT NULL AS overridden
  FROM pref p LEFT JOIN built b ON b.name = p.name LEFT JOIN slug_overrides o ON o.name = p.name
)"""

ROMANIZE_AREA_NAMES_SQL = f"WITH {_ROMANIZED.strip()} SELECT name, slug, overridden FROM romanized"

BUILD_SLUG_MAP_SQL = f"WITH {_ROMANIZED.strip()} SELECT name, slug FROM romanized"


def romanize_names_by_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Romanize every area name of the tree, without its last character, by the words of the pronunciation dictionary."""
    t = Tables(spark, root)
    names = ops.tree_nodes(t.area_tree).select("name").where(F.col("name").isNotNull())
    return ops.romanize_by_words(names, t.readings, t.word_readings)


ROMANIZE_NAMES_BY_DICTIONARY_SQL = f"""
WITH RECURSIVE {_TREE_NODES},
names AS (SELECT DISTINCT name, substring(name, 1, greatest(length(name) - 1, 0)) AS short FROM nodes WHERE name IS NOT NULL),
r1 AS (SELECT char, min(reading) AS reading FROM readings WHERE rank = 1 GROUP BY char),
words AS (
  SELECT word, array_to_string(readings, '') AS reading FROM word_readings
  WHERE length(word) > 1 AND len(readings) = length(word) AND list_count(readings) = len(readings)
),
starts AS (SELECT name, short, unnest(range(1, length(short) + 1)) AS i FROM names),
parts AS (SELECT name, i, unnest(range(2, length(short) - i + 2)) AS n, short FROM starts),
longest AS (
  SELECT p.name, p.i, max(p.n) AS n, arg_max(w.reading, p.n) AS reading
  FROM parts p JOIN words w ON w.word = substring(p.short, p.i, p.n) GROUP BY p.name, p.i
),
here AS (
  SELECT s.name, s.i, coalesce(l.n, 1) AS n, coalesce(l.reading, r.reading, substring(s.short, s.i, 1)) AS piece
  FROM starts s LEFT JOIN longest l ON l.name = s.name AND l.i = s.i LEFT JOIN r1 r ON r.char = substring(s.short, s.i, 1)
),
walk(name, short, i, slug) AS (
  SELECT name, short, CAST(1 AS BIGINT), '' FROM names
  UNION ALL
  SELECT w.name, w.short, w.i + h.n, w.slug || h.piece FROM walk w JOIN here h ON h.name = w.name AND h.i = w.i
)
SELECT name, slug FROM walk WHERE i = length(short) + 1
"""
