"""Area-tree operators: flattening, ancestry, level filters, romanization and name matching.

The tree is decoded level by level: each step parses one level of raw JSON
children and explodes it, so any depth works without recursion in one task.
Name matching never runs a nested-loop join: "A contains B" becomes an
equi-join of B against the substrings of A (names are short).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxforge import schemas
from wxforge.functions import code_points, short_area_name, substrings
from wxforge.session import ensure_checkpoint_dir

NODE_KEY = "path"


def _children(raw: Column) -> Column:
    """The raw children of a node; text that is no JSON array stops the job instead of losing a subtree."""
    parsed = F.from_json(raw, "array<string>")
    lost = parsed.isNull() & raw.isNotNull() & ~F.trim(raw).isin("", "null")
    return F.when(lost, F.raise_error(F.concat(F.lit("children of an area are not a JSON array: "), F.left(raw, F.lit(100))))).otherwise(parsed)


def tree_nodes(roots: DataFrame) -> DataFrame:
    """Every node occurrence of the tree with its position (first half).

    Output: ``path`` (array<int>: the root's rank by code, then child positions),
    ``code``, ``name``, ``level``, ``pcode`` ('' when null or absent),
    ``n_children`` and ``depth`` (1 for a root).
    """
    ensure_checkpoint_dir(roots.sparkSession)
    root_rank = F.row_number().over(Window.orderBy("code", "name"))  # roots: one row per province
    level = roots.select(
        F.array(root_rank.cast("int")).alias(NODE_KEY),
        "code", "name", "level", F.coalesce("pcode", F.lit("")).alias("pcode"),
        _children(F.col("children")).alias("children"),
    )
    level = level.checkpoint(eager=True)  # cut lineage: each level is read back, not recomputed
    out = []
    while True:
        out.append(level.select(NODE_KEY, "code", "name", "level", "pcode",
                                F.coalesce(F.size("children"), F.lit(0)).cast("int").alias("n_children"),
                                F.size(NODE_KEY).cast("int").alias("depth")))
        nxt = level.select(NODE_KEY, F.posexplode("children").alias("pos", "raw")).select(
            F.concat(NODE_KEY, F.array(F.col("pos").cast("int"))).alias(NODE_KEY),
            F.from_json("raw", schemas.AREA_NODE).alias("n"), F.get_json_object("raw", "$.children").alias("below"),
        ).select(NODE_KEY, "n.code", "n.name", "n.level",
                 F.coalesce("n.pcode", F.lit("")).alias("pcode"), _children(F.col("below")).alias("children"))
        nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        level = nxt
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.checkpoint(eager=True)


def with_post_order(nodes: DataFrame) -> DataFrame:
    """Add ``ord``: the node's post-order position counting from 1 (second half).

    Children come before their parent and siblings in array order.  Computed
    relationally: ord = (nodes in earlier sibling subtrees of the node and of
    each ancestor) + (size of the node's own subtree).  No global sort.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    anc = nodes.select(NODE_KEY, F.explode(F.sequence(F.lit(1), F.size(NODE_KEY))).alias("k")) \
        .select(F.slice(NODE_KEY, 1, F.col("k")).alias("anc"))
    sizes = anc.groupBy(F.col("anc").alias(NODE_KEY)).agg(F.count(F.lit(1)).alias("size"))
    parent = F.slice(NODE_KEY, 1, F.size(NODE_KEY) - 1)
    sib = Window.partitionBy("_parent").orderBy(F.element_at(NODE_KEY, -1)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("_parent", parent) \
        .withColumn("before", F.coalesce(F.sum("size").over(sib), F.lit(0))).select(NODE_KEY, "size", "before")
    # Sum "before" over the node and all its ancestors.
    chain = before.select(NODE_KEY, "size", F.explode(F.sequence(F.lit(1), F.size(NODE_KEY))).alias("k")) \
        .select(NODE_KEY, "size", F.slice(NODE_KEY, 1, F.col("k")).alias("anc"))
    offsets = chain.join(before.select(F.col(NODE_KEY).alias("anc"), F.col("before")), "anc") \
        .groupBy(NODE_KEY, "size").agg(F.sum("before").alias("offset"))
    return nodes.join(offsets, NODE_KEY).withColumn(
        "ord", (F.col("offset") + F.col("size")).cast("long")).drop("offset").checkpoint(eager=True)


def flatten_area_tree(roots: DataFrame) -> DataFrame:
    """One (code, name, level, pcode, ord) row per node at any depth, plus path and shape columns."""
    return with_post_order(tree_nodes(roots))


def areas_at_level(areas: DataFrame, level: int = 2) -> DataFrame:
    """Nodes of one hierarchy level."""
    return areas.where(F.col("level") == level)


def subtree_sizes(flat: DataFrame) -> DataFrame:
    """Per node occurrence: direct children, all descendants and depth."""
    return flat.select("code", "name", "n_children", (F.col("size") - 1).cast("int").alias("n_descendants"), "depth")


def ancestors(nodes: DataFrame) -> DataFrame:
    """(code, ancestor_code, distance) by following parent codes repeatedly.

    A node's parent is the node whose code equals its pcode.  Every round joins
    the known pairs with themselves, which doubles the distance covered, until no
    new pair appears; shared codes and cycles terminate, with the shortest distance.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    codes = nodes.select(F.col("code").alias("pcode")).distinct()
    found = (nodes.where(F.col("pcode") != "").select("code", "pcode").distinct().join(codes, "pcode", "left_semi")
             .select("code", F.col("pcode").alias("ancestor_code"), F.lit(1).alias("distance"))).checkpoint()
    known = -1
    while known != (known := found.count()):
        above = found.select(F.col("code").alias("ancestor_code"), F.col("ancestor_code").alias("next"), F.col("distance").alias("more"))
        longer = found.join(above, "ancestor_code").select("code", F.col("next").alias("ancestor_code"), F.col("distance") + F.col("more"))
        found = found.union(longer).groupBy("code", "ancestor_code").agg(F.min("distance").alias("distance")).checkpoint()
    return found


def list_prefectures(roots: DataFrame, provinces: list[str] | None = None) -> DataFrame:
    """Direct children of the chosen provinces, with short names."""
    df = roots if provinces is None else roots.where(F.col("name").isin(list(provinces)))
    kids = df.select(F.col("name").alias("province"),
                     F.explode(F.from_json("children", "array<string>")).alias("raw"))
    node = F.from_json("raw", schemas.AREA_NODE)
    return kids.select("province", node["code"].alias("code"), node["name"].alias("name")) \
        .withColumn("short_name", short_area_name(F.col("name")))


def romanize_names(names: DataFrame, readings: DataFrame, overrides: DataFrame) -> DataFrame:
    """A toneless, separator-free slug per name from per-character readings.

    Each character takes its rank-1 reading (the smallest if several); a
    character without one stays as it is.  A whole-name override wins.
    """
    default = (readings.where(F.col("rank") == 1)
               .groupBy("char").agg(F.min("reading").alias("reading")))
    chars = names.select("name", F.posexplode(code_points(F.col("name"))).alias("pos", "char"))
    read = chars.join(default, "char", "left").withColumn("piece", F.coalesce("reading", "char"))
    built = read.groupBy("name").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("pos", "piece"))), lambda x: x["piece"]), "").alias("built"))
    empty = names.where(F.char_length("name") == 0).select("name", F.lit("").alias("built"))
    built = built.unionByName(empty)
    over = overrides.select("name", F.col("slug").alias("override"))
    return (names.select("name").distinct().join(built, "name", "left").join(over, "name", "left")
            .select("name", F.coalesce("override", "built").alias("slug"),
                    F.col("override").isNotNull().alias("overridden")))


def romanize_by_words(names: DataFrame, readings: DataFrame, words: DataFrame) -> DataFrame:
    """(name, slug): each name without its last character, read by a pronunciation dictionary.

    From the left, the longest dictionary word that starts at a character gives the
    readings of its characters; where none does, the character takes its rank-1 reading
    (the smallest if several) or stays as it is.  Words of one character, or without
    exactly one reading per character, are ignored.
    """
    usable = ((F.char_length("word") > 1) & (F.size("readings") == F.char_length("word"))
              & F.forall("readings", lambda reading: reading.isNotNull()))
    known = words.where(usable).select(F.col("word").alias("part"), F.array_join("readings", "").alias("reading")).unionByName(
        readings.where((F.col("rank") == 1) & (F.char_length("char") == 1)).select(F.col("char").alias("part"), "reading"))
    known = known.where(F.col("reading").isNotNull()).groupBy("part").agg(F.min("reading").alias("reading"))

    short = short_area_name(F.col("name"))
    length = F.char_length(short)
    parts = F.when(length > 0, F.flatten(F.transform(F.sequence(F.lit(1), length), lambda at: F.transform(
        F.sequence(F.lit(1), length - at + 1), lambda n: F.struct(at.alias("at"), n.alias("n"), F.substring(short, at, n).alias("part"))))))
    read = (names.select("name").distinct().select("name", F.explode_outer(parts).alias("p")).select("name", "p.*").join(known, "part", "left")
            .where(F.col("reading").isNotNull() | F.coalesce(F.col("n") == 1, F.lit(True))))
    longest = read.groupBy("name", "at").agg(F.max_by(F.struct("n", F.coalesce("reading", "part").alias("piece")), "n").alias("best"))

    def go_on(done: Column, here: Column) -> Column:
        taken = F.struct((here["at"] + here["best"]["n"]).alias("next"), F.concat(done["slug"], here["best"]["piece"]).alias("slug"))
        return F.when(here["at"] >= done["next"], taken).otherwise(done)

    start = F.struct(F.lit(1).alias("next"), F.lit("").alias("slug"))
    return longest.groupBy("name").agg(F.aggregate(
        F.array_sort(F.collect_list(F.struct("at", "best"))), start, go_on, lambda done: done["slug"]).alias("slug"))


def _with_substrings(df: DataFrame, col: str, out: str) -> DataFrame:
    return df.withColumn(out, F.explode(substrings(F.col(col))))


def contained_matches(names: DataFrame, areas: DataFrame) -> DataFrame:
    """(name, area columns...) where the area's name contains the name; empty names never match."""
    n = names.where(F.char_length("name") > 0)
    a = _with_substrings(areas.where(F.char_length("area_name") > 0), "area_name", "_sub")
    return n.join(a, n["name"] == a["_sub"]).drop("_sub")


def either_way_matches(names: DataFrame, areas: DataFrame) -> DataFrame:
    """(name, area columns...) where either string contains the other; empty strings never match."""
    n = names.where(F.char_length("name") > 0)
    a = areas.where(F.char_length("area_name") > 0)
    forward = contained_matches(n, a)
    backward = _with_substrings(n, "name", "_sub").join(a, F.col("_sub") == F.col("area_name")).drop("_sub")
    return forward.unionByName(backward.select(*forward.columns)).distinct()


def match_area_unique(names: DataFrame, level2: DataFrame) -> DataFrame:
    """Per name: ``unique``, ``unmatched`` or ``ambiguous`` against level-2 areas, either direction.

    ``names`` has one column ``name``; ``level2`` has ``code`` and ``name``.
    """
    areas = level2.select(F.col("code").alias("area_code"), F.col("name").alias("area_name")).distinct()
    m = either_way_matches(names.select("name").distinct(), areas)
    counted = m.groupBy("name").agg(F.count_distinct("area_code").cast("int").alias("n_matches"),
                                    F.min("area_code").alias("_code"))
    out = names.select("name").distinct().join(counted, "name", "left")
    n = F.coalesce("n_matches", F.lit(0))
    return out.select(
        "name",
        F.when(n == 1, "unique").when(n == 0, "unmatched").otherwise("ambiguous").alias("status"),
        n.cast("int").alias("n_matches"),
        F.when(n == 1, F.col("_code")).alias("code"),
    )


def area_matches_by_containment(names: DataFrame, flat: DataFrame) -> DataFrame:
    """All (name, area) pairs where the area's name contains the name (the candidates of the first match)."""
    areas = flat.select(F.col("code"), F.col("name").alias("area_name"), "level", "ord")
    return contained_matches(names.select("name").distinct(), areas)


def match_area_first(names: DataFrame, flat: DataFrame) -> DataFrame:
    """Per name, the containing area with the smallest ``ord``; unmatched names drop out."""
    m = area_matches_by_containment(names, flat)
    best = m.groupBy("name").agg(F.min_by(F.struct("code", "area_name", "level", "ord"), "ord").alias("b"))
    return best.select("name", "b.code", F.col("b.area_name").alias("area"), "b.level", "b.ord")


def match_conflicts(names: DataFrame, flat: DataFrame) -> DataFrame:
    """Each extra containing area of a name, beside the winning one."""
    m = area_matches_by_containment(names, flat)
    w = Window.partitionBy("name").orderBy("ord")
    ranked = m.withColumn("_rn", F.row_number().over(w)) \
        .withColumn("winner_code", F.first("code").over(w))
    return ranked.where(F.col("_rn") > 1).select(
        "name", "winner_code", F.col("code").alias("other_code"),
        F.col("area_name").alias("other_name"), F.col("ord").alias("other_ord"))


def _char_options(readings: DataFrame) -> DataFrame:
    """Per character: every reading (``opts``) and the default one (rank 1, smallest if several)."""
    return readings.groupBy("char").agg(
        F.sort_array(F.collect_set("reading")).alias("opts"),
        F.min(F.when(F.col("rank") == 1, F.col("reading"))).alias("default"))


def _with_neighbours(names: DataFrame) -> DataFrame:
    """One row per character of each name, with its position and both neighbours (null at the ends)."""
    chars = names.select("name", code_points(F.col("name")).alias("cs"))
    return chars.select("name", "cs", F.posexplode("cs").alias("pos", "char")).select(
        "name", "pos", "char",
        F.get(F.col("cs"), F.col("pos") - 1).alias("left"),
        F.get(F.col("cs"), F.col("pos") + 1).alias("right"))


def word_readings(overrides: DataFrame, readings: DataFrame) -> DataFrame:
    """The reading each polyphonic character takes inside each dictionary word.

    Each whole-name slug is aligned with the candidate readings of its
    characters (characters without one stand for themselves); the first
    alignment that spells the slug exactly gives the characters' readings.
    Output: (name, pos, char, left, right, reading).
    """
    opts = _char_options(readings)
    chars = _with_neighbours(overrides.select("name").distinct()).join(opts, "char", "left")
    chars = chars.withColumn("opts", F.coalesce("opts", F.array("char")))
    words = (chars.groupBy("name")
             .agg(F.array_sort(F.collect_list(F.struct("pos", "opts"))).alias("cs"))
             .join(overrides.select("name", "slug"), "name"))
    start = F.array(F.struct(F.lit("").alias("text"), F.array().cast("array<string>").alias("picks")))

    def step(acc, ch):
        grown = F.flatten(F.transform(acc, lambda a: F.transform(ch["opts"], lambda r: F.struct(
            F.concat(a["text"], r).alias("text"), F.concat(a["picks"], F.array(r)).alias("picks")))))
        return F.filter(grown, lambda x: F.col("slug").startswith(x["text"]))

    aligned = words.select("name", F.get(F.filter(F.aggregate("cs", start, step),
                                                  lambda x: x["text"] == F.col("slug")), F.lit(0))["picks"]
                           .alias("picks"))
    return (aligned.where(F.col("picks").isNotNull())
            .select("name", F.posexplode("picks").alias("pos", "reading"))
            .join(chars, ["name", "pos"])
            .where(F.size("opts") > 1)
            .select("name", "pos", "char", "left", "right", "reading"))


def context_rules(picked: DataFrame) -> DataFrame:
    """(char, side 'L' or 'R', neighbour, reading): the most frequent reading next to a neighbour."""
    sided = picked.select("char", F.lit("L").alias("side"), F.col("left").alias("neighbour"), "reading") \
        .unionByName(picked.select("char", F.lit("R").alias("side"), F.col("right").alias("neighbour"), "reading")) \
        .where(F.col("neighbour").isNotNull())
    counted = sided.groupBy("char", "side", "neighbour", "reading").count()
    return counted.groupBy("char", "side", "neighbour").agg(
        F.min_by("reading", F.struct((-F.col("count")).alias("c"), F.col("reading").alias("r"))).alias("reading"))


def char_priors(picked: DataFrame, min_words: int = 2, min_share: float = 2 / 3) -> DataFrame:
    """(char, _p): a polyphonic character's usual reading across dictionary words.

    Used when no neighbour rule applies: the character must occur in at
    least ``min_words`` words and its most frequent reading must cover at
    least ``min_share`` of them.
    """
    counts = picked.groupBy("char", "reading").agg(F.count_distinct("name").alias("n"))
    per_char = counts.groupBy("char").agg(
        F.sum("n").alias("total"),
        F.min_by("reading", F.struct((-F.col("n")).alias("c"), F.col("reading").alias("r"))).alias("_p"),
        F.max("n").alias("top"))
    return per_char.where((F.col("total") >= min_words) & (F.col("top") >= F.col("total") * min_share)) \
        .select("char", "_p")


def romanize_in_context(names: DataFrame, readings: DataFrame, overrides: DataFrame) -> DataFrame:
    """Slugs that pick polyphonic readings from word context, as a pronunciation dictionary would.

    A name that is itself a dictionary word (an override) takes its slug.
    Otherwise each polyphonic character takes the reading it has next to its
    left neighbour in a known word, else next to its right neighbour, else the
    reading it usually takes in known words, else its default reading; a
    character without a reading stays as it is.
    ``n_context`` counts characters whose reading came from context.
    """
    picked = word_readings(overrides, readings).persist()
    rules = context_rules(picked)
    prior = char_priors(picked)
    opts = _char_options(readings)
    chars = _with_neighbours(names.select("name").distinct()).join(opts, "char", "left")
    by_left = rules.where(F.col("side") == "L").select("char", F.col("neighbour").alias("left"),
                                                     F.col("reading").alias("_l"))
    by_right = rules.where(F.col("side") == "R").select("char", F.col("neighbour").alias("right"),
                                                      F.col("reading").alias("_r"))
    read = (chars.join(by_left, ["char", "left"], "left").join(by_right, ["char", "right"], "left")
            .join(prior, "char", "left")
            .withColumn("piece", F.coalesce("_l", "_r", "_p", "default", "char"))
            .withColumn("ctx", F.col("_l").isNotNull() | F.col("_r").isNotNull() | F.col("_p").isNotNull()))
    built = read.groupBy("name").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "piece"))), lambda x: x["piece"]), "")
        .alias("built"),
        F.count_if("ctx").cast("int").alias("n_context"))
    over = overrides.select("name", F.col("slug").alias("word"))
    return (names.select("name").distinct().join(built, "name", "left").join(over, "name", "left")
            .select("name", F.coalesce("word", "built", F.lit("")).alias("slug"),
                    F.when(F.col("word").isNotNull(), F.lit(0)).otherwise(F.coalesce("n_context", F.lit(0)))
                    .cast("int").alias("n_context"),
                    F.col("word").isNotNull().alias("dictionary_word")))
