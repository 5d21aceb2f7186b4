"""Repeatable synthetic tables of the social network, generated on Spark.

Every value is drawn from a seeded hash of ``(seed, salt, row key)``
(``functions.hashing``), so a table depends only on its inputs and the seed,
never on how the work is split or retried. Members are the distinct ids of
a given profiles table; draws of "a uniform member" pick a dense position
(``operators.indexing``) and join back to the id.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmuration.functions.hashing import uniform_int, uniform_unit
from murmuration.operators.indexing import dense_index

# Name parts for nicknames: 80 first names and 69 family names.
FIRST_NAMES = [
    "Ada", "Alma", "Arlo", "Basil", "Bea", "Bram", "Cleo", "Cyrus", "Dara", "Dex",
    "Edda", "Elio", "Esme", "Ezra", "Faye", "Finn", "Gaia", "Gus", "Hana", "Hugo",
    "Ines", "Ivo", "Jade", "Joel", "Kai", "Kira", "Lars", "Lena", "Levi", "Lior",
    "Mabel", "Milo", "Mina", "Nell", "Nico", "Noor", "Odin", "Olga", "Otto", "Pia",
    "Quinn", "Rafe", "Rhea", "Rosa", "Rumi", "Sage", "Saul", "Sena", "Tao", "Tess",
    "Theo", "Uma", "Ugo", "Vera", "Vito", "Wren", "Wade", "Xena", "Yara", "Yuri",
    "Zane", "Zoe", "Abel", "Bryn", "Cora", "Dov", "Elin", "Fern", "Gil", "Hedy",
    "Ilse", "Jory", "Kobe", "Lula", "Mose", "Nia", "Oren", "Pax", "Remy", "Sol",
]
FAMILY_NAMES = [
    "Abbot", "Ashby", "Barlow", "Birch", "Calder", "Carver", "Dalton", "Drake", "Ellery", "Emory",
    "Farrow", "Fenwick", "Garner", "Glover", "Hale", "Harlow", "Ingram", "Irving", "Jarvis", "Keane",
    "Kemp", "Lacey", "Lowell", "Marsh", "Mercer", "Nash", "Noble", "Oakes", "Orton", "Paxton",
    "Pryor", "Quill", "Radley", "Rowan", "Sallow", "Sexton", "Thorne", "Tolliver", "Upton", "Vance",
    "Voss", "Walden", "Wilder", "Yates", "Yarrow", "Zeller", "Alder", "Brook", "Crane", "Dunn",
    "Eames", "Frost", "Grove", "Hollis", "Ives", "Joyce", "Knox", "Lark", "Moss", "North",
    "Olsen", "Pike", "Reed", "Stone", "Tate", "Vail", "Webb", "Wolfe", "York",
]
# Job titles (15).
JOB_TITLES = [
    "Accountant", "Architect", "Baker", "Carpenter", "Chemist", "Data Analyst", "Electrician",
    "Florist", "Geologist", "Librarian", "Nurse", "Pharmacist", "Photographer", "Teacher",
    "Translator",
]
# Hobbies (20), one of them Swimming.
HOBBIES = [
    "Archery", "Baking", "Birdwatching", "Chess", "Climbing", "Cycling", "Dancing", "Fishing",
    "Gardening", "Hiking", "Juggling", "Knitting", "Painting", "Photography", "Pottery",
    "Reading", "Running", "Sailing", "Singing", "Swimming",
]
# How two members know each other (28 phrases; one holds a non-ASCII letter).
DESCRIPTIONS = [
    "Met at a book club", "Old school friends", "Former roommates", "Work colleagues",
    "Neighbours on the same street", "Met on a hiking trip", "Cousins", "Siblings",
    "Teammates in a football league", "Met at a wedding", "Friends from university",
    "Met at a concert", "Fellow volunteers", "Met in a cooking class", "Gym buddies",
    "Met while travelling abroad", "Childhood friends", "Business partners",
    "Met at a conference", "Share a hobby group", "Met through mutual friends",
    "Former classmates", "Met at the café downstairs", "Play chess together",
    "Met at a language exchange", "Members of the same choir", "Online gaming friends",
    "Met at a dog park",
]
# Action texts: a view, and the six follow-ups that may come after it.
VIEW_TEXT = "viewed the page"
FOLLOW_UP_TEXTS = [
    "liked a post", "left a comment", "shared the page", "sent a message",
    "saved a photo", "tagged a friend",
]

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_LETTERS_AND_SPACE = _LETTERS + " "


def _array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _choice(values, seed: int, salt: int, *keys) -> Column:
    return F.element_at(_array(values), uniform_int(seed, salt, 1, len(values), *keys).cast("int"))


_POOL_SIZE = 1 << 12


def _character_pool(alphabet: str, seed: int, salt: int) -> str:
    """A fixed pseudo-random string over ``alphabet``, the same for a seed."""
    rng = random.Random(seed * 1_000_003 + salt)
    return "".join(rng.choice(alphabet) for _ in range(_POOL_SIZE))


def _random_text(alphabet: str, length: int, seed: int, salt: int, *keys) -> Column:
    """``length`` characters from ``alphabet``: a window of a seeded random
    character pool at a per-row random offset (one hash per row)."""
    pool = _character_pool(alphabet, seed, salt)
    start = uniform_int(seed, salt, 1, _POOL_SIZE - length + 1, *keys).cast("int")
    return F.substring(F.lit(pool), start, length)


def _pad(text: Column, length, filler: Column) -> Column:
    """``text`` padded on the right with ``filler`` up to ``length`` (never cut)."""
    return F.when(F.length(text) >= length, text).otherwise(F.rpad(text, length, filler))


def generate_profiles(ids: DataFrame, seed: int = 42) -> DataFrame:
    """One profile per distinct ``id`` with fresh uniform values."""
    key = "id"
    base = F.lower(F.concat(_choice(FIRST_NAMES, seed, 1, key), _choice(FAMILY_NAMES, seed, 2, key)))
    nickname = F.substring(_pad(base, 10, _random_text(_LETTERS, 10, seed, 3, key)), 1, 20)
    return (ids.select(key).distinct()
            .select(key, nickname.alias("nickname"),
                    _choice(JOB_TITLES, seed, 4, key).alias("job_title"),
                    uniform_int(seed, 5, 1, 50, key).cast("int").alias("region_code"),
                    _choice(HOBBIES, seed, 6, key).alias("hobby")))


def _members(ids: DataFrame) -> tuple[DataFrame, int]:
    indexed = dense_index(ids, "id").checkpoint()
    return indexed, indexed.count()


def generate_follows(ids: DataFrame, n: int = 20_000_000, seed: int = 42,
                     partitions: int | None = None) -> DataFrame:
    """``n`` follow rows between two different uniform members; pairs may
    repeat. Needs at least two distinct ids."""
    spark = ids.sparkSession
    members, count = _members(ids)
    if count < 2:
        raise ValueError("generating follows needs at least two members")
    rel = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "rel_id")
    first = uniform_int(seed, 10, 0, count - 1, "rel_id")
    other = F.pmod(first + 1 + uniform_int(seed, 11, 0, count - 2, "rel_id"), F.lit(count))
    edges = rel.select("rel_id", first.alias("_a"), other.alias("_b"),
                       uniform_int(seed, 12, 1, 1_000_000, "rel_id").alias("since"),
                       _choice(DESCRIPTIONS, seed, 13, "rel_id").alias("description"))
    a = members.select(F.col("idx").alias("_a"), F.col("id").alias("follower_id"))
    b = members.select(F.col("idx").alias("_b"), F.col("id").alias("followee_id"))
    return (edges.join(a, "_a").join(b, "_b")
            .select("rel_id", "follower_id", "followee_id", "since", "description"))


def generate_activity(ids: DataFrame, n: int = 10_000_000, view_probability: float = 0.75,
                      seed: int = 42, block: int = 1 << 18, partitions: int | None = None) -> DataFrame:
    """Exactly ``n`` actions with ids 1..n: each visit is a view by a uniform
    member of a uniform page at a uniform time, followed with probability
    ``1 - view_probability`` by one follow-up (same member and page, next id,
    0..5 later).

    Ids are a running count of rows over visits. Visits are cut into blocks:
    a small table of per-block row counts gives each block its first id, and
    a window over one block at a time numbers the rows inside it.
    """
    spark = ids.sparkSession
    members, count = _members(ids)
    visits = spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "visit")
    follow = uniform_unit(seed, 20, "visit") >= F.lit(float(view_probability))
    visits = visits.select("visit", follow.alias("_follow"),
                           F.floor(F.col("visit") / block).alias("_block"),
                           (F.lit(1) + follow.cast("int")).alias("_rows"))
    sizes = visits.groupBy("_block").agg(F.sum("_rows").alias("_n"))
    before_block = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_block", F.coalesce(F.sum("_n").over(before_block), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_block").orderBy("visit").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (visits.join(F.broadcast(offsets), "_block")
                .withColumn("_first", F.lit(1) + F.col("_offset")
                            + F.coalesce(F.sum("_rows").over(within), F.lit(0)))
                .filter(F.col("_first") <= n))
    view_len = uniform_int(seed, 23, 20, 50, "visit")
    follow_len = uniform_int(seed, 24, 20, 50, "visit")
    view_time = uniform_int(seed, 25, 1, 1_000_000, "visit")
    view = F.struct(F.col("_first").alias("action_id"),
                    _pad(F.lit(VIEW_TEXT), view_len, _random_text(_LETTERS_AND_SPACE, 50, seed, 26, "visit"))
                    .alias("action_type"), view_time.alias("action_time"))
    follow_up = F.struct((F.col("_first") + 1).alias("action_id"),
                         _pad(_choice(FOLLOW_UP_TEXTS, seed, 27, "visit"), follow_len,
                              _random_text(_LETTERS_AND_SPACE, 50, seed, 28, "visit")).alias("action_type"),
                         (view_time + uniform_int(seed, 29, 0, 5, "visit")).alias("action_time"))
    rows = F.when(F.col("_follow"), F.array(view, follow_up)).otherwise(F.array(view))
    by = members.select(F.col("idx").alias("_who"), F.col("id").alias("by_who"))
    page = members.select(F.col("idx").alias("_page"), F.col("id").alias("what_page"))
    drawn = numbered.select(uniform_int(seed, 21, 0, count - 1, "visit").alias("_who"),
                            uniform_int(seed, 22, 0, count - 1, "visit").alias("_page"),
                            F.explode(rows).alias("_a"))
    return (drawn.join(by, "_who").join(page, "_page")
            .select(F.col("_a.action_id").alias("action_id"), "by_who", "what_page",
                    F.col("_a.action_type").alias("action_type"),
                    F.col("_a.action_time").cast("bigint").alias("action_time"))
            .filter(F.col("action_id") <= n))


# Coordinate ranges of generated points, bounds included.
POINT_RANGES = {"w": (0, 10_000), "x": (20_000, 1_000_000), "y": (-5_000, 5_000), "z": (250_000, 750_000)}


def generate_points(ids: DataFrame, seed: int = 42) -> DataFrame:
    """One point per distinct ``point_id`` with fresh uniform integer
    coordinates."""
    key = "point_id"
    coords = [uniform_int(seed, 30 + i, lo, hi, key).cast("double").alias(c)
              for i, (c, (lo, hi)) in enumerate(POINT_RANGES.items())]
    return ids.select(key).distinct().select(key, *coords)
