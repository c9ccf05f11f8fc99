"""Find credentials in texts: by pattern, and by how random a string looks.

Keys and tokens are random, identifiers are not. Two first-order Markov models over
characters, one of random strings and one of ordinary identifiers, give each long
string a likelihood; a string is reported if the first explains it far better. Both
are trained from labelled samples, and all of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, group whose length counts, least length. Leftmost matches that do not overlap.
PATTERNS = [
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]{12,}+", 0, 16),
    ("hex", r"[0-9a-f]{32,}+", 0, 32),
]
KINDS = [kind for kind, *_ in PATTERNS] + ["random"]

# Strings long enough to tell random from ordinary; the possessive ends spare the matcher from retrying.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
CODES = len(ALPHABET) + 1  # 0 stands for any other character
PRIOR = 10  # how many observed pairs the frequency of the second character alone weighs
SPAN = "struct<start:int,order:int,kind:string,end:int,value:string>"
SPANS = f"array<{SPAN}>"
BLOCK = 256


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` evaluated once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def scanned(items: Column, start: dict[str, Column], step, kind: str) -> Column:
    """What ``step`` gives for each item of an array in turn, without nulls.

    ``step`` takes the state, a struct like ``start``, and an item; it returns the new
    state as a dict and a value of type ``kind``. An appended array is copied, so values
    are gathered block by block: time grows with the number of items.
    """
    struct = lambda fields: F.struct(*(c.alias(name) for name, c in fields.items()))
    empty = lambda of: F.expr(f"CAST(array() AS array<{of}>)")

    def one(state: Column, item: Column) -> Column:
        new, value = step(state["now"], item)
        out = bound(value, lambda v: F.when(v.isNull(), state["out"]).otherwise(F.array_append(state["out"], v)))
        return F.struct(struct(new).alias("now"), out.alias("out"))

    def fold(everything: Column) -> Column:
        def block(state: Column, number: Column) -> Column:
            some = F.slice(everything, number * BLOCK + 1, F.lit(BLOCK))
            done = F.aggregate(some, F.struct(state["now"].alias("now"), empty(kind).alias("out")), one)
            return bound(done, lambda d: F.struct(d["now"].alias("now"), F.array_append(state["out"], d["out"]).alias("out")))

        begin = F.struct(struct(start).alias("now"), empty(f"array<{kind}>").alias("out"))
        return F.aggregate(F.sequence(F.lit(0), F.floor(F.size(everything) / BLOCK).cast("int")), begin, block)["out"]

    return F.flatten(bound(items, fold))


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches as structs ``start``, ``order``, ``kind``, ``end`` and ``value``, in code points.

    What lies between the matches gives their places.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole

    def step(state: Column, pair: Column) -> tuple[dict[str, Column], Column]:
        start = state["at"] + pair["gap"]
        end = start + pair["whole"]
        return {"at": end}, F.struct(start.alias("start"), end.alias("end"))

    gap, length = (F.transform(texts, F.length) for texts in (F.split(text, pattern, -1), whole))
    pairs = F.slice(F.arrays_zip(gap.alias("gap"), length.alias("whole")), 1, F.size(whole))
    places = scanned(pairs, {"at": F.lit(0)}, step, "struct<start:int,end:int>")
    named = F.transform(
        F.arrays_zip(places.alias("place"), value.alias("value")),
        lambda m: F.struct(
            m["place"]["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("order"),
            F.lit(kind).alias("kind"),
            m["place"]["end"].alias("end"),
            m["value"].alias("value"),
        ),
    )
    kept = F.filter(named, lambda m: F.length(m["value"]) >= least)
    return F.when(text.rlike(pattern), kept).otherwise(F.expr(f"CAST(array() AS {SPANS})"))


def train(samples: DataFrame, value: str = "value", is_random: str = "is_random", most: int = 20_000) -> list[float]:
    """Log-likelihood ratio of each pair of neighbouring characters, as a table of ``CODES`` squared entries.

    Uses at most ``most`` distinct samples of either label, drawn by hash. Rows without a value or label are left out.
    """
    clean = samples.select(F.col(value).alias("value"), F.col(is_random).alias("is_random")).where(
        "length(value) > 1 AND is_random IS NOT NULL"
    )
    drawn = [
        clean.where(F.col("is_random") == label).distinct().orderBy(F.xxhash64("value"), "value").limit(most)
        for label in (True, False)
    ]
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda k: F.substr("value", k, F.lit(2))))
    counted = drawn[0].union(drawn[1]).select("is_random", pair.alias("pair")).groupBy("is_random", "pair").count()
    seen: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for r in counted.collect():
        if all(c in ALPHABET for c in r["pair"]):
            seen[r["is_random"]][r["pair"]] = r["count"]
    ratio = [[math.log(r) - math.log(o) for r, o in zip(*rows)] for rows in zip(_chances(seen[True]), _chances(seen[False]))]
    # Characters outside the alphabet have code 0 and say nothing.
    return [0.0] * CODES + [x for row in ratio for x in (0.0, *row)]


def _chances(pairs: dict[str, int]) -> list[list[float]]:
    """Probability of each character after each other one.

    After a character that is rare in the samples, how common the next one is
    anywhere decides.
    """
    alone = [sum(pairs.get(a + b, 0) for a in ALPHABET) + 0.5 for b in ALPHABET]
    alone = [n / sum(alone) for n in alone]
    rows = [[pairs.get(a + b, 0) for b in ALPHABET] for a in ALPHABET]
    return [[(n + PRIOR * p) / (sum(row) + PRIOR) for n, p in zip(row, alone)] for row in rows]


def randomness(value: Column, table: list[float]) -> Column:
    """How much likelier, as a logarithm, the value is among random strings than among identifiers."""
    entries = F.split(F.lit(",".join(map(repr, table))), ",").cast("array<double>")  # folded into a constant
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("int").alias("last"))
    scored = F.aggregate(
        codes,
        start,
        lambda s, c: F.struct(
            (s["sum"] + F.coalesce(F.get(entries, s["last"] * CODES + c), F.lit(0.0))).alias("sum"), c.alias("last")
        ),
    )
    return scored["sum"]


def find_secrets(documents: DataFrame, table: list[float], text: str = "text", least_ratio: float = 12.0) -> DataFrame:
    """Every credential in every whole text.

    Returns one row per input row: ``row`` (the input columns as a struct) and
    ``secrets``, an array of ``start``, ``order``, ``kind``, ``end`` and ``value``
    sorted by start, then kind. Kinds are those of ``PATTERNS`` and ``random`` for
    strings that only the models report, with a log-likelihood ratio of at least
    ``least_ratio``. A null text counts as empty; repeated rows are answered alike.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    out = documents.select(F.struct("*").alias("row"), body.alias("text"))
    by_pattern = [spans(F.col("text"), *p) for p in PATTERNS]
    out = out.select("row", "text", F.concat(*by_pattern).alias("base"))
    random = F.filter(spans(F.col("text"), "random", CANDIDATE, 0, 16), lambda c: randomness(c["value"], table) >= least_ratio)
    out = out.select("row", "base", F.array_sort(F.concat("base", random)).alias("all"))
    new = F.when(F.size("all") > F.size("base"), apart("all")).otherwise(F.expr(f"CAST(array() AS {SPANS})"))
    return out.select("row", F.array_sort(F.concat("base", new)).alias("secrets"))


def apart(found: str) -> Column:
    """The random strings among spans sorted by start that overlap no span of a pattern.

    One is held back until the next has come, as a pattern can still match inside.
    """
    none = F.lit(None).cast(SPAN)

    def step(state: Column, span: Column) -> tuple[dict[str, Column], Column]:
        held, random = state["held"], span["kind"] == "random"
        free = held["end"] <= span["start"]
        new = F.when(random, F.when(state["covered"] <= span["start"], span)).when(~free, none).otherwise(held)
        covered = F.when(random, state["covered"]).otherwise(F.greatest(state["covered"], span["end"]))
        return {"held": new, "covered": covered}, F.when(random, held)

    last = F.struct(*(F.lit(v).cast(t).alias(n) for n, t, v in (("start", "int", 2**31 - 1), ("order", "int", 9), ("kind", "string", "random"), ("end", "int", 2**31 - 1), ("value", "string", ""))))
    return scanned(F.array_append(found, last), {"held": none, "covered": F.lit(0)}, step, SPAN)


def samples_from(documents: DataFrame, text: str = "text") -> DataFrame:
    """Labelled strings from the texts themselves: ``value`` and ``is_random``.

    Values that the patterns find are random. Ordinary are, in the same texts, words of
    letters with at most underscores and hyphens between and digits at the end, and
    long numbers.
    """
    body = F.col(text)
    random = F.flatten(F.array(*(F.regexp_extract_all(body, F.lit(p), F.lit(g)) for _, p, g, _ in PATTERNS[:2])))
    hits = documents.where(body.rlike(PATTERNS[0][1]) | body.rlike(PATTERNS[1][1]))
    word = F.lit(r"\b(?:[A-Za-z][A-Za-z_-]{7,}+[0-9]{0,6}+|[0-9]{8,}+)\b")
    return (
        hits.select(F.explode(random).alias("value"), F.lit(True).alias("is_random"))
        .where("length(value) >= 16")
        .union(hits.select(F.explode(F.regexp_extract_all(body, word, F.lit(0))), F.lit(False)))
    )
