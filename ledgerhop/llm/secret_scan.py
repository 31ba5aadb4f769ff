"""Secrets in texts: those that give themselves away, and parts that do so only together.

A user name, a random-looking string or an address means little alone.  Near
each other they are a working login.  Such weak parts are reported only where
their complements stand within the same scope: a string needs an identifier, an
identifier needs a secret, and an address needs both.  The scope is the block of
settings around a part, however long, and what stands close to the part anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerhop.llm.shared import settled, spread

SCOPE = 200   # most code points between linked parts outside a block of settings, without other parts between them
SETTING = r"""[A-Za-z_][A-Za-z0-9_.-]*+["']?[\x20\t]*+[:=](?!//)"""   # a paragraph with two of these is a block of settings
PARAGRAPH = r"(?<=\n)(?=[\x20\t\r]*+\n)"                            # stands before each blank line

# Kind, what it is (a strong kind is reported by itself), pattern, group that must be long enough, and how long.
KINDS = (
    ("assign", "secret", True, r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "identifier", True, r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "secret", True, r"[0-9a-f]{24,}+", 0, 24),
    ("string", "secret", False, r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", 0, 20),
    ("user", "identifier", False, r"""\b((?i)user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@-]+)""", 2, 3),
    ("endpoint", "endpoint", False, r"""\b[a-z][a-z0-9+]*://[^\x00-\x20"'<>]+""", 0, 8),
)
BLOCK = len(KINDS)                               # stands for a block of settings among the kinds
RANDOM = r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"   # what a string of kind "string" must mix


def _hits(text: Column) -> Column:
    """Every match of every kind: its place in the order, the code points before it since the last match, and its own."""
    kinds = []
    for number, (_, _, _, pattern, group, least) in enumerate(KINDS):
        whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
        hit = F.transform(
            F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value")),
            lambda x, i: F.struct(F.lit(number).alias("kind"), i.alias("place"), F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("length"),
                                  ((F.length(x["value"]) >= least) & (x["value"].rlike(RANDOM) if KINDS[number][0] == "string" else F.lit(True))).alias("valid")))
        kinds.append(F.when(F.regexp_like(text, F.lit(pattern)), hit).otherwise(F.array().cast(
            "array<struct<kind: int, place: int, gap: int, length: int, valid: boolean>>")))
    return F.filter(F.concat(*kinds), lambda x: x["length"].isNotNull())


def _blocks(text: Column) -> Column:
    """Every paragraph in the form of ``_hits``; those that are blocks of settings are valid."""
    return F.transform(F.split(text, PARAGRAPH, -1), lambda x, i: F.struct(
        F.lit(BLOCK).alias("kind"), i.alias("place"), F.lit(0).alias("gap"), F.length(x).alias("length"),
        (F.regexp_count(x, F.lit(SETTING)) > 1).alias("valid")))


def _linked(spans: DataFrame) -> DataFrame:
    """Weak spans whose complements stand within the scope.

    Distances leave out the text of all parts, so a long key does not separate
    its neighbours.  Each span is compared with the nearest one of each role on
    either side, so a text full of candidates makes no more rows than it has parts.
    """
    role = F.element_at(F.lit([kind[1] for kind in KINDS] + [None]), F.col("kind") + 1)
    forward, back = Window.partitionBy("digest").orderBy("begin"), Window.partitionBy("digest").orderBy(F.desc("begin"))
    before = Window.partitionBy("digest").orderBy("begin", "kind").rowsBetween(Window.unboundedPreceding, -1)
    part = F.col("role").isNotNull()
    placed = (spans.withColumn("role", role)
              .withColumn("from", F.greatest("begin", F.max(F.when(part, F.col("end"))).over(before)))
              .withColumn("covered", F.when(part, F.greatest(F.col("end") - F.col("from"), F.lit(0))))
              .withColumn("at", F.col("from") - F.coalesce(F.sum("covered").over(before), F.lit(0)))
              .withColumn("block", F.max(F.when(~part, F.struct("begin", "end"))).over(forward)))
    inside = F.col("begin") < F.col("block.end")
    near = {}
    for other in ("identifier", "secret"):
        own = F.when(F.col("role") == other, F.struct("at", "begin"))
        placed = placed.withColumn(f"{other}_before", F.max(own).over(forward)).withColumn(f"{other}_after", F.min(own).over(back))
        last, following = F.col(f"{other}_before"), F.col(f"{other}_after")
        near[other] = F.coalesce(F.col("at") - last["at"] <= SCOPE, F.lit(False)) | F.coalesce(following["at"] - F.col("at") <= SCOPE, F.lit(False)) | F.coalesce(
            inside & ((last["begin"] >= F.col("block.begin")) | (following["begin"] < F.col("block.end"))), F.lit(False))
    complete = (F.when(F.col("role") == "secret", near["identifier"]).when(F.col("role") == "identifier", near["secret"])
                .otherwise(near["identifier"] & near["secret"]))
    weak = [number for number, kind in enumerate(KINDS) if not kind[2]]
    return placed.where(F.col("kind").isin(weak) & complete).select("digest", "kind", "begin", "end")


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``spans`` of each row's whole text, one row per row of ``docs``.

    ``spans`` is an array of (begin, order, kind, end), sorted, in code points with
    the end exclusive; ``order`` is the kind's place in ``KINDS``.  Matches of one
    kind do not overlap.  Weak spans that touch a strong one are left out.  A
    NULL or empty text has no spans.  Equal texts are searched for links once.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.sha2(text, 256).alias("digest"))
    weak = [number for number, kind in enumerate(KINDS) if not kind[2]]
    found = docs.select(F.sha2(text, 256).alias("digest"), text.alias("text"), _hits(text).alias("hits"))
    blocks = F.when(F.exists("hits", lambda x: x["valid"] & x["kind"].isin(weak)), _blocks(F.col("text"))).otherwise(F.array())
    hits = found.select("digest", F.explode(F.concat("hits", blocks)).alias("hit")).select("digest", "hit.*").distinct()
    so_far = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("digest", "kind").orderBy("place"))
    spans = settled(hits.withColumn("end", so_far).where("valid").select("digest", "kind", (F.col("end") - F.col("length")).alias("begin"), "end"))
    strong = [number for number, kind in enumerate(KINDS) if kind[2]]
    own = spans.where(F.col("kind").isin(strong))
    linked = _linked(spans)
    touched = own.select("digest", F.col("begin").alias("from"), F.col("end").alias("to"))
    linked = linked.join(touched, (linked.digest == touched.digest) & (F.col("begin") < F.col("to")) & (F.col("from") < F.col("end")), "left_anti")
    name = F.element_at(F.lit([kind[0] for kind in KINDS]), F.col("kind") + 1)
    each = F.struct("begin", F.col("kind").alias("order"), name.alias("kind"), "end")
    listed = own.union(linked).groupBy(F.col("digest").alias("of")).agg(F.array_sort(F.collect_list(each)).alias("spans"))
    return (rows.join(spread(listed), F.col("digest") == F.col("of"), "left")
            .select("id", F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)).alias("spans")))
