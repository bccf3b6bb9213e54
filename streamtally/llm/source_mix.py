"""Mix a corpus to target weights over a tree of domains, languages and sources.

A token budget flows down the tree in proportion to the weights. A leaf can give its tokens at
most ``epochs`` times; what it can't give goes to its siblings first, and only what they can't give
either goes back to the next level up. Each leaf then repeats its documents in a seeded order until
its budget is used: whole epochs, and a prefix of the order for the rest.

Rules: tokens are words between white space; a null or empty text has none and follows its order.
Null levels are the level ``""``. Rows with equal ids and texts are chosen together.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.tables import documents, saved

LEVELS = ["domain", "lang", "source"]
#: The order of a leaf's documents is a number of so many digits in base 256.
DIGITS = 5

#: Weights of the production mix; a child without an entry has weight 1 beside its siblings.
CRAWL_SOURCE = "src0"
WEIGHTS = {
    ("crawl",): 0.4,
    ("reference",): 0.6,
    **{(domain, lang): weight for domain in ("crawl", "reference") for lang, weight in (("en", 0.55), ("de", 0.15), ("es", 0.15), ("fr", 0.15))},
}


@dataclass
class Branch:
    """A node of the tree with the tokens that it can give."""

    path: tuple[str, ...]
    capacity: float = 0.0
    children: dict[str, Branch] = field(default_factory=dict)


def leaf_budgets(capacities: dict[tuple[str, ...], float], weights: dict[tuple[str, ...], float], budget: float) -> dict:
    """Tokens for each leaf path, given what each can give."""
    root = Branch(())
    for path, capacity in capacities.items():
        branch = root
        branch.capacity += capacity
        for i, name in enumerate(path):
            branch = branch.children.setdefault(name, Branch(path[: i + 1]))
            branch.capacity += capacity
    found: dict[tuple[str, ...], float] = {}

    def share(branch: Branch, tokens: float) -> None:
        if not branch.children:
            found[branch.path] = tokens
            return
        open_, given = list(branch.children.values()), {}
        while open_:
            total = sum(weights.get(b.path, 1.0) for b in open_)
            left = tokens - sum(given.values())
            parts = {b.path: left * weights.get(b.path, 1.0) / total if total else 0.0 for b in open_}
            full = [b for b in open_ if parts[b.path] >= b.capacity]
            given |= {b.path: b.capacity for b in full} if full else parts
            open_ = [b for b in open_ if b not in full] if full else []
        for child in branch.children.values():
            share(child, given[child.path])

    share(root, min(budget, root.capacity))
    return found


def _prefix_ends(rows: DataFrame, budgets: dict[tuple[str, ...], float]) -> dict[tuple[str, ...], int]:
    """For each leaf, the place in its order up to which its documents fit the budget.

    The place is found digit by digit: each step sums the tokens of a leaf by the next digit, among
    rows that share the digits found so far. It collects at most 256 sums a leaf.
    """
    spark, ends, left = rows.sparkSession, dict.fromkeys(budgets, 0), dict(budgets)
    schema = ", ".join(f"{level} string" for level in LEVELS) + ", found long"
    for digit in range(DIGITS):
        found = spark.createDataFrame([(*path, end) for path, end in ends.items()], schema)
        shift = 8 * (DIGITS - digit - 1)
        here = rows.join(found, LEVELS).where(F.shiftright("place", shift + 8) == F.col("found"))
        sums: dict[tuple[str, ...], dict[int, int]] = {path: {} for path in ends}
        for row in here.groupBy(*LEVELS, F.shiftright("place", shift).alias("at")).agg(F.sum("tokens").alias("tokens")).collect():
            sums[tuple(row[level] for level in LEVELS)][row["at"]] = row["tokens"]
        for path, end in ends.items():
            at = end << 8
            while at < (end << 8) + 255 and sums[path].get(at, 0) <= left[path]:
                left[path] -= sums[path].get(at, 0)
                at += 1
            ends[path] = at
    return ends


def mixed_documents(
    docs: DataFrame, budget_share: float, epochs: int, seed: int, weights: dict[tuple[str, ...], float] = WEIGHTS, domain: Column | None = None
) -> DataFrame:
    """Each row of ``docs`` that is used, as the struct ``row``, with its leaf, tokens and ``times``.

    ``budget_share`` is the size of the mix as a share of the tokens of ``docs``.
    """
    domain = F.when(F.col("source") == CRAWL_SOURCE, "crawl").otherwise("reference") if domain is None else domain
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(domain, F.lit("")).alias("domain"),
        F.coalesce(F.col("lang"), F.lit("")).alias("lang"),
        F.coalesce(F.col("source"), F.lit("")).alias("source"),
        F.size(F.array_remove(F.split(F.translate(text, "\n\t\r", "   "), " "), "")).cast("long").alias("tokens"),
        F.shiftrightunsigned(F.xxhash64("doc_id", text, F.lit(seed)), 64 - 8 * DIGITS).alias("place"),
    )
    sizes = saved(placed.drop("row"))
    totals = {tuple(r[level] for level in LEVELS): r["tokens"] for r in sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")).collect()}
    budgets = leaf_budgets({path: n * epochs for path, n in totals.items()}, weights, budget_share * sum(totals.values()))
    whole = {path: int(budgets[path] // n) if n else epochs for path, n in totals.items()}
    ends = _prefix_ends(sizes, {path: budgets[path] - whole[path] * n for path, n in totals.items()})
    schema = ", ".join(f"{level} string" for level in LEVELS) + ", whole int, found long"
    leaves = docs.sparkSession.createDataFrame([(*path, whole[path], end) for path, end in ends.items()], schema)
    times = F.col("whole") + (F.col("place") < F.col("found")).cast("int")
    return placed.join(F.broadcast(leaves), LEVELS).withColumn("times", times).where("times > 0").drop("whole", "found", "place")


def apply_mix(docs: DataFrame, budget_share: float = 0.9, epochs: int = 1, seed: int = 1) -> DataFrame:
    """The rows of the mix with the columns of ``docs``, each as often as it is used."""
    used = mixed_documents(docs, budget_share, epochs, seed)
    return used.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix half as large as ``documents``, with up to two epochs of a source."""
    used = mixed_documents(documents(spark, folder), 0.5, 2, 1)
    return used.select(F.col("row.doc_id").alias("doc_id"), *LEVELS, "tokens", "times")
