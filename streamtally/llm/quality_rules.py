"""Quality rules for documents, including lines repeated across the documents of a host.

Per document: counts of words, symbols, repeated lines and words in repeated three-word windows.
Across documents: every line is normalised and hashed, and the distinct texts of a host that hold
it are counted (copies of one text count once). Lines above the limit are boilerplate: they are taken
out of the texts, and a document of which too little remains without them is rejected.

Rules: words are runs of characters other than space and ASCII control white space. A null text
has no words, and documents without words fail the base rule. A null host counts as ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.tables import documents, saved

SPACES = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
#: Percentage of words in repeated windows above which a text is rejected.
MAX_REPEATED = 50
#: A line is boilerplate when more than this share of a host's distinct texts hold it ...
MAX_LINE_SHARE = 0.2
#: ... and more than this many of them.
MIN_LINE_TEXTS = 20
#: Share of its characters that a document has to keep without boilerplate lines.
MIN_REST = 0.3

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(SPACES))))


def _words(text: Column) -> Column:
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _repeat_starts() -> Column:
    """Positions of the three-word windows that occur twice or more, given ``windows``.

    ``windows`` holds the hash of each window with its position in the low ``shift`` bits, sorted,
    so that repeated windows are neighbours. The few neighbours whose hash bits agree are compared
    by the full hashes of their words.
    """
    place = "cast({} & (shiftleft(1L, shift) - 1) as int)"
    a, b = place.format("a"), place.format("b")
    words = " and ".join(f"get(hashes, {a} + {k}) = get(hashes, {b} + {k})" for k in range(3))
    pair = f"if(shiftrightunsigned(a ^ b, shift) = 0 and {words}, array({a}, {b}), null)"
    pairs = f"array_compact(zip_with(windows, slice(windows, 2, size(windows)), (a, b) -> {pair}))"
    return F.expr(f"sort_array(array_distinct(flatten({pairs})))")


def measured(docs: DataFrame, text_column: str) -> DataFrame:
    """``docs`` without the text, with ``MEASURES`` and ``lines``: key and length of each line."""
    text = F.col(text_column)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    key = lambda line: F.struct(_line_key(line).alias("key"), F.char_length(line).alias("chars"))
    rest = [c for c in docs.columns if c != text_column]
    out = docs.withColumn("words", _words(text)).withColumn("raw_lines", lines)
    out = out.select(
        *rest,
        F.xxhash64(text).alias("text_key"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("raw_lines") - F.size(F.array_distinct("raw_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("raw_lines", key).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    out = out.withColumn("shift", F.length(F.bin(F.size("hashes"))))
    window = "shiftleft(xxhash64(h, get(hashes, i + 1), get(hashes, i + 2)), shift) + i"
    windows = f"transform(slice(hashes, 1, greatest(size(hashes) - 2, 0)), (h, i) -> {window})"
    out = out.withColumn("windows", F.expr(f"sort_array({windows})")).withColumn("starts", _repeat_starts())
    # In order of position, each repeated window adds the words that the last one did not cover.
    added = "zip_with(starts, slice(starts, 2, size(starts)), (a, b) -> least(3, coalesce(b - a, 3)))"
    covered = F.expr(f"aggregate({added}, 0L, (total, n) -> total + n)")
    return out.withColumn("n_repeat_words", covered).drop("hashes", "shift", "windows", "starts")


def boilerplate_lines(measures: DataFrame) -> DataFrame:
    """``(host, frequent)``: the keys of each host's lines above the limits.

    A host has at most (mean lines of its texts / ``MAX_LINE_SHARE``) of them.
    """
    text_mark = F.lit(0).cast("long")  # an extra key per text, which counts a host's texts
    keys = F.array_distinct(F.concat(F.array(text_mark), F.col("lines.key")))
    counts = saved(
        measures.select("host", "text_key", F.explode(keys).alias("key"))
        .groupBy("host", "key")
        .agg(F.count_distinct("text_key").alias("texts"))
        .where((F.col("key") == 0) | (F.col("texts") > MIN_LINE_TEXTS))
    )
    hosts = counts.where("key = 0").select("host", F.col("texts").alias("host_texts"))
    return (
        counts.where("key <> 0")
        .join(hosts, "host")
        .where(F.col("texts") > MAX_LINE_SHARE * F.col("host_texts"))
        .groupBy("host")
        .agg(F.collect_list("key").alias("frequent"))
    )


def with_verdict(measures: DataFrame) -> DataFrame:
    """``measures`` with ``base_failed``, ``kept`` and the host's ``frequent`` lines (null: none)."""
    frequent = saved(boilerplate_lines(measures))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line["chars"])
    rest = F.filter("lines", lambda line: ~F.array_contains("frequent", line["key"]))
    depleted = F.col("frequent").isNotNull() & (chars(rest) < MIN_REST * chars(F.col("lines")))
    return (
        measures.join(frequent, "host", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & ~depleted)
        .drop("lines")
    )


def quality_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """One row per document: its measures, whether the base rule rejects it and the verdict."""
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(host_column), F.lit("")).alias("host"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    # Texts are read once; the lines are counted and judged from the saved measures.
    measures = saved(measured(texts, "text"))
    return with_verdict(measures).select("doc_id", *MEASURES, "base_failed", "kept")


def keep_good(docs: DataFrame, text_column: str = "text", host_column: str = "source", length_column: str = "n_chars") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, and texts without boilerplate lines.

    ``length_column``, if there is one, has the length of the text that is left.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col(host_column), F.lit("")).alias("host"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    # Row numbers keep the filter above the measures, which it would otherwise compute once more
    # for each time that the verdict refers to them.
    judged = with_verdict(measured(rows, "text")).select("row", "kept", "frequent", F.monotonically_increasing_id().alias("number"))
    own = F.filter(F.split(F.col("row")[text_column], "\n"), lambda line: ~F.array_contains("frequent", _line_key(line)))
    left = judged.where("kept and number >= 0").withColumn("left", F.when(F.col("frequent").isNotNull(), F.array_join(own, "\n")))
    new = {text_column: F.col("left"), length_column: F.char_length("left").cast("long")}
    return left.select(*[F.coalesce(new.get(c, F.lit(None)), F.col("row")[c]).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report over the whole ``documents`` table."""
    return quality_report(documents(spark, folder))
