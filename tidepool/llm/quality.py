"""Quality rules whose limits adapt to each language and source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .frames import staged, unused_name

#: Measures that a rule looks at, with the least distance above the usual range that counts as unusual.
RULES = {"symbol_share": 0.03, "repeat_share": 0.4, "dup_line_share": 0.4, "shout_share": 0.3}
#: How far above the upper quartile a limit lies, in distances between the quartiles.
FENCE = 3.0
#: Rows at which the limits of a source count as much as those of its whole language; fewer rows count less, more count more.
EVEN_ROWS = 100
#: Width of a sketch's cells: neighbouring values differ by this factor.
CELL_WIDTH = 1.02

_WHITE = " \t\n\x0b\x0c\r"


def measure_text(documents: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add struct ``into`` with the counts and shares that the rules look at.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts words in
    windows of three that occur at least twice in the text, ``n_dup_lines`` the lines with
    a word that equal an earlier line. Null and empty texts have zeros.
    """
    work = [f"{into}_{x}" for x in ("text", "words", "bits", "codes", "places")]
    body, words, bits, codes, places = (f"`{x}`" for x in work)
    n = f"size({words})"
    out = documents.withColumn(work[0], F.coalesce(F.col(text), F.lit("")))
    trimmed = F.btrim(F.col(work[0]), F.lit(_WHITE))
    out = out.withColumn(work[1], F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+")))
    # Hash and place of each window in one number; the place takes the lower bits, and sorting brings equal windows together.
    out = out.withColumn(work[2], F.expr(f"length(bin({n}))"))
    window = f"xxhash64({words}[i], {words}[i + 1], {words}[i + 2])"
    out = out.withColumn(work[3], F.expr(
        f"if({n} < 3, cast(array() as array<bigint>), sort_array(transform(sequence(0, {n} - 3), i -> shiftleft({window}, {bits}) | i)))"
    ))
    same = f"shiftright(x, {bits}) = shiftright(get({codes}, i %s 1), {bits})"
    out = out.withColumn(work[4], F.expr(
        f"sort_array(transform(filter({codes}, (x, i) -> coalesce({same % '-'}, false) or coalesce({same % '+'}, false)),"
        f" x -> x & (shiftleft(1L, {bits}) - 1)))"
    ))
    lines = f"filter(split({body}, '\\n'), x -> btrim(x, ' \\t\\n\\u000b\\f\\r') != '')"
    counts = {
        "n_words": f"cast({n} as bigint)",
        "word_chars": f"cast(length(array_join({words}, '')) as bigint)",
        "n_symbols": f"cast(length({body}) - length(translate({body}, '#*$%&|<>', '')) as bigint)",
        "n_lines": f"cast(size({lines}) as bigint)",
        "n_dup_lines": f"cast(size({lines}) - size(array_distinct({lines})) as bigint)",
        "n_repeat_words": f"aggregate(transform({places}, (p, i) -> least(3L, coalesce(get({places}, i + 1) - p, 3L))), 0L, (a, x) -> a + x)",
        "n_shouts": f"cast(length({body}) - length(replace({body}, '!', '')) as bigint)",
    }
    out = out.withColumn(into, F.struct(*(F.expr(e).alias(k) for k, e in counts.items())))
    return out.drop(*work)


def _shares(m: Column) -> dict[str, Column]:
    share = lambda a, b: a / F.greatest(b, F.lit(1).cast("long"))
    return {
        "symbol_share": share(m["n_symbols"], m["word_chars"]), "repeat_share": share(m["n_repeat_words"], m["n_words"]),
        "dup_line_share": share(m["n_dup_lines"], m["n_lines"]), "shout_share": share(m["n_shouts"], m["n_words"]),
    }


def adaptive_limits(measured: DataFrame, language: str = "lang", source: str = "source", measures: str = "measures") -> DataFrame:
    """The highest usual value of each rule's measure, per language and source.

    Each group keeps a quantile sketch per measure: how many values lie in each cell of a
    fixed scale. Sketches of a language's sources add up to one for the language, and give
    the same limits whatever order the rows come in. A limit is the upper quartile plus
    ``FENCE`` times the distance between the quartiles, or plus the rule's least distance if
    that is more. The limits of a source and its language are mixed by a weight that grows
    with the source's rows. Null languages and sources are groups too.
    """
    shares = _shares(F.col(measures))
    cell = lambda x: F.when(x > 0, F.ceil(F.log(x) / math.log(CELL_WIDTH))).cast("long")
    marks = F.explode(F.array(*(F.struct(F.lit(k).alias("rule"), cell(shares[k]).alias("cell")) for k in RULES))).alias("mark")
    own = measured.select(F.col(language).alias("language"), F.col(source).alias("source"), marks).groupBy("language", "source", "mark").agg(F.count("*").alias("n"))
    own = staged(own.select("language", "source", "mark.*", "n"), "quality-sketches")
    whole = own.groupBy("language", "rule", "cell").agg(F.sum("n").alias("n"))

    def limits(sketch: DataFrame, *group: str) -> DataFrame:
        by = Window.partitionBy(*group, "rule")
        placed = sketch.withColumn("below", F.sum("n").over(by.orderBy(F.col("cell").asc_nulls_first()))).withColumn("rows", F.sum("n").over(by))
        value = F.when(F.col("cell").isNull(), 0.0).otherwise(F.pow(F.lit(CELL_WIDTH), F.col("cell")))
        low, high = (F.min(F.when(F.col("below") >= F.col("rows") * q, value)) for q in (0.25, 0.75))
        least = F.create_map(*(F.lit(x) for pair in RULES.items() for x in pair))[F.col("rule")]
        return placed.groupBy(*group, "rule").agg(F.max("rows").alias("rows"), low.alias("low"), high.alias("high")).select(
            *group, "rule", "rows", (F.col("high") + F.greatest((F.col("high") - F.col("low")) * FENCE, least)).alias("limit")
        )

    both = limits(own, "language", "source").alias("own").join(
        limits(whole, "language").alias("whole"), F.expr("own.language <=> whole.language and own.rule = whole.rule")
    )
    weight = F.col("own.rows") / (F.col("own.rows") + EVEN_ROWS)
    mixed = both.select("own.language", "own.source", "own.rule", (weight * F.col("own.limit") + (1 - weight) * F.col("whole.limit")).alias("limit"))
    return mixed.groupBy("language", "source").agg(*(F.max(F.when(F.col("rule") == k, F.col("limit"))).alias(k) for k in RULES))


def fails_base_rules(m: Column) -> Column:
    """Under 50 words, or more than half of them in repeated windows."""
    return (m["n_words"] < 50) | (m["n_repeat_words"] * 100 > m["n_words"] * 50)


def judge_quality(
    measured: DataFrame, limits: DataFrame, language: str = "lang", source: str = "source", measures: str = "measures", into: str = "kept",
) -> DataFrame:
    """Add boolean ``into``: false if a base rule fails or a measure is above the limit of the row's language and source."""
    names = {k: f"{into}_{k}" for k in ("language", "source", *RULES)}
    limits = limits.select(*(F.col(k).alias(v) for k, v in names.items()))
    joined = measured.join(
        limits, F.col(language).eqNullSafe(F.col(names["language"])) & F.col(source).eqNullSafe(F.col(names["source"])), "left"
    )
    # One sum over both sides of the join, so that Spark judges each row once, after its measures are made.
    shares, failed = _shares(F.col(measures)), fails_base_rules(F.col(measures)).cast("int")
    for rule in RULES:
        failed = failed + F.coalesce(shares[rule] > F.col(names[rule]), F.lit(False)).cast("int")
    return joined.withColumn(into, failed == 0).drop(*names.values())


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = read_table(spark, base, "documents").select("doc_id", "lang", "source", "text")
    measured = staged(measure_text(documents).drop("text"), "quality-measures")
    m = F.col("measures")
    return judge_quality(measured, staged(adaptive_limits(measured), "quality-limits")).select(
        "doc_id", *(m[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        fails_base_rules(m).alias("base_failed"), "kept",
    )


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (text, lang, source and more) that pass all rules, with their columns as they are."""
    measures, kept = unused_name(documents, "measures"), unused_name(documents, "kept")
    measured = measure_text(documents, into=measures)
    limits = staged(adaptive_limits(measured, measures=measures), "quality-limits")
    return judge_quality(measured, limits, measures=measures, into=kept).where(F.col(kept)).select(*(f"`{c}`" for c in documents.columns))
