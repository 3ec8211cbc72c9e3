"""Quality rules whose thresholds follow the corpus.

Fixed rules reject what is junk anywhere: fewer than MIN_WORDS words, or more than a fifth of
the words inside five-word passages that the text itself repeats.

All other limits are learned. Each signal (symbols for each word, share of capitals, ...) is
summarised for each language and source in a KLL quantile sketch. Sketches merge, so one scan
gives them for languages and for the whole corpus too. A group's own limit lies above its median by
SPREADS times the distance from the tenth percentile to the median, plus the smallest difference
that matters for that signal. Both quantiles stay put while less than half of a group is junk. A
document is dropped when a signal lies above the limit.

Small groups show less of their spread, so a wider limit of the language counts too, the less the
larger the group: as much as the group's own at BORROWED documents. In the same way languages
borrow from the corpus. No limit is stricter than the group's own, down to groups of one document:
a verdict does not depend on how many documents of the same kind the group holds.

Everything is a DataFrame expression over whole texts. A null or blank text has no words and
fails the fixed rules. Null languages and sources are groups of their own. An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import WORD, checkpointed, packed, words
from tessera.operators.joins import broadcast_if_small

MIN_WORDS = 10
WINDOW = 5
BORROWED = 200
SPREADS = 4.0
SYMBOLS = "#*$%&|<>"

# For each signal, its value and the smallest difference from the median that matters.
SIGNALS = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.3),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.3),
    "repeats": ("try_divide(n_repeat_words, n_words)", 0.1),
    "same_lines": ("try_divide(n_dup_lines, n_lines)", 0.3),
    "long_words": ("try_divide(word_chars, n_words)", 8.0),
}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed a single time."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeat_words(tokens: Column) -> Column:
    """Words that lie in a window of WINDOW words found at least twice in the text."""

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0),
            lambda a, b: a + b,
        )

    def repeated(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda x, i: F.coalesce(F.get(ordered, i - 1)["window"] == x["window"], F.lit(False))
            | F.coalesce(F.get(ordered, i + 1)["window"] == x["window"], F.lit(False)),
        )
        return _once(F.sort_array(F.transform(twice, lambda x: x["start"])), covered)

    def count(windows: Column) -> Column:
        located = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_once(located, repeated))

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.size(hashes) - (WINDOW - 1))
        return _once(F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)])), count)

    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(_once(F.transform(tokens, lambda w: F.xxhash64(w)), windows)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Adds the counts that the rules use to `docs` packed as doc."""
    text = F.coalesce(F.col("doc.text"), F.lit(""))

    def without(characters: str) -> Column:
        return F.length(F.translate(text, characters, ""))

    def numbers(tokens: Column) -> Column:
        return F.struct(F.size(tokens).cast("long").alias("n_words"), _repeat_words(tokens).alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    line_numbers = _once(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    return (
        packed(docs)
        .withColumn("counted", _once(words(text), numbers))
        .withColumn("lines", line_numbers)
        .select(
            "doc",
            "counted.n_words",
            without(" \t\n\x0b\f\r").cast("long").alias("word_chars"),
            (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.col("lines.all") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
            "counted.n_repeat_words",
            F.col("lines.all").cast("long").alias("n_lines"),
            (F.length(text) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_capitals"),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20))
    )


def learned_limits(measured: DataFrame) -> DataFrame:
    """Limits of each (lang, source) in `measured`: one column for each signal."""
    valued = measured.where("n_words > 0").select("lang", "source", *[F.expr(value).alias(name) for name, (value, _) in SIGNALS.items()])
    groups = checkpointed(
        valued.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(s).alias(s) for s in SIGNALS])
    )

    def merged(prefix: str, *by: Column) -> DataFrame:
        return groups.groupBy(*by).agg(
            F.sum("n").alias(f"{prefix}_n"), *[F.kll_merge_agg_double(s).alias(f"{prefix}_{s}") for s in SIGNALS]
        )

    def limit(sketch: Column, least: float) -> Column:
        low, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.1, 0.5))
        return middle + (middle - low) * SPREADS + least

    least = {name: difference for name, (_, difference) in SIGNALS.items()}
    corpus = merged("all").where("all_n > 0").select(*[limit(F.col(f"all_{s}"), least[s]).alias(s) for s in SIGNALS]).first()
    if corpus is None:
        return groups.select("lang", "source", *[F.lit(0.0).alias(f"{s}_limit") for s in SIGNALS])

    def widened(own: Column, n: Column, wider: Column) -> Column:
        """The limit of a group of n documents within a larger one."""
        borrowed = own + (wider - own) * F.lit(BORROWED) / (n + BORROWED)
        return F.greatest(own, borrowed)

    def combined(s: str) -> Column:
        of_lang = widened(limit(F.col(f"lang_{s}"), least[s]), F.col("lang_n"), F.lit(corpus[s]))
        return widened(limit(F.col(s), least[s]), F.col("n"), of_lang)

    return groups.join(merged("lang", F.col("lang").alias("lang_name")), F.col("lang").eqNullSafe(F.col("lang_name"))).select(
        "lang", "source", *[F.coalesce(combined(s), F.lit(corpus[s])).alias(f"{s}_limit") for s in SIGNALS]
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the counts, base_failed and kept."""
    measured = checkpointed(
        measure(docs.select("doc_id", "text", "lang", "source")).select("doc.doc_id", "doc.lang", "doc.source", "*").drop("doc")
    )
    limits = learned_limits(measured).withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    within = F.lit(True)
    for name, (value, _) in SIGNALS.items():
        within = within & F.coalesce(F.expr(value) <= F.col(f"{name}_limit"), F.lit(True))
    return measured.join(broadcast_if_small(checkpointed(limits)), same, "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.when(F.col("base_failed"), False).otherwise(within).alias("kept"),
    )
