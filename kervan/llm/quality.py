"""Quality rules for documents: repetition limits, and divergence from ordinary language.

Ordinary text in one language has steady shares of letters, digits, marks and spaces, and
of its most common words.  Both histograms of a document are compared with references by
Jensen-Shannon distance (0: equal, 1: nothing in common), and a document is rejected where
it is far from every reference.  Short texts have unsteady histograms, so each comparison
needs a minimum length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kervan.functions.json import evaluate_once
from kervan.llm.common import let

SPACES = r"\x20\x09-\x0D"

# Shares of characters in running text.
CHARACTERS = {"lower": 0.79, "upper": 0.02, "digit": 0.005, "space": 0.165, "other": 0.02}

# Shares of the most common words among all words.
COMMON_WORDS = {
    "en": {"the": 0.055, "of": 0.030, "and": 0.026, "to": 0.024, "in": 0.019, "a": 0.019, "is": 0.010, "that": 0.010, "for": 0.009, "it": 0.008},
    "de": {"der": 0.030, "die": 0.030, "und": 0.026, "in": 0.017, "den": 0.012, "von": 0.011, "zu": 0.010, "das": 0.010, "mit": 0.009, "ist": 0.009},
    "fr": {"de": 0.045, "la": 0.028, "le": 0.021, "et": 0.020, "les": 0.019, "des": 0.016, "en": 0.013, "un": 0.011, "du": 0.011, "est": 0.009},
    "es": {"de": 0.060, "la": 0.038, "que": 0.029, "el": 0.028, "en": 0.026, "y": 0.025, "a": 0.019, "los": 0.017, "se": 0.012, "del": 0.011},
}

MIN_WORDS = 50  # fewer words are rejected
MAX_REPEATED = 50  # percent of words that may lie in repeated three-word windows
MIN_CHARS_COMPARED = 200
MIN_WORDS_COMPARED = 200
MAX_CHARACTER_DISTANCE = 0.1  # for long texts; chance adds CHARACTER_SLACK / length for shorter ones
CHARACTER_SLACK = 50
MAX_WORD_DISTANCE = 0.26

_POSITION_BITS = 26


def js_distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms, arrays that each sum to 1."""

    def part(a: Column, b: Column) -> Column:
        half = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
        return half(a, b) + half(b, a)

    total = F.aggregate(F.zip_with(shares, reference, part), F.lit(0.0), lambda x, y: x + y)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _windows(words: Column) -> Column:
    """Three-word windows in hash order, each as hash bits above its position: equal windows
    are neighbours, and sorting plain numbers is fast."""
    last = F.size(words) - 3

    def packed(i: Column) -> Column:
        window = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.shiftleft(window, _POSITION_BITS).bitwiseOR(i.cast("long"))

    return F.sort_array(F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), packed)).otherwise(F.array().cast("array<bigint>")))


def _repeated_words(words: Column, windows: Column) -> Column:
    """Words in three-word windows that occur at least twice."""

    def place(w: Column) -> Column:
        return w.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")

    def like(a: Column, b: Column) -> Column:
        return F.shiftright(a, _POSITION_BITS) == F.shiftright(b, _POSITION_BITS)

    def equal(a: Column, b: Column) -> Column:
        return like(a, b) & reduce(lambda x, y: x & y, [F.get(words, place(a) + k) == F.get(words, place(b) + k) for k in range(3)])

    def beside(same: Callable, among: Column) -> Column:
        return F.filter(among, lambda w, i: same(w, F.get(among, i - 1)) | same(w, F.get(among, i + 1)))

    # Few windows share their hash bits with a neighbour; only their words are compared.
    repeated = let(beside(like, windows), lambda alike: beside(equal, alike))

    # A place adds three words, or as many as lie before the next repeated window.
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    return let(F.sort_array(F.transform(repeated, place)), covered)


def _numbers(values: Iterable[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _word_distance(common: Column, n_words: Column) -> Column:
    """Least distance to any language; ``common`` holds the text's common words as ';the;;of;'."""
    languages = [
        F.struct(F.array(*map(F.lit, words)).alias("words"), _numbers([*words.values(), 1 - sum(words.values())]).alias("shares"))
        for words in COMMON_WORDS.values()
    ]

    def distance(language: Column) -> Column:
        share = lambda w: (F.length(common) - F.length(F.replace(common, F.concat(F.lit(";"), w, F.lit(";")), F.lit("")))) / (F.length(w) + 2) / n_words
        shares = F.transform(language["words"], share)
        rest = F.lit(1.0) - F.aggregate(shares, F.lit(0.0), lambda x, y: x + y)
        return js_distance(F.concat(shares, F.array(rest)), language["shares"])

    return F.array_min(F.transform(F.array(*languages), distance))


def rate_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add quality measures and the verdict ``kept`` to ``docs``, replacing columns of these names.

    ``n_words`` (separated by ASCII white space), ``word_chars``, ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines equal to an earlier one),
    ``n_repeat_words`` (words in three-word windows found at least twice), ``base_failed``
    (too few words or too much repetition), ``character_distance`` and ``word_distance``
    (to the nearest reference; null for texts too short to compare).  Words are compared only in
    texts whose ``lang_col`` names a language of ``COMMON_WORDS``; others, and tables without this
    column, are judged by the other measures.  Null text counts as
    empty: no words, so it is rejected.  All work stays within the row.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "character_distance", "word_distance", "kept"]
    docs = docs.drop(*added)
    text, words, windows = F.coalesce(F.col(text_col), F.lit("")), F.col("__words"), F.col("__windows")

    read = evaluate_once(docs.select("*", F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "").alias("__words")), ["__words"])
    read = evaluate_once(read.select("*", _windows(words).alias("__windows")), ["__windows"])

    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(f"[^{SPACES}]")))
    listed = sorted({w for words in COMMON_WORDS.values() for w in words})
    common = F.transform(F.filter(words, lambda w: F.lower(w).isin(listed)), F.lower)
    patterns = {"letter": r"[\p{L}\p{M}]+", "upper": r"\p{Lu}+", "digit": "[0-9]+"}
    has_reference = F.col(lang_col).isin(list(COMMON_WORDS)) if lang_col in docs.columns else F.lit(False)
    counted = read.select(
        *docs.columns,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words, windows).cast("long").alias("n_repeat_words"),
        F.concat(F.lit(";"), F.array_join(common, ";;"), F.lit(";")).alias("__common"),
        *[(F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).alias(f"__{name}") for name, pattern in patterns.items()],
    )
    counted = evaluate_once(counted, [c for c in counted.columns if c not in docs.columns])

    n_words, size = F.col("n_words"), F.length(text)
    letter, upper, digit, space = F.col("__letter"), F.col("__upper"), F.col("__digit"), size - F.col("word_chars")
    shares = F.transform(F.array(letter - upper, upper, digit, space, size - letter - digit - space), lambda n: n / size)
    measured = counted.select(
        *docs.columns,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        ((n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * n_words)).alias("base_failed"),
        F.when(size >= MIN_CHARS_COMPARED, shares).alias("__shares"),
        F.when((n_words >= MIN_WORDS_COMPARED) & has_reference, _word_distance(F.col("__common"), n_words)).alias("word_distance"),
    )
    measured = evaluate_once(measured, ["base_failed", "__shares", "word_distance"])
    character_distance = js_distance(F.col("__shares"), _numbers(CHARACTERS.values()))
    rated = measured.withColumn("character_distance", F.when(F.col("__shares").isNotNull(), character_distance))
    usual = F.coalesce(F.col("character_distance") <= MAX_CHARACTER_DISTANCE + CHARACTER_SLACK / size, F.lit(True)) & F.coalesce(F.col("word_distance") <= MAX_WORD_DISTANCE, F.lit(True))
    return rated.select(*docs.columns, *added[:-1], (~F.col("base_failed") & usual).alias("kept"))
