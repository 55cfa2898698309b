"""Quality rules for documents, as plain SQL expressions.

Two sorts of rules decide on a document:

* Base rules: enough words, and not mostly repeated phrases.
* Divergence from the language: the shares of character classes and of the
  most frequent words are compared with those of all documents of the same
  language, by Jensen-Shannon distance (0: equal shares, 1: nothing in common).
  Symbol soup and shouting differ in their characters, keyword lists and
  generated filler in their words.

The references are the shares of all documents of a language taken together.
The texts are read once, into a small table of counts per document from which
references and distances follow. Shares of short texts vary by chance, so
documents and languages below a least size aren't judged by them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import WORD_PATTERN
from tidemark.session import shared_dir

PHRASE_WORDS = 3
LEAST_WORDS = 50
MOST_REPEATED = 0.5
LEAST_LANGUAGE_WORDS = 10_000
MOST_CHAR_DISTANCE = 0.2
MOST_WORD_DISTANCE = 0.3

# Frequent function words of some languages.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem",
    "en": "the of and to in a is that for it was on are as with by",
    "es": "de la que el en y a los se del las un por con no una",
    "fr": "de la le et les des en un du une que est pour qui dans par",
    "it": "di e il la che in a per un del non con una da le si",
    "nl": "de van het een en in is dat op te met voor zijn niet aan er",
    "pt": "de a o que e do da em um para com não uma os no se",
}

_POSITION_BITS = 28
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words inside phrases that occur twice or more in ``words``.

    Phrases are compared by hash. Each round sorts one number per phrase, a
    new hash above the position, and keeps the positions whose hash has an
    equal neighbour. Three rounds together compare 108 bits.
    """
    def repeated(starts: Column, salt: int) -> Column:
        keys = F.transform(starts, lambda at: F.shiftleft(F.xxhash64(
            F.lit(salt), *[F.get(words, at + k) for k in range(PHRASE_WORDS)]), _POSITION_BITS).bitwiseOR(at))

        def same(a: Column, b: Column) -> Column:
            return F.shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0

        twice = let(F.sort_array(keys), lambda ordered: F.filter(
            ordered, lambda a, k: same(a, F.get(ordered, k + 1)) | same(a, F.get(ordered, k - 1))))
        return F.transform(twice, lambda key: key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int"))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(F.get(starts, k + 1) - at, F.lit(PHRASE_WORDS)))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    starts = F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS)
    for salt in range(3):
        starts = repeated(starts, salt)
    return F.when(F.size(words) > PHRASE_WORDS, let(F.sort_array(starts), covered)).otherwise(0)


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def char_classes(text: Column) -> Column:
    """Number of characters by class: white space and a to z, capitals, digits,
    symbols, punctuation, others."""
    patterns = (r"\p{Lu}", r"\p{N}", r"[#*$%&|<>]", r"[\p{P}&&[^#*%&]]")

    def counts(rest: Column) -> Column:
        found = F.array(*[F.regexp_count(rest, F.lit(p)) for p in patterns])
        return let(found, lambda n: F.concat(
            F.array(F.length(text) - F.length(rest)), n,
            F.array(F.aggregate(n, F.length(rest), lambda left, x: left - x))))

    return let(F.regexp_replace(text, "[a-z\\x20\\x09-\\x0D]+", ""), counts)


def common_counts(words: Column, common: Column) -> Column:
    """Number of words equal to each word of ``common``, then that of all others.

    Each word becomes one letter, which makes counting a matter of lengths.
    """
    coded = F.array_join(F.transform(words, lambda word: F.substring(
        F.lit("_" + _LETTERS), F.array_position(common, word).cast("int") + 1, F.lit(1))), "")
    letters = F.concat(F.slice(F.array(*map(F.lit, _LETTERS)), F.lit(1), F.size(common)), F.array(F.lit("_")))
    return let(coded, lambda text: F.transform(letters, lambda letter: F.octet_length(text)
                                               - F.octet_length(F.replace(text, letter, F.lit("")))))


def shares(counts: Column) -> Column:
    """Each count divided by their sum; null if that is 0."""
    total = F.aggregate(counts, F.lit(0.0), lambda sum_, n: sum_ + n)
    return let(total, lambda t: F.when(t > 0, F.transform(counts, lambda n: n / t)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two arrays of shares."""
    def gain(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: gain(a, b) + gain(b, a))
    total = F.aggregate(parts, F.lit(0.0), lambda sum_, x: sum_ + x)
    return F.sqrt(F.greatest(total, F.lit(0.0)) / 2)


def text_counts(docs: DataFrame, common: Mapping[str, str]) -> DataFrame:
    """The counts behind every rule, one row per document; reads each text once."""
    lists = F.when(F.lit(False), F.array(F.lit("")))
    for lang, words in common.items():
        lists = lists.when(F.col("lang") == lang, F.array(*map(F.lit, words.split())))

    def by_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        repeated_words(words).cast("long").alias("n_repeat_words"),
                        let(lists, lambda known: common_counts(words, known)).alias("common"))

    return (docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", "lang", let(text_words(F.col("text")), by_words).alias("of_words"),
                    repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
                    char_classes(F.col("text")).alias("classes"))
            .select("doc_id", "lang", "of_words.*", "n_dup_lines", "classes"))


def language_references(counts: DataFrame) -> dict[str, tuple[list[int], list[int]]]:
    """Character classes and common words of each language with a word list, over all documents."""
    def summed(column: str, n: int) -> Column:
        return F.array(*[F.coalesce(F.sum(F.get(column, F.lit(k))), F.lit(0)) for k in range(n)])

    rows = (counts.where(F.col("common").isNotNull()).groupBy("lang")
            .agg(F.sum("n_words").alias("size"), summed("classes", 6).alias("classes"),
                 summed("common", len(_LETTERS) + 1).alias("common"))
            .where(F.col("size") >= LEAST_LANGUAGE_WORDS).collect())
    return {r["lang"]: (r["classes"], r["common"]) for r in rows}


def judge_quality(docs: DataFrame, common: Mapping[str, str] = COMMON_WORDS) -> DataFrame:
    """Counts, distances and the verdict for every row of ``docs`` (``doc_id, text, lang``).

    ``common`` has a list of up to 26 frequent words for each language label.
    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, char_distance, word_distance, kept``.

    A null text has no words and fails, like any text below ``LEAST_WORDS``
    words. Documents without language label, or of a language without word
    list or with too little text for a reference, are compared by characters
    alone, with the nearest reference. A distance is null where nothing can be
    compared, and then decides nothing. Repeated rows are each judged; other
    columns don't matter.
    """
    shared_dir(docs.sparkSession)
    counts = text_counts(docs, common).checkpoint()
    known = language_references(counts)

    def expected(values: list[int]) -> Column:
        return shares(F.array(*[F.lit(float(v)) for v in values]))

    none = F.lit(None).cast("double")
    chars, words = shares(F.col("classes")), shares(F.col("common"))
    by_char, by_word = F.array_min(F.array(none, *[distance(chars, expected(c)) for c, _ in known.values()])), none
    for lang, (classes, often) in known.items():
        own, size = F.col("lang") == lang, len(common[lang].split()) + 1
        by_char = F.when(own, distance(chars, expected(classes))).otherwise(by_char)
        by_word = F.when(own, distance(words, expected(often[:size]))).otherwise(by_word)
    enough = F.col("n_words") >= LEAST_WORDS
    failed = ~enough | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = counts.select(
        "doc_id", "n_words", "word_chars", F.col("classes")[3].cast("long").alias("n_symbols"),
        "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(enough, by_char).alias("char_distance"), F.when(enough, by_word).alias("word_distance"))
    strange = ((F.coalesce("char_distance", F.lit(0.0)) > MOST_CHAR_DISTANCE)
               | (F.coalesce("word_distance", F.lit(0.0)) > MOST_WORD_DISTANCE))
    return judged.withColumn("kept", ~F.col("base_failed") & ~strange)
