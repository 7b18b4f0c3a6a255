"""Quality rules: how far a document's letters and common words are from those of any language.

Two histograms describe a document: its characters by class, and its words by
which common function word they are.  The same histograms, summed per language over all
documents, are the references; the distance is Jensen-Shannon's.  Large languages are references for every
document, the others for their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from relgraph.llm.text import free_name, words_of
from relgraph.session import stored

MIN_WORDS = 50
#: Below this many words the common words of a text are too few to compare.
MIN_WORDS_FOR_COMMON = 100
MAX_CHARACTER_DISTANCE = 0.3
MAX_COMMON_WORD_DISTANCE = 0.4
#: A language is a reference for every document if it has at least this share of the documents.
MIN_LANGUAGE_SHARE = 0.01
#: Any other is one for its own documents from this many words on; fewer tell more of single texts than of the language.
MIN_REFERENCE_WORDS = 100_000

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "for", "that", "with",
    "der", "die", "und", "den", "von", "zu", "mit", "ist", "nicht",
    "de", "la", "le", "et", "les", "des", "un", "que", "est", "dans",
    "el", "en", "los", "se", "del", "las", "por", "con", "una",
)
SYMBOLS = "[#*$%&|<>]+"


def _count(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` lie in runs of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more."""
    def covered(ordered: Column) -> Column:
        at = F.transform(ordered, lambda x, i: F.when(
            (x["window"] == F.get(ordered, i - 1)["window"]) | (x["window"] == F.get(ordered, i + 1)["window"]),
            x["at"]))
        starts = F.filter(at, lambda a: a.isNotNull())
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda a: F.array(a, a + 1, a + 2)))))

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _let(F.sort_array(placed), covered))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), lambda i: F.xxhash64(
            F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 3, 0).otherwise(_let(hashes, lambda h: _let(windows(h), count)))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts of every text that the rules need, one row per document.

    Besides the word, symbol and repetition counts it returns ``characters``
    (lower case, upper case, digits, symbols, others) and ``common`` (each common word, all other words).
    """
    texts = docs.select(docs[id_col].alias("doc_id"), docs[lang_col].cast("string").alias("lang"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text"))
    split = texts.withColumn("words", words_of(F.col("text")))
    word_chars = F.length(F.array_join("words", ""))
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != "")
    common = F.filter(F.transform("words", lambda w: F.lower(w)), lambda w: w.isin(*COMMON_WORDS))
    counted = split.select(
        "doc_id", "lang", F.xxhash64("text").alias("text_code"), F.size("words").alias("n_words"), word_chars.alias("word_chars"),
        _repeat_words(F.col("words")).alias("n_repeat_words"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        F.regexp_replace("text", r"[\p{Ll}\x20\x09-\x0D]+", "").alias("rest"),
        F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" ")).alias("common"))
    upper, digits, symbols = (_count(F.col("rest"), p) for p in (r"\p{Lu}+", r"\p{Nd}+", SYMBOLS))
    listed = [(F.length("common") - F.length(F.replace("common", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)
              for w in COMMON_WORDS]
    return counted.select(
        "doc_id", "lang", "text_code", *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")],
        symbols.cast("long").alias("n_symbols"),
        F.array(F.length("rest"), upper, digits, symbols).alias("marks"), F.array(*listed).alias("listed")
    ).select(
        "*", F.array(F.col("word_chars") - F.get("marks", F.lit(0)), *(F.get("marks", F.lit(i)) for i in (1, 2, 3)),
                     F.get("marks", F.lit(0)) - F.get("marks", F.lit(1)) - F.get("marks", F.lit(2))
                     - F.get("marks", F.lit(3))).cast("array<double>").alias("characters"),
        F.concat("listed", F.array(F.col("n_words") - F.aggregate("listed", F.lit(0.0), lambda a, x: a + x)))
        .alias("common")).drop("marks", "listed")


def shares(histogram: Column) -> Column:
    """The parts of a histogram, which add up to 1."""
    total = F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x)
    return F.transform(histogram, lambda x: x / total)


def divergence(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of a histogram from the shares of a reference."""
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    terms = F.zip_with(shares(left), right,
                       lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def language_references(measured: DataFrame) -> tuple[list[Row], DataFrame]:
    """Summed histograms of the languages: those with ``MIN_LANGUAGE_SHARE`` of the documents, and all others.

    Texts that fail the basic rules do not count.  The others (lang, own_characters, own_common) are given as
    shares, and only from ``MIN_REFERENCE_WORDS`` words on.
    """
    def summed(name: str, bins: int) -> Column:
        return F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(bins))).alias(name)

    rows = stored(measured.where("not base_failed").groupBy("lang")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("n_words").alias("n_words"), summed("characters", 5),
                       summed("common", len(COMMON_WORDS) + 1)), "languages")
    least = MIN_LANGUAGE_SHARE * (rows.agg(F.sum("n")).first()[0] or 0)
    others = rows.where((F.col("n") < least) & (F.col("n_words") >= MIN_REFERENCE_WORDS)).select(
        "lang", shares(F.col("characters")).alias("own_characters"), shares(F.col("common")).alias("own_common"))
    return rows.where(F.col("n") >= least).collect(), others


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", with_text_code: bool = False) -> DataFrame:
    """Counts and verdict of the quality rules for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, character_distance, common_distance.  A text fails outright with under 50
    words or with over half of its words in repeated three-word windows.  Any other
    is kept unless one of its histograms is far from those of its own and of every large language.  A language with
    too few words to be a reference leaves its texts to the first two rules, without distances.  ``lang_col`` only
    groups the references; a null language is a group of its own.  Null and empty texts
    fail; repeated rows are judged each for itself; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measure(docs, id_col, text_col, lang_col).withColumn("base_failed", failed), "measures")
    large, others = language_references(measured)
    in_large = F.lit(False)
    for language in large:
        in_large |= F.col("lang").eqNullSafe(language["lang"])
    # Only texts of small languages are joined, so no language fills a task.
    other = others.withColumnRenamed("lang", "own_lang")
    compared = (measured.where(~in_large).join(other, F.col("lang").eqNullSafe(F.col("own_lang")), "left").drop("own_lang")
                .withColumn("has_reference", F.col("own_common").isNotNull())
                .unionByName(measured.where(in_large).withColumn("has_reference", F.lit(True)), allowMissingColumns=True))

    def nearest(name: str) -> Column:
        apart = [divergence(F.col(name), F.array(*(F.lit(x / sum(r[name])) for x in r[name]))) for r in large]
        own = F.when(F.col(f"own_{name}").isNotNull(), divergence(F.col(name), F.col(f"own_{name}")))
        return F.array_min(F.array(*apart, own))

    judging = ~F.col("base_failed") & F.col("has_reference")
    judged = compared.withColumns({
        "character_distance": F.when(judging, nearest("characters")),
        "common_distance": F.when(judging & (F.col("n_words") >= MIN_WORDS_FOR_COMMON), nearest("common")),
    })
    near = ((F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE)
            & (F.coalesce("common_distance", F.lit(0.0)) <= MAX_COMMON_WORD_DISTANCE))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & near).alias("kept"),
                         "character_distance", "common_distance", *(["text_code"] if with_text_code else []))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that the quality rules keep, all columns unchanged."""
    gone_id, gone_code = free_name(docs, "gone_id"), free_name(docs, "gone_code")
    gone = (quality_verdicts(docs, id_col, text_col, lang_col, with_text_code=True).where("not kept")
            .select(F.col("doc_id").alias(gone_id), F.col("text_code").alias(gone_code)))
    same_text = F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == gone[gone_code]
    return docs.join(gone, docs[id_col].eqNullSafe(gone[gone_id]) & same_text, "left_anti")
