"""Derive token labels from document labels by selecting word stems that predict the positive class."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count_distinct,
    desc,
    exists,
    explode,
    explode_outer,
    first,
    flatten,
    greatest,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from airloom.functions.binding import let
from airloom.llm.corpus import text_or_empty
from airloom.llm.crf import STEM_LENGTHS
from airloom.operators.dedup import top_n_per_key

TOKEN_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[\p{L}\p{M}\p{N}]+"
TOKENS_PER_SEQUENCE = 12
MIN_PRECISION = 0.75
# Log-likelihood ratio thresholds against the base rate. Weak evidence counts only for a document's top-ranked stem.
WEAK_EVIDENCE, STRONG_EVIDENCE = 6.0, 12.0
STEMS_PER_DOCUMENT = 3


def _tokenize() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(TOKEN_PATTERN), 0)


def _stems(word: Column) -> Column:
    """Return the full word, with a trailing space as an end-of-word marker, and its prefixes."""
    return array(
        concat(word, lit(" ")), *(substring(word, 1, length) for length in STEM_LENGTHS)
    )


def _log_likelihood_ratio(positives: Column, total: Column, base_rate: float) -> Column:
    def compute_term(count: Column, expected_rate: float) -> Column:
        return when(count > 0, count * log(count / (total * expected_rate))).otherwise(
            0.0
        )

    return compute_term(positives, base_rate) + compute_term(
        total - positives, 1 - base_rate
    )


def select_discriminative_stems(examples: DataFrame) -> list[str]:
    """Select the stems that distinguish texts with `label` 1, at most STEMS_PER_DOCUMENT per positive text.

    Each positive text contributes only its top-ranked stems, which excludes words that merely co-occur with them. A
    stem is also dropped if it is a prefix of a selected stem with a higher score.
    """
    texts = examples.select(
        xxhash64("text").alias("text"),
        "label",
        array_distinct(_tokenize()).alias("words"),
    )
    num_positive_words, num_words = texts.agg(
        F.sum(size("words") * col("label")), F.sum(size("words"))
    ).first()
    if not num_positive_words or num_positive_words == num_words:
        return []
    base_rate = num_positive_words / num_words
    positives = F.sum("label")
    total = F.count("*")
    stems = texts.select(
        "label",
        explode(array_distinct(flatten(transform("words", _stems)))).alias("stem"),
    )
    score = when(
        positives >= total * max(MIN_PRECISION, base_rate),
        _log_likelihood_ratio(positives, total, base_rate),
    )
    candidates = (
        stems.groupBy("stem")
        .agg(score.alias("evidence"))
        .filter(col("evidence") >= WEAK_EVIDENCE)
    )

    words = texts.filter(col("label") == 1).select(
        "text", explode_outer("words").alias("word")
    )
    occurrences = words.withColumn(
        "stem", explode(array_distinct(_stems(col("word"))))
    ).join(candidates, "stem")
    best_per_word = occurrences.groupBy("text", "word").agg(
        F.max(struct("evidence", "stem")).alias("best")
    )
    text_stems = best_per_word.select("text", "best.*").distinct()
    ranked = top_n_per_key(
        text_stems, ["text"], [desc("evidence"), "stem"], STEMS_PER_DOCUMENT, "rank"
    )
    ranked = ranked.withColumn(
        "leader", first("stem").over(Window.partitionBy("text").orderBy("rank"))
    )
    # Require several distinct top stems: a word found only in near duplicates always co-occurs with the same one.
    is_widespread = (F.max("evidence") >= STRONG_EVIDENCE) & (
        count_distinct("leader") >= STEMS_PER_DOCUMENT
    )
    stem_stats = ranked.groupBy("stem").agg(
        F.max("evidence"), ((F.min("rank") == 1) | is_widespread).alias("chosen")
    )
    selected = dict(stem_stats.filter("chosen").drop("chosen").collect())
    weaker_prefixes = {
        stem[:length]
        for stem in selected
        for length in STEM_LENGTHS
        if selected.get(stem[:length], 0) < selected[stem]
    }
    return sorted(selected.keys() - weaker_prefixes)


def label_tokens(examples: DataFrame) -> DataFrame:
    """Split a bounded sample of (`text`, `label`) rows into short sequences of `tokens` and their `tags`.

    A token is tagged 1 if its text is labelled 1 and it has one of the discriminative stems.
    """
    stems = select_discriminative_stems(examples)

    def chunk_tokens(tokens: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(tokens), lit(1)), lit(TOKENS_PER_SEQUENCE)
        )
        return transform(
            starts, lambda start: F.slice(tokens, start, TOKENS_PER_SEQUENCE)
        )

    def tag_token(token: Column) -> Column:
        return (
            (col("label") == 1) & exists(_stems(token), lambda stem: stem.isin(stems))
        ).cast("int")

    sequences = examples.select(
        "label", explode(let(_tokenize(), chunk_tokens)).alias("tokens")
    )
    return sequences.select("tokens", transform("tokens", tag_token).alias("tags"))
