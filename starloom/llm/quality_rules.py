"""Quality rules based on length, repetition, and distance from per-language reference distributions.

Only built-in Spark functions are used, and texts are neither shuffled nor copied. ``apply_rules`` scans them twice:
once to fit the references and once to evaluate the rules. ``report`` returns no texts, so it needs only one scan.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    lower,
    map_entries,
    median,
    octet_length,
    regexp_replace,
    replace,
    rint,
    size,
    spark_partition_id,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from starloom.execution import materialize
from starloom.functions.columns import named
from starloom.llm.frames import restore_columns, stash_columns, text_or_empty

# The most common words of each language, in descending order of frequency.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as by be this are at from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "es": "de la que el en y los se las del un por con no una su para al es lo".split(),
    "fr": "de la le et les des en un du une que pour est dans qui par sur pas au avec".split(),
    "it": "di e il la che in a per un del è non una della le si con i da al".split(),
    "nl": "de van het een en in is dat op te voor met zijn die niet aan om ook als bij".split(),
    "pt": "de a o que e do da em um para é com não uma os no se na por mais".split(),
}

# Lowercase and caseless letters, uppercase letters, digits, prose punctuation, and exclamation and question marks.
# The histogram has two more bins: all other characters, and word separators.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{M}",
    r"\p{L}",
    r"\p{N}",
    r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}""",
    "!?¡¿",
)
DIGITS = CHARACTER_CLASSES.index(r"\p{N}")
OTHER_WHITE_SPACE = r"\x09-\x0D"
SYMBOLS = "#*$%&|<>"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_COLUMNS = (*COUNT_COLUMNS, "reference_lang", "character_shares", "word_shares")
RESULT_COLUMNS = (
    *COUNT_COLUMNS,
    "base_failed",
    "kept",
    "reference_lang",
    "character_distance",
    "word_distance",
)


@dataclass(frozen=True)
class Rules:
    """Quality thresholds that a text must meet.

    Short texts have more sampling noise, so the effective distance threshold is
    ``sqrt(max_distance ** 2 + allowance / n_words)``. The allowance is ``chance_allowance`` for words, and the smaller
    ``character_allowance`` for characters, which provide more samples across fewer bins.

    A few card numbers or keys should not get a text rejected, so up to ``spare_digits`` digits above the language's
    expected frequency are excluded from the character distance. Any further digits are included.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.15
    max_word_distance: float = 0.3
    chance_allowance: float = 3.0
    min_reference_texts: int = 10
    declared_language_lead: int = 3
    common_words: Mapping[str, Sequence[str]] = field(default_factory=COMMON_WORDS.copy)
    character_allowance: float = 0.5
    spare_digits: int = 48


class LanguageReference(NamedTuple):
    """A language's reference distributions over character classes and common words, with a bin for all other words."""

    characters: list[float]
    words: list[float]


def fit_references(
    docs: DataFrame,
    rules: Rules = Rules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, LanguageReference]:
    """Fit a reference for each language in ``rules.common_words`` from its texts with at least ``min_words`` words.

    Texts are deduplicated and character frequencies use the median, so outliers and duplicates do not skew the result.
    Frequencies are rounded first to bound the median's aggregation state. Languages with too few texts are omitted.
    """
    return _compute_references(
        _with_histograms(
            _with_words(
                docs.select(named(text_col), named(lang_col)), text_col, lang_col
            ),
            rules,
        ),
        rules,
    )


def _compute_references(
    metrics_df: DataFrame, rules: Rules
) -> dict[str, LanguageReference]:
    histograms_df = (
        metrics_df.filter(
            (col("n_words") >= rules.min_words) & isnotnull("reference_lang")
        )
        .select("reference_lang", "character_shares", "word_shares")
        .distinct()
    )
    n_char_bins = len(CHARACTER_CLASSES) + 2
    n_word_bins = max(map(len, rules.common_words.values())) + 1
    stats_df = histograms_df.groupBy("reference_lang").agg(
        F.count("*"),
        array(
            *(
                median(rint(get("character_shares", n) * 2000))
                for n in range(n_char_bins)
            )
        ),
        array_compact(array(*(avg(get("word_shares", n)) for n in range(n_word_bins)))),
    )
    return {
        language: LanguageReference(
            [value / (sum(medians) or 1) for value in medians],
            [round(mean, 9) for mean in means],
        )
        for language, count, medians, means in stats_df.collect()
        if count >= rules.min_reference_texts
    }


def apply_rules(
    docs: DataFrame,
    references: Mapping[str, LanguageReference] | None = None,
    rules: Rules = Rules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add ``RESULT_COLUMNS`` to every row. If ``references`` is omitted, they are fitted on ``docs``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in any trigram that occurs more than once. A text is ``base_failed`` if it is too
    short or too repetitive. Otherwise it is ``kept`` unless the Jensen-Shannon distance of its character class or
    common word distribution from the reference is strictly greater than the threshold.

    A null or empty text has no words and fails. If ``lang_col`` is null or clearly wrong, the language is inferred
    from the text's common words. For texts under ``min_words`` and languages without a reference, the distances are
    null and do not cause rejection. Texts are never truncated, and duplicate rows get the same result.
    """
    if references is None:
        references = fit_references(docs, rules, text_col, lang_col)
    return restore_columns(
        _with_rule_results(
            _with_metrics(docs, rules, text_col, lang_col), references, rules
        ),
        docs,
        RESULT_COLUMNS,
    )


def report(
    docs: DataFrame,
    rules: Rules = Rules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return each row's ``doc_id`` and the same ``RESULT_COLUMNS`` as ``apply_rules``. Other columns are dropped.

    The counts and histograms are materialized, then reused to fit the references and evaluate the rules.
    """
    df = docs.select(
        named(id_col).alias("doc_id"),
        named(text_col).alias("text"),
        named(lang_col).alias("lang"),
    )
    metrics_df = materialize(
        restore_columns(
            _with_metrics(df, rules, "text", "lang"), df, METRIC_COLUMNS
        ).drop("text", "lang")
    )
    return _with_rule_results(
        metrics_df, _compute_references(metrics_df, rules), rules
    ).select("doc_id", *RESULT_COLUMNS)


def _with_metrics(
    docs: DataFrame, rules: Rules, text_col: str, lang_col: str
) -> DataFrame:
    return _with_repetition(
        _with_histograms(_with_words(docs, text_col, lang_col), rules)
    )


def _with_rule_results(
    metrics_df: DataFrame, references: Mapping[str, LanguageReference], rules: Rules
) -> DataFrame:
    reference_dicts = {
        language: reference._asdict() for language, reference in references.items()
    }
    reference_map = _map_literal(
        reference_dicts,
        "map<string, struct<characters: array<double>, words: array<double>>>",
    )
    n_words = col("n_words")
    reference = when(
        n_words >= rules.min_words, try_element_at(reference_map, "reference_lang")
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    distances_df = _with_columns_no_inline(
        _with_digit_allowance(
            metrics_df, reference["characters"][DIGITS], rules.spare_digits
        ),
        base_failed=(n_words < rules.min_words) | is_repetitive,
        character_distance=jensen_shannon_distance(
            col("judged_shares"), reference["characters"]
        ),
        word_distance=jensen_shannon_distance(col("word_shares"), reference["words"]),
    )

    def is_within_threshold(
        distance_col: str, max_distance: float, allowance: float
    ) -> Column:
        threshold = sqrt(max_distance**2 + allowance / greatest(n_words, lit(1)))
        return coalesce(col(distance_col) <= threshold, lit(True))

    passes_char_check = is_within_threshold(
        "character_distance", rules.max_character_distance, rules.character_allowance
    )
    passes_word_check = is_within_threshold(
        "word_distance", rules.max_word_distance, rules.chance_allowance
    )
    return distances_df.withColumn(
        "kept", ~col("base_failed") & passes_char_check & passes_word_check
    )


def _with_digit_allowance(
    metrics_df: DataFrame, expected_freq: Column, max_extra_digits: int
) -> DataFrame:
    """Add ``judged_shares``: character frequencies ignoring up to ``max_extra_digits`` above ``expected_freq``."""
    length = greatest(col("word_chars") + col("n_words"), lit(1))
    excess = greatest(col("character_shares")[DIGITS] - expected_freq, lit(0.0))
    metrics_df = _with_columns_no_inline(
        metrics_df, spared=least(excess, max_extra_digits / length)
    )

    def adjust_frequency(freq: Column, index: Column) -> Column:
        return when(index == DIGITS, freq - col("spared")).otherwise(freq) / (
            1 - col("spared")
        )

    return _with_columns_no_inline(
        metrics_df, judged_shares=transform("character_shares", adjust_frequency)
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two arrays that each sum to 1, or null if either is null."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return when(prob > 0, prob * log2(2 * prob / (prob + other_prob))).otherwise(
            0.0
        )

    terms = zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(F.abs(_total(terms)))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _map_literal(value: Mapping, schema: str) -> Column:
    return from_json(lit(json.dumps(dict(value))), schema)


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns wrapped in an always-true nondeterministic condition to stop the optimizer from inlining them.

    A plain projection could be inlined into a filter or a lambda, where an array would be recomputed for each of its
    own elements.
    """
    always_true = spark_partition_id() >= 0
    return df.withColumns(
        {name: when(always_true, column) for name, column in columns.items()}
    )


def _with_words(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    df = stash_columns(
        docs, text=text_or_empty(text_col), lang=named(lang_col).cast("string")
    )
    # Splitting on a single literal character bypasses the regex engine and is several times faster.
    normalized_text = regexp_replace("text", f"[{OTHER_WHITE_SPACE}]", " ")
    df = _with_columns_no_inline(
        df, words=array_remove(split(normalized_text, " "), "")
    )
    return _with_columns_no_inline(
        df, n_words=size("words").cast("long"), solid=concat_ws("", "words")
    )


def _with_histograms(df: DataFrame, rules: Rules) -> DataFrame:
    return _with_word_shares(_with_character_shares(df), rules)


def _with_character_shares(df: DataFrame) -> DataFrame:
    """Count each character class by removing it. The most frequent goes first, so later passes scan little text."""
    remainder_cols = ["solid"]
    for index, char_class in enumerate(CHARACTER_CLASSES):
        df = _with_columns_no_inline(
            df,
            **{
                f"rest_{index}": regexp_replace(
                    remainder_cols[-1], f"[{char_class}]+", ""
                )
            },
        )
        remainder_cols.append(f"rest_{index}")
    other_chars = col(remainder_cols[-1])
    df = _with_columns_no_inline(
        df,
        left=array(*(F.length(name).cast("long") for name in remainder_cols), lit(0)),
        n_symbols=(
            F.length(other_chars) - F.length(translate(other_chars, SYMBOLS, ""))
        ).cast("long"),
    )
    lengths = col("left")
    n_separators = col("n_words")
    counts = [
        *(lengths[n] - lengths[n + 1] for n in range(len(remainder_cols))),
        n_separators,
    ]
    frequencies = array(
        *(count / greatest(lengths[0] + n_separators, lit(1)) for count in counts)
    )
    return df.withColumns({"word_chars": lengths[0], "character_shares": frequencies})


def _with_word_shares(df: DataFrame, rules: Rules) -> DataFrame:
    """Add common word frequencies. Text is lowercased and split on non-letters to ignore case and punctuation."""
    words_by_lang = _map_literal(rules.common_words, "map<string, array<string>>")
    vocabulary = sorted(
        {word for words in rules.common_words.values() for word in words}
    )
    tokens = split(lower("text"), r"\P{L}")
    df = _with_columns_no_inline(
        df, common=F.filter(tokens, lambda word: word.isin(vocabulary))
    )
    # Pad each word with its own space on both sides so that it can be counted by removing a substring.
    padded = expr("' ' || array_join(common, '  ') || ' '")
    df = _with_columns_no_inline(df, used=array_distinct("common"), padded=padded)

    def score_language(entry: Column, index: Column) -> Column:
        declared_bonus = when(
            col("lang") == entry["key"], rules.declared_language_lead + 0.5
        ).otherwise(0.0)
        n_matches = size(array_intersect("used", entry["value"]))
        return struct(
            n_matches + declared_bonus, -index, entry["key"].alias("language")
        )

    detected_lang = array_max(transform(map_entries(words_by_lang), score_language))[
        "language"
    ]
    is_null_or_supported = isnull("lang") | col("lang").isin(list(rules.common_words))
    df = _with_columns_no_inline(
        df, reference_lang=when(is_null_or_supported, detected_lang)
    )

    def compute_frequency(word: Column) -> Column:
        padded_word = concat(lit(" "), word, lit(" "))
        count = (
            octet_length("padded") - octet_length(replace("padded", padded_word))
        ) / octet_length(padded_word)
        # A word such as "of-the" contains several common words, so their count can exceed n_words.
        return count / greatest("n_words", size("common"), lit(1))

    df = _with_columns_no_inline(
        df,
        shares=transform(
            try_element_at(words_by_lang, "reference_lang"), compute_frequency
        ),
    )
    return _with_columns_no_inline(
        df, word_shares=array_append("shares", F.abs(1 - _total(col("shares"))))
    )


def _with_repetition(df: DataFrame) -> DataFrame:
    """Count duplicate lines and words in repeated trigrams. Trigrams are matched by sorting, to scale to long texts.

    Each trigram is first packed into one integer: a hash in the high bits and its position in the low bits. Only
    trigrams with matching hashes are then compared as strings.
    """
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(f"[^ {OTHER_WHITE_SPACE}]")
    )
    df = _with_columns_no_inline(df, lines=lines)
    steps = {
        "bits": "length(bin(n_words))",
        "windows": "regexp_extract_all(concat_ws(' ', '', words), ' (?=([^ ]++ [^ ]++ [^ ]++))', 1)",
        "unsorted": "transform(windows, (spelling, start) -> (xxhash64(spelling) << bits) | start)",
        "hashed": "sort_array(unsorted)",
        "suspects": _adjacent_pairs_sql(
            "hashed", "(one ^ other) >>> bits = 0", "int({} & ((1L << bits) - 1))"
        ),
        "spelt": "sort_array(transform(suspects, start -> struct(windows[start] AS spelling, start)))",
        "starts": _adjacent_pairs_sql(
            "spelt", "one.spelling = other.spelling", "{}.start"
        ),
        "covered": "array_distinct(flatten(transform(starts, start -> array(start, start + 1, start + 2))))",
        "n_repeat_words": "bigint(size(covered))",
        "n_dup_lines": "bigint(size(lines) - size(array_distinct(lines)))",
    }
    for name, expression in steps.items():
        df = _with_columns_no_inline(df, **{name: expr(expression)})
    return df


def _adjacent_pairs_sql(array_col: str, condition: str, value_template: str) -> str:
    """Build SQL for the distinct values of adjacent elements, ``one`` and ``other``, that satisfy ``condition``."""
    pair_sql = f"if({condition}, array({value_template.format('one')}, {value_template.format('other')}), array())"
    return f"array_distinct(flatten(zip_with({array_col}, slice({array_col}, 2, size({array_col})), (one, other) -> {pair_sql})))"
