"""Document quality filters: two fixed thresholds, plus outlier detection per language and source.

Everything runs as Spark SQL in the JVM. Texts are read once and never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sqrt

from kerbside.llm.outliers import (
    chi_square_quantile,
    robust_estimates,
    squared_distance,
)
from kerbside.operators.joins import broadcast_if_small
from kerbside.scratch import materialise_as_parquet

# Feature expressions, each mapped to the standard deviation below which differences are treated as noise.
# The log and arcsine square root transforms make the ratio and the proportions approximately normal.
FEATURE_FLOORS = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_upper / word_chars))": 0.04,
    "asin(sqrt(n_non_letters / word_chars))": 0.04,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
}

_WORD = r"[^\x20\x09-\x0D]+"
# xxhash64 skips nulls, so the JSON field names are needed to distinguish a null language from a null source.
_ORIGIN_HASH_SQL = "xxhash64(to_json(struct(lang, source)))"


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_positive_rate: float = 1e-6,
    min_stratum_size: int = 60,
    support_fraction: float = 0.6,
) -> DataFrame:
    """Return one row per document with the ``text_statistics`` columns and the following.

    - ``base_failed``: the document has fewer than ``min_words`` words, or more than ``max_repeat_percent``
      percent of its words are repeats.
    - ``distance``: the robust Mahalanobis distance among documents with the same ``lang`` and ``source``
      that passed the base rules. Null if ``base_failed``.
    - ``kept``: the document passed the base rules, and the tail probability of its distance under
      normality is above ``false_positive_rate``.

    Null is treated as a regular language or source value. Sources with fewer than ``min_stratum_size``
    documents in a language are pooled. A pool that is still too small is merged into its language's largest
    source or, if none is large enough, with the other such pools. If that combined pool is also too small,
    its documents get a null distance and are kept.

    Null or empty text fails the length rule, and long text is not truncated. Duplicate rows are preserved
    and each contributes to the estimates. Other input columns are dropped. Empty input returns an empty DataFrame.
    """
    statistics = materialise_as_parquet(
        text_statistics(docs), "text-statistics"
    ).withColumn(
        "base_failed",
        expr(
            f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
        ),
    )
    strata = _assign_strata(statistics.filter("NOT base_failed"), min_stratum_size)
    features = statistics.join(
        broadcast_if_small(strata), expr(f"{_ORIGIN_HASH_SQL} = origin"), "left"
    ).withColumn(
        "x", expr(f"if(base_failed, NULL, array({', '.join(FEATURE_FLOORS)}))")
    )
    points = materialise_as_parquet(
        features.select("stratum", "x").dropna(), "quality-points"
    )
    estimates = robust_estimates(
        points, list(FEATURE_FLOORS.values()), support_fraction
    )
    max_distance = math.sqrt(
        chi_square_quantile(1 - false_positive_rate, len(FEATURE_FLOORS))
    )
    return (
        features.join(broadcast_if_small(estimates), "stratum", "left")
        .select(
            *statistics.columns,
            sqrt(squared_distance(len(FEATURE_FLOORS))).alias("distance"),
        )
        .withColumn(
            "kept",
            expr(f"NOT base_failed AND coalesce(distance <= {max_distance}, true)"),
        )
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts over the full text. All counts are 0 for null text.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total code points.
    - ``n_symbols``, ``n_upper``, ``n_non_letters``: word characters that are in ``#*$%&|<>``, uppercase,
      and neither letters nor marks, respectively.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    counts_sql = f"""
        named_struct(
            'n_words', bigint(size(words)),
            'word_chars', bigint(length(array_join(words, ''))),
            'n_symbols', bigint(regexp_count(unusual, '[#*$%&|<>]')),
            'n_upper', bigint(length(regexp_replace(unusual, r'\\P{{Lu}}+', ''))),
            'n_non_letters', bigint(length(regexp_replace(unusual, r'[\\p{{L}}\\p{{M}}]+', ''))),
            'n_lines', bigint(size(lines)),
            'n_dup_lines', bigint(size(lines) - size(array_distinct(lines))),
            'n_repeat_words', bigint({_repeated_words_sql()}))"""
    counts_sql = _let_sql(
        counts_sql,
        words=f"regexp_extract_all(text, r'{_WORD}', 0)",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE r'{_WORD}')",
        unusual=r"regexp_replace(text, r'[a-z\x20\x09-\x0D]+', '')",
    )
    keys = ["doc_id", "lang", "source"]
    return docs.selectExpr(*keys, "coalesce(text, '') AS text").selectExpr(
        *keys, f"inline(array({counts_sql}))"
    )


def _repeated_words_sql() -> str:
    """Build SQL that counts the ``words`` covered by repeated trigrams.

    Trigrams are tagged with their position and sorted so that duplicates are adjacent.
    """
    return _let_sql(
        "size(array_distinct(concat(starts, transform(starts, i -> i + 1), transform(starts, i -> i + 2))))",
        placed="""sort_array(transform(
            slice(words, 3, size(words)), (word, i) -> concat_ws(' ', words[i], words[i + 1], word, string(i))))""",
        windows="transform(placed, entry -> substring_index(entry, ' ', 3))",
        starts="""transform(
            filter(placed, (entry, i) -> windows[i] = get(windows, i - 1) OR windows[i] = get(windows, i + 1)),
            entry -> int(substring_index(entry, ' ', -1)))""",
    )


def _let_sql(body: str, **bindings: str) -> str:
    """Wrap the SQL expression ``body`` in let-style bindings, each evaluated once and in order.

    If defined as a column, a value could be inlined into a lambda and recomputed for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _assign_strata(statistics: DataFrame, min_size: int) -> DataFrame:
    """Map each ``origin`` (language and source) to a ``stratum``, omitting those that cannot be assigned."""
    origin_counts = materialise_as_parquet(
        statistics.groupBy("lang", "source").count(), "origins"
    ).selectExpr(f"{_ORIGIN_HASH_SQL} AS origin", "xxhash64(lang) AS language", "count")
    pool_size_sql = f"sum(count) FILTER (WHERE count < {min_size})"
    pools = origin_counts.groupBy("language").agg(
        expr(f"{pool_size_sql} AS pooled"),
        expr(
            f"""CASE WHEN {pool_size_sql} >= {min_size} THEN language
                        WHEN max(count) >= {min_size} THEN max(struct(count, origin)).origin END AS pool"""
        ),
    )
    n_unassigned = pools.filter("pool IS NULL").agg(F.sum("pooled")).first()[0] or 0
    stratum_sql = f"IF(count >= {min_size}, origin, coalesce(pool, IF({n_unassigned} >= {min_size}, 0, NULL))) AS stratum"
    return (
        origin_counts.join(pools, "language").selectExpr("origin", stratum_sql).dropna()
    )
