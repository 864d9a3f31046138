"""Quality filters with thresholds learned per language and source. Everything here runs in the JVM.

A high mean word length is normal in German but suspicious in English; a high symbol ratio is normal for one source but
indicates junk in another. Each metric therefore gets a quantile sketch per language and source, and a document fails a
rule if it is an outlier within its stratum.

The sketch is a DDSketch (Masson, Rim and Lee, 2019) stored as a table of logarithmic bucket counts. Its quantiles are
within ``SKETCH_RELATIVE_ACCURACY`` of the true values, it is independent of row order, and sketches merge by summing
their counts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.corpus import let, read_corpus
from rosterflow.operators.joins import lookup_join
from rosterflow.storage import materialize

SKETCH_RELATIVE_ACCURACY = 0.01
# A (language, source) stratum with fewer documents falls back to its language's sketch, then to the corpus-wide one.
MIN_DOCUMENTS = 200
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BUCKET_GROWTH_FACTOR = (1 + SKETCH_RELATIVE_ACCURACY) / (1 - SKETCH_RELATIVE_ACCURACY)


class OutlierRule(NamedTuple):
    """Tukey fences at ``reach`` interquartile ranges beyond the quartiles, with a minimum IQR of ``least_spread``."""

    count: str
    per: str
    least_spread: float
    reach: float = 3.0
    low_fails: bool = False


RULES = {
    "word_length": OutlierRule("word_chars", "n_words", 0.6, low_fails=True),
    "symbols": OutlierRule("n_symbols", "n_words", 0.05),
    "capitals": OutlierRule("n_capitals", "word_chars", 0.08),
    "repeated_lines": OutlierRule("n_dup_lines", "n_lines", 0.12),
    "repeated_words": OutlierRule("n_repeat_words", "n_words", 0.06),
}


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the counts used by the rules, and ``base_failed``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by any repeated 5-gram. ``base_failed`` flags texts that are too short or
    too repetitive regardless of language. A null text has no words, so it fails.
    """
    text = F.coalesce("text", F.lit(""))
    words, lines = F.col("words"), F.col("lines")
    tokenized = docs.select(
        "doc_id",
        "lang",
        "source",
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    stats = tokenized.select(
        "doc_id",
        "lang",
        "source",
        *(n.cast("bigint").alias(name) for name, n in counts.items()),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _count_repeated_words(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )

    def build_ngram(_: Column, pos: Column) -> Column:
        return F.concat_ws(
            " ", *(words[pos + offset] for offset in range(WINDOW_WORDS))
        )

    def count_words_in_duplicates(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                ngrams, lambda text, pos: F.struct(text.alias("text"), pos.alias("at"))
            )
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, _find_repeated_positions), _count_covered_words)
        )

    return let(F.transform(start_words, build_ngram), count_words_in_duplicates)


def _find_repeated_positions(placed: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        return (ngram["text"] == F.get(placed, i - 1)["text"]) | (
            ngram["text"] == F.get(placed, i + 1)["text"]
        )

    return F.sort_array(F.filter(placed, is_duplicate)["at"])


def _count_covered_words(places: Column) -> Column:
    increments = F.transform(
        places, lambda pos, i: F.least(pos - F.get(places, i - 1), F.lit(WINDOW_WORDS))
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _rule_metric(rule: OutlierRule) -> Column:
    return F.try_divide(rule.count, rule.per)


def sketch_metrics(stats: DataFrame) -> DataFrame:
    """Build quantile sketches of each rule's metric over the documents that pass the base rules.

    Returns ``lang``, ``source``, ``rule``, the bucket ``value`` and its count, ``documents``. The union of two such
    tables is the sketch of both corpora.
    """
    metrics = [
        F.struct(F.lit(name).alias("rule"), _rule_metric(rule).alias("metric"))
        for name, rule in RULES.items()
    ]
    metric_values = stats.where(~F.col("base_failed")).select(
        "lang", "source", F.inline(F.array(*metrics))
    )
    midpoint = F.pow(
        _BUCKET_GROWTH_FACTOR, F.ceil(F.log(_BUCKET_GROWTH_FACTOR, "metric"))
    ) * (1 - SKETCH_RELATIVE_ACCURACY)
    bucket_value = F.when(F.col("metric") > 0, midpoint).otherwise(0.0).alias("value")
    return metric_values.groupBy("lang", "source", "rule", bucket_value).agg(
        F.count("*").alias("documents")
    )


def _scope_keys() -> list[Column]:
    """Return keys for the (language, source), language and corpus scopes. Null is treated as a regular value."""
    return [
        F.to_json(F.array("lang", "source")),
        F.to_json(F.array("lang")),
        F.lit("[]"),
    ]


def fit_thresholds(
    sketches: DataFrame, least_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return the rule thresholds (``fences``) per ``stratum`` (language, source), and the ``scope`` they were fit on."""
    scoped = sketches.select(
        "*", F.posexplode(F.array(*_scope_keys())).alias("breadth", "scope")
    )
    merged = scoped.groupBy("scope", "rule", "value").agg(
        F.sum("documents").alias("documents")
    )
    window = Window.partitionBy("scope", "rule")
    cdf = F.sum("documents").over(window.orderBy("value")) / F.sum("documents").over(
        window
    )

    def compute_bounds(name: str, rule: OutlierRule) -> Column:
        matches_rule = F.col("rule") == name
        q1, q3 = (
            F.min(F.when(matches_rule & (F.col("share") >= q), F.col("value")))
            for q in (0.25, 0.75)
        )
        margin = rule.reach * F.greatest(q3 - q1, F.lit(rule.least_spread))
        lower_bound = q1 - margin if rule.low_fails else F.lit(0.0)
        return F.struct(lower_bound.alias("least"), (q3 + margin).alias("most")).alias(
            name
        )

    doc_count = (F.sum("documents") / len(RULES)).alias("documents")
    rule_bounds = F.struct(
        *(compute_bounds(name, rule) for name, rule in RULES.items())
    ).alias("fences")
    fitted = (
        merged.withColumn("share", cdf).groupBy("scope").agg(doc_count, rule_bounds)
    )
    eligible = materialize(
        fitted.where(
            (F.col("documents") >= least_documents) | (F.col("scope") == "[]")
        ),
        "fences",
    )
    strata = scoped.select(
        _scope_keys()[0].alias("stratum"), "breadth", "scope"
    ).distinct()
    candidates = lookup_join(strata, eligible, ["scope"], spread_by="stratum")
    return candidates.groupBy("stratum").agg(
        *(F.min_by(name, "breadth").alias(name) for name in ("scope", "fences"))
    )


def apply_quality_rules(
    docs: DataFrame, least_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return the ``compute_text_stats`` columns plus each document's ``failed_rules`` and ``kept`` flag.

    Returns one row per input row, regardless of its id, and duplicate rows are all counted. A null language or source
    forms a regular stratum. Thresholds are inclusive. Columns not used by the rules are ignored.
    """
    stats = materialize(compute_text_stats(docs), "text-measures")
    sketches = materialize(sketch_metrics(stats), "sketches")
    thresholds = materialize(fit_thresholds(sketches, least_documents), "thresholds")
    stratified = stats.withColumn("stratum", _scope_keys()[0])
    joined = lookup_join(
        stratified, thresholds, ["stratum"], "left", spread_by="doc_id"
    )

    def flag_violation(name: str, rule: OutlierRule) -> Column:
        return F.when(
            ~_rule_metric(rule).between(
                F.col(f"fences.{name}.least"), F.col(f"fences.{name}.most")
            ),
            name,
        )

    failed_rules = F.array_compact(
        F.array(*(flag_violation(name, rule) for name, rule in RULES.items()))
    )
    passes_all_rules = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    return joined.select(
        *stats.columns,
        passes_all_rules.alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality thresholds for its language and source."""
    evaluated = apply_quality_rules(read_corpus(spark, data_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )
