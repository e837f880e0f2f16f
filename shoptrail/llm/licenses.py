"""License detection with prioritized signature rules, using only Spark SQL functions.

A keyword prefilter selects the rules to evaluate on each text. Matches are exploded into rows of word positions, so
the text is never shuffled and there is no limit on the number of matches per document.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.corpus import select_keyed_texts, read_corpus_table
from shoptrail.llm.license_rules import RULES, Rule

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_FIELDS = "keyword string, rule int, label string, pattern string, priority int, confidence double, base boolean"

BASE_PHRASE_POSITIONS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS line, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
numbered AS (SELECT line, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
followed AS (
    SELECT *, lead(word) OVER by_place AS second, lead(word, 2) OVER by_place AS third
    FROM numbered WINDOW by_place AS (PARTITION BY line ORDER BY place)),
places AS (
    SELECT line, place, if(word = 'general', 'gpl', word) AS label FROM followed
    WHERE word IN ('mit', 'apache') AND second = 'license'
       OR word = 'general' AND second = 'public' AND third = 'license')
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (line)
GROUP BY line, doc_id, n_words
"""


def find_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the unsuppressed detections, with ``start`` and ``end`` as zero-based word offsets.

    A detection is suppressed by an overlapping match of higher priority, or by an enclosing match of equal priority.
    If span and priority are both equal, the earlier rule wins.
    """
    detections = _match_rules(documents, rules).filter(
        F.col("stands") & F.col("label").isNotNull()
    )
    return detections.select("doc_id", "label", "start", "end", "confidence")


def summarise_licenses(
    documents: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per document with its word count and aggregated license detections.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover all base phrase matches. ``resolved_labels``
    are the labels from ``find_licenses``, ``labels`` is the union of both, and ``score`` is their maximum confidence.
    Null text is treated as empty. Documents without detections get empty labels, null positions and a score of 0.
    Rows are deduplicated by id and text, null ids are preserved, and other columns are ignored.
    """
    is_base = F.col("base")
    is_resolved = F.col("stands") & F.col("label").isNotNull()

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    return (
        _match_rules(documents, rules)
        .groupBy("row_key", "doc_id", "n_words")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("start"))).alias("first_word"),
            F.max(F.when(is_base, F.col("start"))).alias("last_word"),
            collect_labels(is_base).alias("base_labels"),
            collect_labels(is_base | is_resolved).alias("labels"),
            F.max(
                F.when(is_base | is_resolved, F.col("confidence")).otherwise(0.0)
            ).alias("score"),
            collect_labels(is_resolved).alias("resolved_labels"),
        )
        .drop("row_key")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes."""
    return summarise_licenses(read_corpus_table(spark, data_dir))


def _match_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return all matches, with ``stands`` true if unsuppressed, plus at least one non-match row per document."""
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    keywords = F.split(
        F.lit(" ".join(sorted({word for rule in rules for word in rule.keywords}))), " "
    )
    candidates = (
        select_keyed_texts(documents)
        .select(
            "row_key",
            "doc_id",
            F.array_remove(F.split(lowercase_text, _SEPARATORS), "").alias("words"),
        )
        .withColumn("keyword", F.explode_outer(F.array_intersect("words", keywords)))
        .select(
            "row_key",
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "keyword",
            F.when(
                F.col("keyword").isNotNull(),
                F.concat_ws(" ", F.lit(""), "words", F.lit("")),
            ).alias("spaced"),
        )
        .join(
            F.broadcast(_build_rule_table(documents.sparkSession, rules)),
            "keyword",
            "left",
        )
    )
    # Delimit each match with a tab and a newline. Each line then holds unmatched text (the gap) followed by a match,
    # except the last, which holds only a gap.
    delimited = F.regexp_replace(
        "spaced", F.concat(F.lit(" (?:"), "pattern", F.lit(")(?= )")), F.lit("\t$0\n")
    )
    lines = candidates.select(
        "*", F.posexplode_outer(F.split(delimited, "\n")).alias("line", "content")
    )
    gap, size = (
        F.regexp_count(F.split_part("content", F.lit("\t"), F.lit(part)), F.lit(" "))
        for part in (1, 2)
    )
    is_match = F.contains("content", F.lit("\t"))
    rule_fields = ("rule", "label", "priority", "confidence", "base")
    match_cols = [F.when(is_match, F.col(name)).alias(name) for name in rule_fields]
    spans = lines.select(
        "row_key",
        "doc_id",
        "n_words",
        "line",
        *match_cols,
        F.when(is_match, gap).alias("gap"),
        size.alias("size"),
    ).distinct()
    end = F.sum(F.col("gap") + F.col("size")).over(
        Window.partitionBy("row_key", "rule").orderBy("line")
    )
    spans = spans.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("size")
    )
    return spans.withColumn(
        "stands", ~_is_suppressed(sorted({int(rule.priority) for rule in rules}))
    )


def _is_suppressed(priorities: Sequence[int]) -> Column:
    """Flag suppressed matches using two window passes over each document's sorted matches, avoiding a self-join."""
    doc_window = Window.partitionBy("row_key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = doc_window.orderBy(
        "start", F.desc("end"), F.desc("priority"), "rule"
    )
    backward_window = doc_window.orderBy(
        F.desc("start"), "end", "priority", F.desc("rule")
    )
    start = F.col("start")
    end = F.col("end")
    priority = F.col("priority")
    suppressed = F.lit(False)
    for level in priorities:
        is_contained = F.max(F.when(priority == level, end)).over(forward_window) >= end
        overlaps_earlier = (
            F.max(F.when(priority > level, end)).over(forward_window) > start
        )
        overlaps_later = (
            F.min(F.when(priority > level, start)).over(backward_window) < end
        )
        suppressed |= (priority == level) & (
            is_contained | overlaps_earlier | overlaps_later
        )
    return F.coalesce(suppressed, F.lit(False))


def _build_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Build a lookup table with one row per rule and keyword, using a JSON literal to avoid a Python worker."""
    rows = [
        {"keyword": keyword, "rule": rule_id, **rule._asdict()}
        for rule_id, rule in enumerate(rules)
        for keyword in rule.keywords
    ]
    rule_array = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{_RULE_FIELDS}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))
