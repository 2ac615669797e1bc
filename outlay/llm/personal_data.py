"""PII detection by bootstrapped contextual extraction (Riloff and Jones, 1999; Agichtein and Gravano, 2000).

Well-formed email addresses, IP addresses, card numbers and phone numbers are the seeds. The words around each
identifier form lexical patterns, such as ``call me at _``. Confidence is propagated over the bipartite graph of
patterns and the distinct values they match: a pattern is trusted for a kind if it mostly matches values of that kind,
and values matched by a trusted pattern are labeled in turn, which can make more patterns trusted. This finds local
phone numbers and obfuscated addresses that fixed rules miss. Callers can pass ``known`` (value, kind) identifiers of
other kinds, such as customer numbers or access tokens, to discover similar values. Known values take effect only if
they qualify as candidates: at least six characters, including a digit or an at sign.

Only DataFrame operations are used. Edges are deduplicated, so duplicate texts add no evidence, and both graph joins
are skew-safe, so a very common pattern or value does not overload a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    format_string,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from outlay.llm import identifiers
from outlay.llm.identifiers import IDENTIFIER_RULES
from outlay.llm.rows import ROW_KEY, unwrap_with_text, wrap_documents
from outlay.operators.joins import skew_safe_lookup
from outlay.sources.workspace import checkpoint, checkpoint_counted, materialize


@dataclass(frozen=True)
class BootstrapSettings:
    """Parameters for bootstrapped identifier discovery.

    A pattern's confidence for a kind is the summed confidence of its values of that kind, divided by the total weight
    of all its values. Each unlabeled value adds ``unknown_weight`` to the denominator, and ``doubt`` is a smoothing
    pseudocount that is always added to it.
    """

    min_confidence: float = 0.6
    unknown_weight: float = 0.25
    doubt: float = 2.0
    iterations: int = 4


def _context_patterns() -> Column:
    """Build a mention's patterns: the preceding 1, 2 and 3 words, and one word on each side. Digit runs become 0."""

    def tokenize(column: str) -> Column:
        return array_remove(
            split(regexp_replace(lower(column), "[0-9]+", "0"), r"\s+"), ""
        )

    def build_prefix_pattern(n_words: int) -> Column:
        preceding = tokenize("before")
        return when(
            size(preceding) >= n_words,
            concat_ws(" ", F.slice(preceding, -n_words, n_words), lit("_")),
        )

    two_sided = concat(build_prefix_pattern(1), lit(" "), get(tokenize("after"), 0))
    return array_compact(
        array(
            build_prefix_pattern(1),
            build_prefix_pattern(2),
            build_prefix_pattern(3),
            two_sided,
        )
    )


def _find_trusted_patterns(
    edges: DataFrame, labeled_values: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return (pattern, kind, confidence) for trusted patterns, given labeled (value, kind, confidence) rows."""
    weight = F.sum(greatest("confidence", lit(settings.unknown_weight))).alias("weight")
    labeled_edges = skew_safe_lookup(edges, labeled_values, ["value"])
    per_kind = labeled_edges.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("support"), weight
    )
    total_weight = F.sum("weight").over(Window.partitionBy("pattern")) + settings.doubt
    scored = per_kind.select(
        "pattern", "kind", (col("support") / total_weight).alias("confidence")
    )
    return scored.filter(col("confidence") >= settings.min_confidence)


def _score_candidates(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return (value, kind, confidence) per candidate, from its best trusted pattern whose kind fits its format."""
    shape_checks = [
        when(col("kind") == kind, col("value").rlike(rule.loose_shape))
        for kind, rule in IDENTIFIER_RULES.items()
    ]
    candidates = skew_safe_lookup(
        edges.filter("NOT is_seed"), patterns, ["pattern"], "inner"
    )
    return _select_most_confident(candidates.filter(coalesce(*shape_checks, lit(True))))


def _select_most_confident(labeled_values: DataFrame) -> DataFrame:
    best = labeled_values.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def discover_identifiers(
    mentions: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Return (value, kind, confidence) for candidates in materialized ``mentions`` whose context marks an identifier.

    ``known`` values are included with a confidence of 1, except for rows with a null value or kind.
    Stops early when an iteration finds no new values.
    """
    occurrences = mentions.select(
        "value",
        isnotnull("kind").alias("is_seed"),
        explode(_context_patterns()).alias("pattern"),
    )
    edges = materialize(occurrences.distinct()).rows
    seeds = checkpoint(
        mentions.filter("kind IS NOT NULL")
        .selectExpr("value", "kind", "1D AS confidence")
        .distinct()
    )
    discovered, previous_count = seeds.limit(0), 0
    if known is not None:
        known_values = known.selectExpr(
            "string(value) AS value", "string(kind) AS kind", "1D AS confidence"
        ).dropna()
        discovered, previous_count = checkpoint_counted(
            _select_most_confident(known_values)
        )
    for _ in range(settings.iterations):
        patterns = _find_trusted_patterns(
            edges, _select_most_confident(seeds.union(discovered)), settings
        )
        discovered, count = checkpoint_counted(
            _select_most_confident(discovered.union(_score_candidates(edges, patterns)))
        )
        if count == previous_count:
            break
        previous_count = count
    return discovered


def _find_spans(
    docs: DataFrame, settings: BootstrapSettings, known: DataFrame | None
) -> DataFrame:
    """Return the row key and sorted ``spans`` for every row."""
    scanned = identifiers.scan_identifiers(docs)
    mentions = materialize(identifiers.extract_mentions(scanned)).rows
    discovered = discover_identifiers(mentions, settings, known).withColumnRenamed(
        "kind", "found_kind"
    )
    kind = coalesce("kind", "found_kind")
    span = struct(
        "start",
        array_position(lit(list(IDENTIFIER_RULES)), kind)
        .cast("int")
        .alias("kind_order"),
        kind.alias("kind"),
        "end",
        "value",
        isnotnull("kind").alias("is_seed"),
        when(isnull("kind"), col("confidence")).otherwise(1.0).alias("confidence"),
    )
    labeled_mentions = skew_safe_lookup(mentions, discovered, ["value"]).filter(
        kind.isNotNull()
    )
    spans = labeled_mentions.groupBy("serial").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    spans_or_empty = coalesce(
        transform("spans", lambda span: span.dropFields("kind_order")), array()
    )
    return scanned.join(spans, "serial", "left").select(
        *ROW_KEY, spans_or_empty.alias("spans")
    )


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Detect personal data and return (doc_id, spans) for every row. A null or empty text has no spans.

    A span has start, end (code points, end exclusive), kind, value, is_seed and confidence. Spans are sorted by start
    and then by kind: email, ip, card, phone. Seeds of different kinds may overlap. Known or discovered values never
    overlap another span, and are reported wherever they occur, even outside the patterns that found them.
    """
    return _find_spans(docs, settings, known).drop("text_hash")


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted ``spans`` in a text with ``[KIND]`` in linear time. Return null if ``spans`` is null."""
    # With the ends sorted independently, a span overlaps an earlier one iff it starts before the previous end.
    ends = sort_array(spans["end"])

    def apply_masks(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(previous_end: Column, span: Column) -> Column:
            segment = concat(
                slice_text(previous_end, span.start),
                format_string("[%s]", upper(span.kind)),
            )
            return when(span.isNull(), slice_text(previous_end, size(characters))).when(
                previous_end <= span.start, segment
            )

        return array_join(zip_with(array_prepend(ends, 0), spans, render_segment), "")

    return when(spans.isNotNull(), transform(array(split(text, "")), apply_masks)[0])


def redact_personal_data(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Return all rows of ``docs`` with each :func:`find_personal_data` span replaced by a mask such as ``[EMAIL]``.

    Overlapping spans share the first span's mask. A null text stays null, and ``n_chars`` reflects the redacted text.
    """
    doc_spans = (
        _find_spans(docs, settings, known)
        .filter(size("spans") > 0)
        .dropDuplicates(ROW_KEY)
    )
    joined = skew_safe_lookup(wrap_documents(docs), doc_spans, ROW_KEY)
    return unwrap_with_text(
        joined.withColumn("masked", _mask_spans(col("document.text"), col("spans"))),
        "masked",
    )
