"""PII detection and masking by pattern bootstrapping from format-validated seeds.

Email addresses, IP addresses, card numbers and phone numbers are the *seeds*. The phrases around a
mention are its context *patterns*, and each distinct value is an *instance*. Spark scores the
bipartite instance-pattern graph iteratively: a pattern gets its confidence from the instances it
matches and propagates it to unlabeled ones. For example, ``call me on _`` is learned from
international phone numbers and then detects local ones.

Long hexadecimal codes are weak seeds of kind ``secret``. They contribute to pattern scores like any
seed, but are reported only if a high-confidence pattern matches, since most could be checksums.

High-confidence patterns are then matched against the full texts to find names and handles in any
format. Finally, the texts are searched for all occurrences of the detected values.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    lower,
    md5,
    struct,
    trim,
    unhex,
    when,
)

from ranlens.llm import identifiers
from ranlens.llm.corpus import deduplicate_by_key, valid_utf8_text, get_document_texts
from ranlens.llm.phrases import PHRASE_KEY_SCHEMA, PhraseFinder, compute_phrase_keys
from ranlens.llm.tasks import Columns, map_texts
from ranlens.operators.lookup import join_lookup
from ranlens.workspace import materialize, materialize_measuring

MIN_CONFIDENCE = 0.4
BOOTSTRAP_ITERATIONS = 4

_MENTION_FIELDS = {
    "doc_id": "long",
    "kind": "string",
    "start": "int",
    "end": "int",
    "proven": "boolean",
    "value": "string",
    "patterns": "array<string>",
    "text_crc32": "long",
}

# Only letters or only digits, like the words and numbers in ordinary prose.
_PLAIN_TOKEN_PATTERN = r"^([\p{L}\p{M}./+-]+|[\p{N}./+-]+)$"

# (kind or None, start, end, whether the span passed format validation)
_Span = tuple[str | None, int, int, bool]


def find_pii_spans(
    documents: DataFrame,
    known: DataFrame | None = None,
    *,
    confidence: float = MIN_CONFIDENCE,
    iterations: int = BOOTSTRAP_ITERATIONS,
) -> DataFrame:
    """Return one row per PII span: ``doc_id``, ``kind``, ``start`` and ``end`` in code points, and
    ``proven`` (passed format validation). Only validated spans of different kinds may overlap.

    ``known`` adds seeds (``value``, ``kind``) in any format, such as customer numbers. A value
    detected by context once is flagged everywhere it occurs. Only hashes of values are persisted.

    Empty and null texts have no spans, and duplicate texts add no evidence. For null and duplicate
    ids, very long texts, extra columns and empty tables, see :mod:`ranlens.llm.corpus`.
    """
    texts = get_document_texts(documents)
    mentions = materialize(_map_mentions(texts, _find_mentions_by_format))
    seeds = mentions.filter("kind IS NOT NULL").selectExpr(
        "instance", "kind", "proven AS sure"
    )
    if known is not None:
        user_seeds = known.dropna(subset=["value", "kind"]).withColumn(
            "value", trim("value")
        )
        occurrences = _find_occurrences(
            texts,
            _build_phrase_key_table(user_seeds.selectExpr("value AS text")),
            with_patterns=True,
        )
        user_seeds = user_seeds.select(_instance_hash(), "kind", lit(True))
        mentions = materialize(
            mentions.union(occurrences.join(user_seeds, "instance", "left_semi"))
        )
        seeds = seeds.union(user_seeds.join(mentions, "instance", "left_semi"))

    edges = materialize(_build_instance_pattern_edges(mentions))
    beliefs, patterns = _bootstrap(edges, seeds, confidence, iterations)
    detected = _judged(mentions.filter("NOT proven"), beliefs.filter("sure"))
    detected = detected.withColumn("plain", lit(False))
    if patterns is not None and not patterns.isEmpty():
        detected = detected.unionByName(
            _find_mentions_by_context(texts, edges, beliefs, patterns, confidence)
        )
    propagated = _trim_overlaps(
        _propagate_mentions(texts, materialize(detected), confidence)
    )
    columns = "doc_id", "kind", "start", "end", "proven"
    return mentions.filter("proven").select(*columns).union(propagated.select(*columns))


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect ``spans`` into one array per ``doc_id``, sorted by start offset and kind priority."""
    rank = array_position(lit(list(identifiers.VALIDATED_KINDS)), col("kind")).alias(
        "rank"
    )
    span = struct("start", rank, "end", "kind", "proven")
    return spans.groupBy("doc_id").agg(array_sort(collect_list(span)).alias("spans"))


def mask_pii(
    documents: DataFrame, *, length_column: str | None = None, **options
) -> DataFrame:
    """Replace each PII span in ``text`` with ``[KIND]``, keeping all document columns.

    Overlapping spans are merged into one mask, and ``length_column``, if present, is set to the
    masked text's length. Documents without spans are unchanged, so a null text stays null.
    """

    @arrow_udf("string")
    def mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text and "".join(_iter_masked_segments(text, doc_spans))
                for text, doc_spans in rows
            ],
            pa.string(),
        )

    spans_by_doc = materialize(
        group_spans_by_document(find_pii_spans(documents, **options))
    )
    deduplicated = deduplicate_by_key(documents).select(
        "doc_id", "text", struct("*").alias("row")
    )
    text_to_mask = when(col("spans").isNotNull(), valid_utf8_text())
    masked = deduplicated.join(spans_by_doc, "doc_id", "left").withColumn(
        "new", mask_spans(text_to_mask, "spans")
    )
    row = col("row").withField("text", coalesce("new", "row.text"))
    if length_column in documents.columns:
        length = F.length("new").cast(documents.schema[length_column].dataType)
        row = row.withField(length_column, coalesce(length, col("row")[length_column]))
    return masked.select(row.alias("row")).select("row.*")


def _map_mentions(
    texts: DataFrame, find_mentions: Callable[[pa.RecordBatch], Iterable[tuple]]
) -> DataFrame:
    """Apply ``find_mentions`` to each batch and replace the raw values with their hashes."""

    def extract_mention_columns(batch: pa.RecordBatch) -> Columns:
        rows = list(find_mentions(batch))
        columns = {
            name: [row[index] for row in rows]
            for index, name in enumerate(_MENTION_FIELDS)
        }
        return {**columns, **compute_phrase_keys(columns["value"])}

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _MENTION_FIELDS.items()
    )
    mentions = map_texts(
        texts, extract_mention_columns, f"{schema}, {PHRASE_KEY_SCHEMA}"
    )
    is_plain = col("value").rlike(_PLAIN_TOKEN_PATTERN).alias("plain")
    return mentions.select(_instance_hash(), "*", is_plain).drop("value")


def _iter_mentions(
    doc_id: int, text: str, spans: Iterable[_Span], with_patterns: bool = True
) -> Iterator[tuple]:
    checksum = zlib.crc32(text.encode())
    for kind, start, end, is_validated in spans:
        patterns = (
            identifiers.extract_context_patterns(text, start, end)
            if with_patterns
            else None
        )
        yield doc_id, kind, start, end, is_validated, text[
            start:end
        ], patterns, checksum


def _find_mentions_by_format(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield candidate mentions detected by format, all of which contain a digit or an ``@``."""
    batch = batch.filter(pc.match_substring_regex(batch["text"], "[0-9@]"))
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        yield from _iter_mentions(doc_id, text, _find_candidate_spans(text))


def _find_candidate_spans(text: str) -> Iterator[_Span]:
    validated = sorted(identifiers.find_validated_spans(text), key=lambda span: span[1])
    yield from ((*span, True) for span in validated)
    for _, start, end, _ in _exclude_overlapping_spans(
        text, identifiers.find_code_spans(text), validated
    ):
        kind_hint = (
            "secret" if identifiers.looks_like_generated_key(text[start:end]) else None
        )
        yield kind_hint, start, end, False
    offset = 0
    for _, start, end in [*validated, (None, len(text), len(text))]:
        for number_start, number_end in identifiers.find_number_spans(
            text[offset:start]
        ):
            yield None, offset + number_start, offset + number_end, False
        offset = max(offset, end)


def _exclude_overlapping_spans(
    text: str, spans: Iterable[tuple[int, int]], excluded_spans: Iterable[tuple]
) -> Iterator[_Span]:
    """Return the ``spans`` that do not overlap any of ``excluded_spans``."""
    covered = bytearray(len(text))
    for _, start, end, *_ in excluded_spans:
        covered[start:end] = b"\x01" * (end - start)
    return (
        (None, start, end, False) for start, end in spans if not any(covered[start:end])
    )


def _instance_hash() -> Column:
    return unhex(md5(lower("value"))).alias("instance")


def _build_instance_pattern_edges(mentions: DataFrame) -> DataFrame:
    return mentions.select("instance", explode("patterns").alias("pattern")).distinct()


def _judged(mentions: DataFrame, instances: DataFrame) -> DataFrame:
    """Filter materialized ``mentions`` to ``instances``, labeled with each instance's ``kind``."""
    kinds = instances.select("instance", "kind")
    labeled = join_lookup(
        mentions.drop("kind", "patterns"), kinds, ["instance"], stored=True
    )
    return labeled.filter("kind IS NOT NULL")


def _build_phrase_key_table(
    texts: DataFrame, extract_phrase: Callable[[str], str] = str
) -> DataFrame:
    def compute_keys(batch: pa.RecordBatch) -> Columns:
        return compute_phrase_keys(
            [extract_phrase(text) for text in batch["text"].to_pylist()]
        )

    return materialize(map_texts(texts, compute_keys, PHRASE_KEY_SCHEMA))


def _find_occurrences(
    texts: DataFrame, phrase_keys: DataFrame, with_patterns: bool
) -> DataFrame:
    """Find all mentions of ``phrase_keys`` outside validated spans, with a few false positives."""
    finder = PhraseFinder(phrase_keys)
    broadcast_finder = texts.sparkSession.sparkContext.broadcast(finder)

    def find_mentions(batch: pa.RecordBatch) -> Iterator[tuple]:
        doc_ids = batch["doc_id"].to_pylist()
        texts = batch["text"].to_pylist()
        for row, matches in broadcast_finder.value.spans(texts):
            spans = _exclude_overlapping_spans(
                texts[row], matches, identifiers.find_validated_spans(texts[row])
            )
            yield from _iter_mentions(doc_ids[row], texts[row], spans, with_patterns)

    return _map_mentions(texts if finder.widths else texts.limit(0), find_mentions)


def _find_mentions_by_context(
    texts: DataFrame,
    edges: DataFrame,
    beliefs: DataFrame,
    patterns: DataFrame,
    min_confidence: float,
) -> DataFrame:
    """Find mentions that match the context ``patterns`` but have no distinctive format.

    A pattern such as ``at _`` may be precise on code-like tokens yet match many ordinary words. A
    pattern therefore labels words only if it stays confident once they count among its instances.
    """
    context_keys = _build_phrase_key_table(
        patterns.selectExpr("pattern AS text"), identifiers.longer_side
    )
    broadcast_finder = texts.sparkSession.sparkContext.broadcast(
        PhraseFinder(context_keys)
    )

    def find_mentions(batch: pa.RecordBatch) -> Iterator[tuple]:
        doc_ids = batch["doc_id"].to_pylist()
        texts = batch["text"].to_pylist()
        for row, matches in broadcast_finder.value.spans(
            [identifiers.normalize_digits(text) for text in texts]
        ):
            text = texts[row]
            word_spans = _exclude_overlapping_spans(
                text,
                identifiers.find_adjacent_words(text, matches),
                _find_candidate_spans(text),
            )
            yield from _iter_mentions(doc_ids[row], text, word_spans)

    word_mentions = materialize(_map_mentions(texts, find_mentions))
    edges = materialize(
        edges.union(_build_instance_pattern_edges(word_mentions)).distinct()
    )
    scores = _score_patterns(
        edges, beliefs, edges.select("instance").distinct().count()
    )
    confident_patterns = scores.filter(col("belief") >= min_confidence).join(
        patterns, "pattern", "left_semi"
    )
    matched = word_mentions.drop("kind").withColumn("pattern", explode("patterns"))
    matched = join_lookup(matched, confident_patterns, ["pattern"], stored=True).filter(
        "belief > 0"
    )
    kinds = matched.groupBy("instance").agg(
        F.max(struct("belief", "kind")).kind.alias("kind")
    )
    return _judged(matched.drop("pattern", "belief"), kinds)


def _propagate_mentions(
    texts: DataFrame, detected: DataFrame, min_fraction: float
) -> DataFrame:
    """Find every mention of the ``detected`` values across the corpus.

    A plain word, as in ``call me on Monday``, is dropped as a false positive unless at least
    ``min_fraction`` of its mentions in distinct texts were detected.
    """
    phrase_keys = detected.select("key", "opening", "width").distinct()
    occurrences = _find_occurrences(texts, phrase_keys, with_patterns=False).withColumn(
        "plain", lit(True)
    )
    columns = (
        "instance",
        "doc_id",
        "kind",
        "start",
        "end",
        "proven",
        "plain",
        "text_crc32",
    )
    mentions = materialize(
        detected.select(*columns).union(occurrences.select(*columns))
    )
    aggregations = F.max("kind").alias("kind"), bool_and("plain").alias("plain")
    distinct_mentions = mentions.groupBy("instance", "text_crc32", "start").agg(
        *aggregations
    )
    detection_rates = distinct_mentions.groupBy("instance").agg(
        *aggregations, expr("count(kind) / count(*) AS share")
    )
    return _judged(
        mentions, detection_rates.filter(~col("plain") | (col("share") >= min_fraction))
    )


def _trim_overlaps(spans: DataFrame) -> DataFrame:
    """Trim overlaps, preferring earlier and then longer spans, and drop fully covered spans."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", desc("end"), "kind")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("start", greatest("start", max_previous_end)).filter(
        "start < end"
    )


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, min_confidence: float, iterations: int
) -> tuple[DataFrame, DataFrame | None]:
    """Propagate seed labels through the graph. Return each ``instance`` with its inferred ``kind``
    and whether it is confirmed (``sure``), and the last iteration's high-confidence patterns.
    """
    num_instances = edges.select("instance").distinct().count()
    patterns = None
    beliefs, counts = _select_best_beliefs(seeds.withColumn("belief", lit(1.0)))
    for _ in range(iterations):
        patterns = _score_patterns(edges, beliefs, num_instances).filter(
            col("belief") >= min_confidence
        )
        matched = join_lookup(edges, patterns, ["pattern"], stored=True).filter(
            "belief > 0"
        )
        inferred = matched.selectExpr("instance", "kind", "belief", "true AS sure")
        previous_counts, (beliefs, counts) = counts, _select_best_beliefs(
            beliefs.unionByName(inferred)
        )
        if counts == previous_counts:
            break
    return beliefs, None if patterns is None else materialize(patterns)


def _select_best_beliefs(beliefs: DataFrame) -> tuple[DataFrame, dict]:
    best = beliefs.groupBy("instance").agg(
        F.max(struct("belief", "kind")).alias("best"), bool_or("sure").alias("sure")
    )
    return materialize_measuring(
        best.select("instance", "best.*", "sure"), size=count("*")
    )


def _score_patterns(
    edges: DataFrame, beliefs: DataFrame, num_instances: int
) -> DataFrame:
    """Return each ``pattern`` with its most likely ``kind`` and its confidence (``belief``).

    Precision is the Wilson lower bound (z = 2) of the kind's fraction of the pattern's instances.
    Confidence rescales it so that the kind's base rate among other instances is 0 and perfect is 1.
    """
    labeled_edges = join_lookup(edges, beliefs, ["instance"], stored=True)
    beliefs_by_kind = beliefs.join(edges, "instance", "left_semi").groupBy("kind")
    support_by_kind = labeled_edges.groupBy("pattern", "kind").agg(
        count("*").alias("n"), F.sum("belief").alias("support")
    )
    top_kinds = support_by_kind.groupBy("pattern").agg(
        F.sum("n").alias("n"), F.max(struct("support", "kind")).alias("best")
    )
    top_kinds = top_kinds.select("pattern", "n", "best.*").filter("support > 1")
    rates = join_lookup(
        top_kinds, beliefs_by_kind.agg(F.sum("belief").alias("total")), ["kind"]
    ).selectExpr(
        "pattern",
        "kind",
        "(support + 2 - 2 * sqrt(support * (n - support) / n + 1)) / (n + 4) AS share",
        f"(total - support) / ({num_instances} - n + 1) AS elsewhere",
    )
    return rates.selectExpr(
        "pattern", "kind", "(share - elsewhere) / (1 - elsewhere) AS belief"
    )


def _iter_masked_segments(text: str, spans: list[dict]) -> Iterator[str]:
    offset = 0
    for span in spans:
        if span["start"] >= offset:
            yield f"{text[offset : span['start']]}[{span['kind'].upper()}]"
        offset = max(offset, span["end"])
    yield text[offset:]
