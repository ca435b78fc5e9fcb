"""Redact personal data and the terms that could re-identify it (Sánchez and Batet, 2016).

Masking an address is not enough if the surrounding words occur only with that address. A protected entity c has
information content ``-log p(c)``, of which a term t discloses ``log p(c, t) / (p(c) p(t))`` (pointwise mutual
information), where probabilities are fractions of all documents. In texts that mention c, a term that reaches the
disclosure threshold is generalised to its prefix, or removed if the prefix also reaches the threshold.

Every entity is scored and every document is counted, including duplicates. When a term co-occurs with an entity in only
one document, counts cannot rule out a rare word appearing by chance, so proximity to the mention decides.

Entities that occur in exactly the same texts have identical statistics and are counted as one group (``circle``). A
list of thousands of addresses, duplicated with small changes, therefore costs no more than a text with one address.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline,
    lit,
    struct,
    transform,
    udf,
    xxhash64,
)

from rollbook.llm import ragged
from rollbook.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    extract_digits,
    find_identifiers,
)
from rollbook.llm.tables import text_digest, join_lookup, unpack_rows, normalised_text
from rollbook.llm.tasks import CHUNK_BYTES, Columns, list_array, map_texts, ship_library
from rollbook.llm.words import TERM_TRANSLATION_TABLE, Words
from rollbook.operators.skew import with_group_aggregates
from rollbook.scratch import stage

NAME = "name"
UNCOVERED = "uncovered"
GENERALISED = "generalised"
REMOVED = "removed"

GENERALISED_PREFIX_LENGTH = 4

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_UTF8_WIDTHS = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])


@dataclass(frozen=True)
class RedactionPolicy:
    max_disclosure: float = 0.9
    """Redact terms that disclose at least this fraction of an entity's information content."""
    reach: int = 10
    """Context window, in terms on each side of a mention. Terms that co-occur repeatedly are scored at any distance."""
    names: Sequence[str] = ()
    """Names to protect in addition to detected identifiers. Matched as whole words, case-insensitively."""

    def __post_init__(self) -> None:
        if not 0 < self.max_disclosure <= 1 or self.reach < 1 or not all(self.names):
            raise ValueError(
                "max_disclosure must be above 0 and at most 1, reach positive, and no name empty"
            )


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``doc_id``, ``spans`` and the redacted ``text`` for each row of ``docs``, including duplicates.

    Spans have a ``kind``, a ``start`` and an exclusive ``end`` in code points, and are ordered by start. The kinds are
    those of :func:`rollbook.llm.identifiers.find_identifiers` plus: 'name'; 'uncovered', an identifier detected only
    after an adjacent one is masked; and 'generalised' or 'removed', a term that discloses an entity in the same text.

    Null texts and texts without entities have no spans and are returned unchanged. Null ids are preserved. Duplicate
    texts each count as a document. A disclosive term is replaced throughout the text, not only near the mention.
    """
    return _sanitise_rows(docs.select("doc_id", "text"), policy).select(
        "row.doc_id", "spans", "row.text"
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` redacted as in :func:`find_personal_data`."""
    return unpack_rows(_sanitise_rows(docs, policy))


def _sanitise_rows(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the redacted ``row`` and ``spans``. Texts excluded by the prefilter are neither shuffled nor decoded."""
    rows = docs.select(struct("*").alias("row"), normalised_text())
    is_candidate = lit(True) if policy.names else col("text").rlike(PREFILTER_PATTERN)
    candidates = rows.filter(is_candidate).withColumn(
        "digest", text_digest(col("text"))
    )

    doc_entities = stage(_with_entities(candidates.select("digest", "text"), policy))
    disclosive_terms = stage(
        _find_disclosive_terms(
            rows.select("text"),
            candidates.select("digest", "text"),
            doc_entities,
            policy,
        )
    )
    terms_by_digest = disclosive_terms.groupBy("digest").agg(
        collect_set("term").alias("terms")
    )
    ship_library(docs.sparkSession)
    redact_udf = udf(
        partial(_redact_text, names=policy.names),
        f"struct<spans: {_SPANS_SCHEMA}, text: string>",
        useArrow=True,
    )
    redacted = (
        join_lookup(
            candidates,
            terms_by_digest,
            ["digest"],
            "left",
            size=disclosive_terms.count(),
            row_keys=doc_entities,
        )
        .select("row", redact_udf("text", "terms").alias("new"))
        .select(
            col("row").withField("text", coalesce("new.text", "row.text")).alias("row"),
            "new.spans",
        )
    )
    return redacted.union(
        rows.filter(~is_candidate).select("row", array().cast(_SPANS_SCHEMA))
    )


def _find_disclosive_terms(
    texts: DataFrame,
    candidates: DataFrame,
    doc_entities: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return (``digest``, ``term``) pairs for terms or prefixes that disclose too much about an entity in that text."""
    mentions = stage(_count_mentions(doc_entities))
    entity_groups = stage(
        mentions.filter("with_entity > 1")
        .select("digest", "copies", "circle", "with_entity")
        .distinct()
    )
    group_texts = join_lookup(
        candidates, entity_groups, ["digest"], "left_semi", row_keys=doc_entities
    ).dropDuplicates(["digest"])
    terms = stage(
        map_texts(group_texts, _list_terms, "digest binary, terms array<long>")
    )
    pairs = (
        join_lookup(terms, entity_groups, ["digest"])
        .withColumn("term", explode("terms"))
        .drop("terms")
    )
    pair_counts = with_group_aggregates(
        pairs, ["circle", "term"], with_both=F.sum("copies")
    )
    recurring_terms = pair_counts.filter("with_both > 1").select(
        "digest", "with_entity", "term", "with_both"
    )
    # A context term that also recurs appears twice; the row with its full count determines the result.
    context_terms = (
        mentions.filter("copies = 1")
        .select("digest", "with_entity", explode("near").alias("term"))
        .distinct()
    )
    cooccurrences = stage(
        recurring_terms.unionByName(context_terms.withColumn("with_both", lit(1)))
    )

    partial_counts = map_texts(
        texts, _count_terms, "term long, documents long", 4 * CHUNK_BYTES
    )
    frequencies = partial_counts.groupBy("term").agg(
        F.sum("documents").alias("with_term")
    )
    frequencies = stage(
        frequencies.join(cooccurrences.select("term").distinct(), "term")
    )

    prior = col("with_entity") / max(texts.count(), 1)
    # A term directly adjoining an identifier only appears after masking, so it may not have been counted.
    doc_frequency = greatest("with_term", "with_both")
    # The disclosure threshold, with both sides exponentiated to remove the logarithms.
    is_disclosive = (prior < 1) & (
        col("with_both") / doc_frequency >= F.pow(prior, 1 - policy.max_disclosure)
    )
    return (
        join_lookup(cooccurrences, frequencies, ["term"], "left")
        .filter(is_disclosive)
        .select("digest", "term")
    )


def _with_entities(candidates: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each row's ``digest``, ``entities`` and their context terms (``near``).

    Entities are hashed so that no intermediate table stores them in plaintext.
    """

    def extract_chunk_entities(chunk: pa.RecordBatch) -> Columns:
        doc_entities = [
            _extract_entities(text, policy) for text in chunk["text"].to_pylist()
        ]
        context_terms = [
            list(map(sorted, entities.values())) for entities in doc_entities
        ]
        return {
            "digest": chunk["digest"],
            "entities": list(map(list, doc_entities)),
            "near": context_terms,
        }

    extracted = map_texts(
        candidates,
        extract_chunk_entities,
        "digest binary, entities array<string>, near array<array<long>>",
    )
    return extracted.withColumn(
        "entities", transform("entities", lambda entity: xxhash64(entity))
    )


def _count_mentions(doc_entities: DataFrame) -> DataFrame:
    """Aggregate mentions by text ``digest`` and entity.

    Each row has the text's ``copies`` and the entity's context terms (``near``), group key (``circle``) and document
    frequency (``with_entity``).
    """
    exploded = doc_entities.select(
        "digest", inline(arrays_zip("entities", "near")).alias("entity", "near")
    )
    mentions = stage(
        exploded.groupBy("digest", "entity").agg(
            count("*").alias("copies"), first("near").alias("near")
        )
    )
    return with_group_aggregates(
        mentions,
        ["entity"],
        with_entity=F.sum("copies"),
        circle=bit_xor(xxhash64("digest")),
    )


def _extract_entities(text: str, policy: RedactionPolicy) -> dict[str, set[int]]:
    """Map each distinct entity in ``text`` to the hashes of its context terms and their prefixes.

    Entities are normalised to ignore case and digit grouping.
    """
    spans = _find_mentions(text, policy.names)
    entities = {}
    if not spans:
        return entities
    terms = Words.of(pa.array([_mask_spans(text, spans)]), TERM_TRANSLATION_TABLE)
    hashes = np.column_stack(_hash_terms(terms))
    positions = np.searchsorted(
        _code_point_indices(terms)[terms.starts], [span.start for span in spans]
    )
    for (kind, start, end), position in zip(spans, positions.tolist()):
        entity = (
            extract_digits(text[start:end])
            if kind in ("card", "phone")
            else text[start:end].lower()
        )
        context_hashes = hashes[
            max(position - policy.reach, 0) : position + policy.reach
        ]
        entities.setdefault(entity, set()).update(context_hashes.ravel().tolist())
    return entities


def _find_mentions(text: str, names: Sequence[str]) -> list[Span]:
    spans = find_identifiers(text)
    if names:
        name_pattern = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
        spans += (
            Span(NAME, *match.span())
            for match in re.finditer(rf"(?i)(?<!\w)(?:{name_pattern})(?!\w)", text)
        )
    while spans and (new_spans := find_identifiers(_mask_spans(text, spans))):
        spans += (span._replace(kind=UNCOVERED) for span in new_spans)
    return spans


def _hash_terms(terms: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each term and of its generalised prefix."""
    ends = terms.starts
    for _ in range(GENERALISED_PREFIX_LENGTH):
        ends = ends + _UTF8_WIDTHS[terms.data[ends]]
    return terms.hashes().view(np.int64), ~terms.hashes(
        np.minimum(ends - terms.starts, terms.lengths)
    ).view(np.int64)


def _code_point_indices(terms: Words) -> np.ndarray:
    """Map each byte of a single text to its code point index."""
    return np.cumsum(terms.data & 0xC0 != 0x80) - 2


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    terms = Words.of(texts, TERM_TRANSLATION_TABLE)
    return ragged.distinct(
        np.column_stack(_hash_terms(terms)).ravel(), 2 * terms.offsets
    )[:2]


def _list_terms(chunk: pa.RecordBatch) -> Columns:
    return {
        "digest": chunk["digest"],
        "terms": list_array(*_distinct_terms(chunk["text"])),
    }


def _count_terms(chunk: pa.RecordBatch) -> Columns:
    terms, doc_counts = np.unique(_distinct_terms(chunk["text"])[0], return_counts=True)
    return {"term": terms, "documents": doc_counts}


def _redact_text(
    text: str, revealing: Sequence[int] | None, names: Sequence[str]
) -> tuple[list[Span], str | None]:
    """Return all spans and the redacted text. The text is ``None`` if nothing was redacted."""
    spans = _find_mentions(text, names)
    if revealing is not None:
        spans += _find_term_spans(_mask_spans(text, spans), revealing)
    spans.sort(key=lambda span: span.start)
    parts, cursor = [], 0
    for kind, start, end in spans:
        if end > cursor:
            replacement = (
                f"{text[start : start + GENERALISED_PREFIX_LENGTH]}…"
                if kind == GENERALISED
                else f"[{kind.upper()}]"
            )
            parts += text[cursor:start], replacement
            cursor = end
    return spans, "".join([*parts, text[cursor:]]) if spans else None


def _find_term_spans(text: str, revealing: Sequence[int]) -> list[Span]:
    terms = Words.of(pa.array([text]), TERM_TRANSLATION_TABLE)
    is_disclosive, is_prefix_disclosive = (
        np.isin(hashes, revealing) for hashes in _hash_terms(terms)
    )
    char_indices = _code_point_indices(terms)
    starts, ends = (
        char_indices[offsets[is_disclosive]].tolist()
        for offsets in (terms.starts, terms.starts + terms.lengths)
    )
    return list(
        map(
            Span,
            np.where(
                is_prefix_disclosive[is_disclosive], REMOVED, GENERALISED
            ).tolist(),
            starts,
            ends,
        )
    )


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Overwrite the spans with NUL characters, which cannot be part of an identifier or term."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").copy()
    for _, start, end in spans:
        code_points[start:end] = 0
    return code_points.tobytes().decode("utf-32-le")
