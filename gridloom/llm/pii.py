"""Replace PII and secrets with surrogates that are consistent and unique across the corpus."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
)

from gridloom.llm.batches import map_rows, make_text_udf
from gridloom.llm.graph import MaterializeFn
from gridloom.llm.person_names import GIVEN_NAME, GIVEN_NAMES, SURNAME
from gridloom.llm.pii_detection import find_mentions
from gridloom.llm.surrogates import propose_surrogate, format_surrogate
from gridloom.runtime import materialize, working_tables

_MENTIONS_SCHEMA = "array<struct<start: long, end: long, kind: string, value: string>>"
_SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string>>"
# Generic entity kinds, ordered from most to least specific. Any kind not listed here takes precedence.
_GENERIC_KINDS = [GIVEN_NAME, SURNAME, "id_number", "secret"]


def _deduplicate_entities(mentions: DataFrame) -> DataFrame:
    """Return one row per value with its most specific kind, so a gender detected in one text applies to all."""
    kind_rank = array_position(lit(_GENERIC_KINDS), col("kind"))
    return mentions.groupBy("value").agg(
        min_by("kind", struct(kind_rank, "kind")).alias("kind")
    )


def _derive_corpus_key(entities: DataFrame) -> bytes:
    """Derive a key from the digests of all entities. Reproducing it requires knowing every entity."""
    digests = entities.selectExpr("sha2(concat(kind, ' ', value), 256) AS digest")
    xor_exprs = (
        f"bit_xor(bigint(conv(substring(digest, {start}, 15), 16, 10)))"
        for start in (1, 16, 31, 46)
    )
    return repr(tuple(digests.selectExpr(*xor_exprs).first())).encode()


def _propose_surrogates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    def add_surrogates(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            row
            | {"surrogate": propose_surrogate(key, row["kind"], row["value"], attempt)}
            for row in rows
        )

    return map_rows(
        entities, add_surrogates, "kind string, value string, surrogate string"
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, materialize_fn: MaterializeFn
) -> DataFrame:
    """Assign each distinct entity (kind, value) a unique `surrogate` that differs from every real entity value.

    When entities collide on an available surrogate, the lowest (kind, value) gets it. Only unassigned
    entities are retried.
    """
    pending = entities
    reserved = entities.selectExpr("value AS surrogate")
    assigned = None
    for attempt in count():
        accepted = materialize_fn(
            _propose_surrogates(pending, key, attempt)
            .groupBy("surrogate")
            .agg(F.min(struct("kind", "value")).alias("entity"))
            .join(reserved, "surrogate", "left_anti")
            .select("entity.*", "surrogate")
        )
        assigned = accepted if assigned is None else assigned.union(accepted)
        reserved = reserved.union(accepted.select("surrogate"))
        if accepted.count() == pending.count():
            return assigned
        pending = materialize_fn(pending.join(accepted, ["kind", "value"], "left_anti"))


def _apply_replacements(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        text = row["text"]
        parts = []
        spans = []
        cursor = 0
        shift = 0
        for start, end, kind, surrogate in sorted(
            tuple(edit.values()) for edit in row["edits"]
        ):
            replacement = format_surrogate(kind, text[start:end], surrogate)
            parts += [text[cursor:start], replacement]
            spans.append(
                {
                    "start": start + shift,
                    "end": start + shift + len(replacement),
                    "kind": kind,
                }
            )
            cursor = end
            shift = shift + len(replacement) - (end - start)
        yield {
            "row_no": row["row_no"],
            "text": "".join([*parts, text[cursor:]]),
            "spans": spans,
        }


def replace_pii(
    docs: DataFrame,
    key: bytes | None = None,
    given_names: Mapping[str, str] = GIVEN_NAMES,
    text_col: str = "text",
    spans_col: str = "pii_spans",
) -> DataFrame:
    """Replace PII in each full text with surrogates and add their spans as 0-based code point offsets in the new text.

    Detects email, IP, MAC and street addresses; phone, card, social security, identity document and
    bank account numbers; secrets, including those in URLs; and Latin, Cyrillic and Greek names that start
    with a title or one of `given_names`. An entity maps to the same surrogate across all documents and
    spellings, no two entities share a surrogate, and no surrogate equals a real value in the corpus. Only
    documents that contain PII are shuffled.

    Runs with the same secret `key` produce the same surrogates, except where a collision was resolved. If
    no key is given, one is derived from all entities in the corpus; pass a key if there are few enough
    entities for the whole set to be guessed.

    Null and empty texts, and texts with no detected PII, are unchanged and have no spans. Duplicate rows
    are preserved, other columns pass through, an existing `spans_col` column is overwritten, and empty
    input produces empty output.
    """
    docs = docs.drop(spans_col).withColumn(text_col, col(text_col).cast("string"))
    mentions_udf = make_text_udf(
        lambda texts: [find_mentions(text, given_names) for text in texts],
        _MENTIONS_SCHEMA,
    )
    with working_tables(docs.sparkSession) as materialize_fn:
        # Spark does not push this filter below a generator, so the detection UDF is not re-evaluated for the filter.
        flagged = materialize_fn(
            docs.select(
                struct("*").alias("row"),
                explode(array(mentions_udf(text_col))).alias("mentions"),
            )
            .filter("size(mentions) > 0")
            .withColumn("row_no", monotonically_increasing_id())
        )
        mentions = flagged.selectExpr("row_no", "inline(mentions)")
        entities = materialize_fn(_deduplicate_entities(mentions))
        edits = (
            mentions.join(
                assign_surrogates(
                    entities, key or _derive_corpus_key(entities), materialize_fn
                ).drop("kind"),
                "value",
            )
            .groupBy("row_no")
            .agg(
                collect_list(struct("start", "end", "kind", "surrogate")).alias("edits")
            )
        )
        texts = flagged.select("row_no", col("row")[text_col].alias("text")).join(
            edits, "row_no"
        )
        passthrough = flagged.select(
            "row_no", col("row").withField(f"`{text_col}`", lit("")).alias("row")
        )
        rewritten = materialize(
            map_rows(
                texts,
                _apply_replacements,
                f"row_no long, text string, spans {_SPANS_SCHEMA}",
            )
            .join(passthrough, "row_no")
            .select(
                col("row").withField(f"`{text_col}`", col("text")).alias("row"), "spans"
            )
            .select("row.*", col("spans").alias(spans_col))
        )
    unchanged = docs.filter(size(mentions_udf(text_col)) == 0)
    return unchanged.withColumn(spans_col, array().cast(_SPANS_SCHEMA)).union(rewritten)
