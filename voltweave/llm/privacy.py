"""Text sanitisation based on term disclosure risk, using only built-in Spark functions.

Masking an address is not enough if a nearby name identifies it. Following Sánchez and Batet,
"C-sanitized" (JASIST 2016), a term t discloses the fraction

    PMI(c; t) / IC(c) = 1 - log p(c | t) / log p(c)

of the information in a protected entity c. Both probabilities are estimated from the corpus: p(c)
is the fraction of all words that occur near c, and p(c | t) the fraction of t's occurrences that
do. The latter is smoothed towards p(c), more strongly when few distinct documents have t near c.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.llm.identifiers import IDENTIFIERS, EntityKind, find_entity_spans
from voltweave.llm.joins import (
    join_with_bloom_filter,
    join_skewed_aggregate,
    unique_column_name,
)
from voltweave.llm.spans import (
    running_max_end,
    slice_utf32,
    encode_utf32,
    let,
    find_regex_spans,
    replace_spans,
)
from voltweave.plans.workspace import materialise, materialise_result

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[removed]"

_TERM_PATTERN = r"[\p{L}\p{M}]++"
_NON_TERM_PATTERN = r"[^\p{L}\p{M}]"


@dataclass(frozen=True)
class DisclosurePolicy:
    """The entity kinds to protect and the disclosure thresholds for terms.

    A term co-occurs with an entity if it is within ``reach`` code points. The number of distinct
    documents where they co-occur is weighted against ``smoothing`` pseudo-documents where they are
    independent. Terms scoring at least ``generalise_at`` are replaced with a broader term, and
    those scoring at least ``remove_at`` are redacted.
    """

    kinds: Sequence[EntityKind] = IDENTIFIERS
    reach: int = 60
    smoothing: float = 1.0
    generalise_at: float = 0.9
    remove_at: float = 0.98


def _extract_terms(text: Column, pattern: str = _TERM_PATTERN) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def _extract_entity_contexts(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the whole terms around each entity per text hash, counting repeats in ``copies``."""
    text, margin = F.col("text"), policy.reach + 1

    def extract_context(span: Column, padded: Column) -> Column:
        before = slice_utf32(padded, span["start"], span["start"] + margin)
        after = slice_utf32(padded, span["end"] + margin, span["end"] + 2 * margin)
        terms = _extract_terms(
            F.concat_ws(" ", before, after),
            f"(?<={_NON_TERM_PATTERN}){_TERM_PATTERN}(?={_NON_TERM_PATTERN})",
        )
        return F.struct(span["entity"], span["kind"], terms)

    def extract_contexts(spans: Column) -> Column:
        padded = encode_utf32(F.concat(F.lit(" " * margin), text, F.lit(" " * margin)))
        span_contexts = let(
            padded,
            lambda encoded: F.transform(spans, lambda s: extract_context(s, encoded)),
        )
        return F.when(F.size(spans) > 0, span_contexts)

    hashed = texts.withColumn("digest", F.xxhash64(text))
    contexts = hashed.select(
        "digest", F.inline(let(find_entity_spans(text, policy.kinds), extract_contexts))
    )
    columns = ("digest", "entity", "kind", "terms")
    return contexts.toDF(*columns).groupBy(*columns).agg(F.count("*").alias("copies"))


def _score_disclosures(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    contexts = materialise(_extract_entity_contexts(texts, policy), "contexts")
    term_counts = (
        texts.select(F.explode(_extract_terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .count()
    )
    term_counts = materialise(term_counts, "uses")
    total_words = term_counts.agg(F.sum("count")).first()[0] or 1
    context_sizes = contexts.groupBy("entity").agg(
        F.sum(F.size("terms")).alias("words_near")
    )
    cooccurrences = (
        contexts.withColumn("term", F.explode("terms"))
        .groupBy("entity", "kind", "term")
        .agg(
            F.count_distinct("digest").alias("documents"),
            F.count("*").alias("near"),
            F.sum("copies").alias("near_with_copies"),
        )
    )
    non_context_count = F.greatest(F.col("count") - F.col("near_with_copies"), F.lit(0))
    observed_rate = F.col("near") / (F.col("near") + non_context_count)
    prior = F.least(F.col("words_near") / total_words, F.lit(1.0))
    evidence_weight = F.col("documents") / (F.col("documents") + policy.smoothing)
    posterior = evidence_weight * observed_rate + (1 - evidence_weight) * prior
    disclosure = 1 - F.try_divide(F.log(posterior), F.log(prior))
    max_disclosure = F.max(F.struct(disclosure.alias("disclosure"), "kind")).alias(
        "worst"
    )
    pair_stats = join_skewed_aggregate(
        cooccurrences.join(term_counts, "term"), context_sizes, "entity"
    )
    return (
        pair_stats.groupBy("term")
        .agg(max_disclosure)
        .select("term", "worst.*")
        .dropna()
    )


def term_disclosures(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy(), text: str = "text"
) -> DataFrame:
    """Return each ``term`` near an entity, its maximum ``disclosure`` and that entity's ``kind``.

    Terms are lower-cased runs of letters. Texts are processed in full and every pair is scored.
    A context counts once per distinct text that contains it, so a shared footer raises the scores
    of its words but exact duplicates of a document do not.
    """
    texts = docs.select(text).toDF("text")
    return materialise_result(
        docs.sparkSession, lambda: _score_disclosures(texts, policy), "disclosures"
    )


def _build_replacements(
    disclosures: DataFrame, policy: DisclosurePolicy, taxonomy: DataFrame | None
) -> DataFrame:
    """Return the replacement for each term at or above the generalisation threshold."""
    risky_terms = disclosures.filter(F.col("disclosure") >= policy.generalise_at)
    generalisation = F.concat(F.lit("["), "kind", F.lit("-related]"))
    if taxonomy is not None:
        candidates = taxonomy.select(F.lower("term"), "broader").toDF(
            "narrower", "broader"
        )
        safe_candidates = candidates.join(
            risky_terms, F.lower("broader") == F.col("term"), "left_anti"
        )
        broader_terms = (
            safe_candidates.groupBy("narrower")
            .agg(F.min("broader"))
            .toDF("term", "broader")
        )
        risky_terms = risky_terms.join(broader_terms, "term", "left")
        generalisation = F.coalesce("broader", generalisation)
    replacement = F.when(
        F.col("disclosure") >= policy.remove_at, REDACTION_PLACEHOLDER
    ).otherwise(generalisation)
    return risky_terms.select("term", replacement.alias("replacement"))


def _replacements_by_text(texts: DataFrame, replacements: DataFrame) -> DataFrame:
    """Return a term-to-replacement map for each text with risky terms, keyed by text hash."""
    distinct_terms = F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias(
        "term"
    )
    text_terms = texts.withColumn("digest", F.xxhash64("text")).select(
        "digest", distinct_terms
    )
    matches = join_with_bloom_filter(
        text_terms, materialise(replacements, "replacements"), ["term"]
    )
    entries = F.collect_set(F.struct("term", "replacement"))
    return matches.groupBy("digest").agg(
        F.map_from_entries(entries).alias("replacements")
    )


def _collect_redaction_spans(
    text: Column, replacements: Column, kinds: Sequence[EntityKind]
) -> Column:
    """Return the sorted spans of all entities and of the risky terms they do not cover."""

    def mask_entity_span(span: Column) -> Column:
        mask = F.concat(F.lit("["), span["kind"], F.lit("]"))
        return span.withField("replacement", mask).dropFields("entity")

    def build_term_span(word: Column) -> Column:
        return F.struct(
            word["start"].alias("start"),
            F.lit(len(kinds)).alias("rank"),
            word["end"].alias("end"),
            F.lit(TERM_KIND).alias("kind"),
            replacements[F.lower(word["value"])].alias("replacement"),
        )

    def drop_covered_terms(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda s, i: (s["rank"] < len(kinds)) | (s["end"] > max_ends[i])
        )

    words = find_regex_spans(
        F.when(replacements.isNotNull(), text).otherwise(""), _TERM_PATTERN
    )
    term_spans = F.filter(
        F.transform(words, build_term_span),
        lambda span: span["replacement"].isNotNull(),
    )
    sorted_spans = F.sort_array(
        F.concat(
            F.transform(find_entity_spans(text, kinds), mask_entity_span), term_spans
        )
    )
    filtered_spans = let(
        sorted_spans,
        lambda s: let(running_max_end(s), lambda ends: drop_covered_terms(s, ends)),
    )
    return F.transform(filtered_spans, lambda span: span.dropFields("rank"))


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    taxonomy: DataFrame | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``spans`` and ``sanitised_text`` columns, replacing any of the same name.

    ``spans`` lists (start, end, kind, replacement), sorted by start and then by the order of the
    kinds. Offsets are in code points, with the end exclusive. It includes every entity, even if
    overlapping, and every occurrence of a risky term in any document, with kind ``term``.
    ``taxonomy`` optionally provides (term, broader) rows for generalisation. Broader terms that
    are themselves risky are skipped; if none is available, the replacement names the entity kind.

    Null or empty texts have no spans and are unchanged. Texts are processed in full, duplicate
    rows are each sanitised, and empty input returns no rows.
    """
    replacements = _build_replacements(
        term_disclosures(docs, policy, text), policy, taxonomy
    )
    replacement_maps = materialise_result(
        docs.sparkSession,
        lambda: _replacements_by_text(docs.select(text).toDF("text"), replacements),
        "risky",
    )
    digest_col = unique_column_name(docs, "digest")
    replacements_col = unique_column_name(docs, "stand_ins")
    hashed = docs.withColumn(digest_col, F.xxhash64(text))
    return (
        join_with_bloom_filter(
            hashed,
            replacement_maps.toDF(digest_col, replacements_col),
            [digest_col],
            "left",
        )
        .withColumn(
            "spans",
            _collect_redaction_spans(
                F.col(text), F.col(replacements_col), policy.kinds
            ),
        )
        .withColumn("sanitised_text", replace_spans(F.col(text), F.col("spans")))
        .drop(digest_col, replacements_col)
    )
