"""Find personal data, and the ordinary words that would still give it away once it is masked.

The protected entities are the e-mail addresses, IP addresses, card numbers and phone numbers in the corpus. Learning
that a document is about entity c is worth IC(c) = -log p(c). Seeing a term t in it discloses
PMI(c, t) = log p(c | t) / p(c) of that, with the probabilities counted over all documents. A term that discloses too
large a share is generalised, or removed if even its generalisation does (Sánchez and Batet, "C-sanitized", 2016).

Every entity is scored against every term of its texts, even if only one text holds it. A term in the line of an
identifier is taken at its counts. One further off may be there by chance, so its p(c | t) is smoothed.

Only DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.llm.corpus import (
    Materializer,
    materialize,
    make_unique_column_name,
    text_or_empty,
    working_tables,
)
from gradecast.llm.expressions import (
    let,
    find_match_spans,
    empty_spans,
    replace_spans,
    sorted_contains,
    exclude_overlapping_spans,
    span_placeholder,
)

GENERALISED, REMOVED = "generalised", "removed"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    values = F.transform(
        F.reverse(F.regexp_extract_all(match, F.lit("[0-9]"), 0)), luhn_value
    )
    return F.length(_extract_digits(match)).between(16, 19) & (
        F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


# For each kind of identifier: a cheap prefilter regex, the full pattern, and a validator for its matches.
# The lookbehinds and possessive quantifiers do not affect what matches. They keep a long run of letters or digits from
# taking quadratic time or overflowing the stack.
IDENTIFIER_RULES: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
    ),
    "ip": (
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: match.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    "card": ("[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(8, 15),
    ),
}


def initial_letters(term: Column) -> Column:
    """Truncate a term to a two-character prefix, e.g. 'zbigniew' to 'zb*'. This is the default generalisation."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    # A term is risky if it discloses at least this fraction of an entity's information content.
    max_disclosure: float = 0.9
    # Pseudo-count of documents with the term but not the entity. Applies only if the term never shares a line with an
    # identifier in the entity's texts.
    smoothing: float = 1.0
    # Maps a lowercase term to a broader value, which must not itself be a valid term.
    generalise: Callable[[Column], Column] = initial_letters


def find_identifier_spans(text: Column) -> Column:
    """Return the identifier spans in a non-null text, ordered by kind and position. Invalid matches are dropped."""

    def find_rule_spans(
        kind: str, prefilter: str, pattern: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        spans = find_match_spans(
            text, pattern, lambda match: F.when(is_valid(match), kind)
        )
        return F.when(text.rlike(prefilter), spans).otherwise(empty_spans())

    return F.concat(
        *(find_rule_spans(kind, *rule) for kind, rule in IDENTIFIER_RULES.items())
    )


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add ``identifiers`` and ``revealing_terms`` (arrays of spans), and the ``sanitised_text`` with both replaced.

    A document is sanitised against the entities it contains, so one without any is left unchanged and is never
    shuffled. The kind of a revealing term is 'generalised' or 'removed'. Duplicate rows each count as a document and
    get the same result; ids are ignored. An entity that appears in every document has no information to disclose.
    """
    text = text_or_empty()
    may_contain_pii = text.rlike("[0-9@]")
    candidates = docs.filter(may_contain_pii)
    with working_tables(docs.sparkSession, "disclosure") as store:
        risky_terms = materialize(
            _find_risky_terms(
                docs.select(text.alias("text")),
                candidates.select("text"),
                policy,
                store,
            ),
            "terms",
        )
    risky_col = make_unique_column_name(docs, "_risky")
    join_condition = F.xxhash64(text) == F.col(risky_col)["text_hash"]
    joined = candidates.join(
        risky_terms.select(F.struct("*").alias(risky_col)), join_condition, "left"
    )

    def get_replacement(span: Column, term: Column) -> Column:
        return F.when(
            span["kind"] == GENERALISED, policy.generalise(F.lower(term))
        ).otherwise(span_placeholder(span))

    sanitised = (
        joined.withColumn("identifiers", find_identifier_spans(text))
        .withColumn(
            "revealing_terms",
            _find_term_spans(
                text, F.col(risky_col)["terms"], F.col("identifiers"), policy
            ),
        )
        .withColumn(
            "sanitised_text",
            replace_spans(
                text, F.concat("identifiers", "revealing_terms"), get_replacement
            ),
        )
    )
    unchanged = docs.filter(~may_contain_pii).withColumns(
        {
            "identifiers": empty_spans(),
            "revealing_terms": empty_spans(),
            "sanitised_text": text,
        }
    )
    return sanitised.drop(risky_col).union(unchanged)


def _find_term_spans(
    text: Column, risky_terms: Column, identifiers: Column, policy: DisclosurePolicy
) -> Column:
    """Return the spans of ``risky_terms`` that do not overlap an identifier, ordered by kind and position."""

    def choose_action(term: Column) -> Column:
        is_still_risky = sorted_contains(risky_terms, policy.generalise(term))
        return F.when(
            sorted_contains(risky_terms, term),
            F.when(is_still_risky, REMOVED).otherwise(GENERALISED),
        )

    spans = find_match_spans(
        text, _TERM_PATTERN, lambda match: choose_action(F.lower(match))
    )
    return F.when(
        risky_terms.isNotNull(),
        F.sort_array(exclude_overlapping_spans(spans, identifiers)),
    ).otherwise(empty_spans())


def _extract_entity_hashes(text: Column) -> Column:
    """Return a hash of each distinct identifier in a text, ignoring case and digit grouping."""

    def hash_matches(
        kind: str, prefilter: str, pattern: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        normalise = _extract_digits if kind in ("card", "phone") else F.lower
        matches = F.filter(F.regexp_extract_all(text, F.lit(pattern), 0), is_valid)
        hashes = F.transform(
            matches, lambda match: F.xxhash64(F.lit(kind), normalise(match))
        )
        return F.when(text.rlike(prefilter), hashes).otherwise(F.array())

    return F.array_distinct(
        F.concat(
            *(hash_matches(kind, *rule) for kind, rule in IDENTIFIER_RULES.items())
        )
    )


def _extract_terms(text: Column, policy: DisclosurePolicy) -> Column:
    """Return the distinct lowercase terms of a text and their distinct generalisations."""
    raw_terms = F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0))
    return let(
        F.transform(raw_terms, lambda term: F.lower(term)),
        lambda terms: F.array_union(
            terms, F.transform(terms, lambda term: policy.generalise(term))
        ),
    )


def _extract_terms_with_proximity(text: Column, policy: DisclosurePolicy) -> Column:
    """Return ``_extract_terms`` as (term, is_beside) structs, flagging terms that share a line with an identifier."""
    identifier_lines = F.filter(
        F.split(text, "\n"), lambda line: F.size(_extract_entity_hashes(line)) > 0
    )

    def flag_terms(terms: Column, is_same_line: bool) -> Column:
        return F.transform(
            terms,
            lambda term: F.struct(
                term.alias("term"), F.lit(is_same_line).alias("is_beside")
            ),
        )

    return let(
        _extract_terms(F.array_join(identifier_lines, "\n"), policy),
        lambda line_terms: F.concat(
            flag_terms(line_terms, True),
            flag_terms(F.array_except(_extract_terms(text, policy), line_terms), False),
        ),
    )


def _find_risky_terms(
    texts: DataFrame,
    candidates: DataFrame,
    policy: DisclosurePolicy,
    store: Materializer,
) -> DataFrame:
    """Return (text_hash, terms): the sorted terms and generalisations that disclose one of a text's entities."""
    cooccurrences = store(_find_cooccurrences(candidates, policy, store))
    risky_pairs = store(_find_risky_pairs(texts, cooccurrences, policy, store))
    risky_cooccurrences = cooccurrences.join(
        risky_pairs, ["entity", "term"], "left_semi"
    )
    return risky_cooccurrences.groupBy("text_hash").agg(
        F.sort_array(F.collect_set("term")).alias("terms")
    )


def _find_cooccurrences(
    candidates: DataFrame, policy: DisclosurePolicy, store: Materializer
) -> DataFrame:
    """Return (text_hash, copies, entity, n_entity, term, is_beside) for each entity and term in the same text."""
    entity_index = store(_build_entity_text_index(candidates, store))
    texts_with_entities = (
        candidates.withColumn("text_hash", F.xxhash64("text"))
        .dropDuplicates(["text_hash"])
        .join(entity_index, "text_hash", "left_semi")
    )
    terms = texts_with_entities.select(
        "text_hash", F.inline(_extract_terms_with_proximity(F.col("text"), policy))
    )
    return terms.join(entity_index, "text_hash")


def _build_entity_text_index(candidates: DataFrame, store: Materializer) -> DataFrame:
    """Build an inverted index from entities to texts, as (entity, text_hash, copies, n_entity).

    Entities that appear in exactly the same texts have identical co-occurrence counts, so only one representative is
    kept. This avoids a cross product of entities and terms for documents such as contact directories.
    """
    entity = F.explode(_extract_entity_hashes(F.col("text"))).alias("entity")
    text_entities = candidates.withColumn("text_hash", F.xxhash64("text")).select(
        "text_hash", entity
    )
    mentions = store(
        text_entities.groupBy("entity", "text_hash").agg(F.count("*").alias("copies"))
    )
    representatives = (
        mentions.groupBy("entity")
        .agg(F.sum("copies").alias("n_entity"), F.bit_xor("text_hash").alias("texts"))
        .groupBy("texts", "n_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return mentions.join(store(representatives.drop("texts")), "entity")


def _find_risky_pairs(
    texts: DataFrame,
    cooccurrences: DataFrame,
    policy: DisclosurePolicy,
    store: Materializer,
) -> DataFrame:
    """Return (entity, term) pairs whose PMI is at least ``max_disclosure`` times the entity's information content."""
    pair_counts = cooccurrences.groupBy("entity", "n_entity", "term").agg(
        F.sum("copies").alias("n_both"), F.bool_or("is_beside").alias("is_beside")
    )
    all_terms = texts.select(
        F.explode(_extract_terms(F.col("text"), policy)).alias("term")
    )
    doc_frequencies = all_terms.groupBy("term").agg(F.count("*").alias("n_term"))
    information_content = F.log(F.lit(texts.count()) / F.col("n_entity"))
    pseudo_count = F.when(F.col("is_beside"), 0.0).otherwise(policy.smoothing)
    pmi = information_content + F.log(
        F.col("n_both") / (F.col("n_term") + pseudo_count)
    )
    is_risky = (information_content > 0) & (
        pmi >= policy.max_disclosure * information_content
    )
    pair_stats = store(pair_counts).join(store(doc_frequencies), "term")
    return pair_stats.filter(is_risky).select("entity", "term")
