"""Pseudonymize personal data with realistic surrogates, using only built-in Spark functions.

Unlike masking, surrogates keep the text natural and preserve entity identity: an entity gets the same
surrogate across all spellings and documents, and different entities get different ones. Surrogates are
generated once per distinct entity, so one mentioned in a third of the corpus costs no more than any other.
"""

import hmac
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from farelake.errors import LakeError
from farelake.llm import entities, lookalikes
from farelake.llm.frames import text_or_empty, unwrap_rows, wrap_rows
from farelake.operators.joins import salted_join
from farelake.workspace import ScratchSpace, materialize, scratch_space

# A surrogate grows by one character each time it hits this many consecutive collisions.
_ATTEMPTS_PER_LENGTH = 4
_MAX_ATTEMPTS = 64


def replace_personal_data(
    docs: DataFrame, key: str, given_names: Sequence[str] = entities.GIVEN_NAMES
) -> DataFrame:
    """Replace the personal data in each ``text`` and add ``n_replaced``, the number of replaced mentions.

    Covers names and the entity kinds in ``entities.IDENTIFIERS``. Each entry of ``given_names`` is a
    space-separated group of names with the same script and gender. A word used in a name is replaced
    throughout that document. Surrogates preserve the format, case and script of the mention.

    Surrogates are deterministic for a given secret ``key`` and corpus. None collides with another of its kind
    or with any detected real value, except that given names, which are few, are permuted among themselves.
    Anyone with access to the key or the job's query plans can test guesses of a surrogate's original value.

    Null texts, empty texts and texts without personal data are unchanged. Texts are scanned in full, in
    near-linear time regardless of how many entities they contain. ``doc_id`` is only used to distribute work
    and may be null or duplicated; duplicate rows get identical results. Each input row yields one output row
    with other columns unchanged, but an existing ``n_replaced`` is overwritten. Empty input gives empty output.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    name_groups = [sorted(set(group.split())) for group in given_names]
    known_names = [name for group in name_groups for name in group]
    if len({name.lower() for name in known_names}) < len(known_names) or any(
        len(group) < 2 for group in name_groups
    ):
        raise ValueError(
            "each given name must be in just one group, and each group needs two"
        )

    row_key = xxhash64("doc_id", text_or_empty())
    with scratch_space(docs.sparkSession) as scratch:
        mention_col = explode(
            entities.extract_mentions(text_or_empty(), known_names)
        ).alias("mention")
        # Computing the row key in the same select as explode would rehash the whole text for every mention.
        mentions = scratch.store(
            docs.select(row_key.alias("row_key"), "text").select("row_key", mention_col)
        )
        resolved = scratch.store(
            _resolve_entities(mentions.select("mention").distinct(), known_names)
        )
        surrogates = _assign_surrogates(
            resolved.select("kind", "identity").distinct(),
            _SurrogateGenerator(key, name_groups),
            scratch,
        )
        replacements = scratch.store(
            resolved.join(surrogates, ["kind", "identity"]).select(
                "mention", _format_surrogate()
            )
        )
        by_row = salted_join(mentions, replacements, ["mention"], "row_key").groupBy(
            "row_key"
        )
        entries = collect_set(struct("mention", "replacement"))
        lookups = materialize(by_row.agg(sort_array(entries).alias("glossary")))
    # The lookups grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    return _apply_replacements(
        wrap_rows(docs, row_key=row_key).join(
            lookups.hint("shuffle_hash"), "row_key", "left"
        )
    )


class _SurrogateGenerator:
    """Generates candidate surrogates for rows of ``kind`` and ``identity``."""

    def __init__(self, key: str, name_groups: Sequence[Sequence[str]]) -> None:
        def compute_hmac(text: str) -> str:
            return hmac.new(key.encode(), text.encode(), "sha256").hexdigest()

        self._secret = compute_hmac("seeds")
        # Build a cyclic permutation of each group: sort by HMAC and map every name to the next one.
        cycles = [
            sorted((name.lower() for name in group), key=compute_hmac)
            for group in name_groups
        ]
        self._names = [name for cycle in cycles for name in cycle]
        self._successors = [name for cycle in cycles for name in cycle[1:] + cycle[:1]]

    def propose(self, pending: DataFrame, attempt: int) -> DataFrame:
        kind = col("kind")
        identity = col("identity")
        seed = col("seed")
        extra_length = attempt // _ATTEMPTS_PER_LENGTH
        # The feminine and masculine forms of a surname share a seed, so their surrogates share a stem.
        seed_input = when(
            kind == "surname", lookalikes.surname_stem(identity)
        ).otherwise(identity)
        seeds = {
            "seed": self._seed(kind, seed_input, lit(str(attempt))),
            "domain_seed": self._seed(
                lit("domain"), substring_index(identity, "@", -1)
            ),
        }
        names, successors = (
            lit(values).cast("array<string>")
            for values in (self._names, self._successors)
        )
        candidates = {
            "email": lookalikes.fake_email(
                identity, seed, col("domain_seed"), extra_length
            ),
            "secret": lookalikes.fake_secret(identity, seed, extra_length),
            "iban": lookalikes.fake_iban(identity, seed, extra_length),
            "ipv6": lookalikes.fake_secret(identity, seed, extra_length),
            "ipv4": lookalikes.fake_ipv4(identity, seed, extra_length),
            "card": lookalikes.fake_card_number(identity, seed, extra_length),
            "ssn": lookalikes.fake_number(identity, seed, extra_length),
            "phone": lookalikes.fake_number(identity, seed, extra_length),
            "given_name": try_element_at(map_from_arrays(names, successors), identity),
            "surname": lookalikes.fake_surname(identity, seed, extra_length),
        }
        return pending.withColumns(seeds).select(
            kind, identity, entities.case_by_kind(kind, candidates).alias("surrogate")
        )

    def reserved(self) -> Column:
        """Return whether a candidate surname collides with a known given name."""
        return (col("kind") == "surname") & col("surrogate").isin(self._names)

    def _seed(self, *parts: Column) -> Column:
        return sha2(concat_ws("\n", lit(self._secret), *parts), 256)


def _resolve_entities(mentions: DataFrame, given_names: Sequence[str]) -> DataFrame:
    """Add each mention's ``kind``, prefix (``lead``), remaining ``value`` and normalized entity ``identity``."""
    mention, kind = col("mention"), col("kind")
    return (
        mentions.withColumn("kind", entities.classify_mention(mention, given_names))
        .withColumn("lead", entities.extract_prefix(mention, kind))
        .withColumn("value", substr(mention, length("lead") + 1))
        .withColumn("identity", entities.normalize_entity(col("value"), kind))
    )


def _assign_surrogates(
    identities: DataFrame, generator: _SurrogateGenerator, scratch: ScratchSpace
) -> DataFrame:
    """Assign each entity a ``surrogate``, retrying candidates that collide with a real or assigned value.

    When entities share a candidate, the smallest ``identity`` keeps it and the others retry.
    """
    pending = scratch.store(identities)
    used_values = pending.filter("kind != 'given_name'").toDF("kind", "surrogate")
    assigned = None
    for attempt in range(_MAX_ATTEMPTS):
        candidates = scratch.store(generator.propose(pending, attempt)).filter(
            ~generator.reserved()
        )
        accepted = candidates.groupBy("kind", "surrogate").agg(
            F.min("identity").alias("identity")
        )
        accepted = scratch.store(
            accepted.join(used_values, ["kind", "surrogate"], "left_anti")
        )
        assigned = accepted if assigned is None else assigned.union(accepted)
        used_values = used_values.union(accepted.select("kind", "surrogate"))
        pending, num_pending = scratch.store_and_count(
            pending.join(accepted, ["kind", "identity"], "left_anti")
        )
        if num_pending == 0:
            return assigned
    raise LakeError(
        f"{num_pending} entities have no surrogate, as nearly all values of their kind are in use"
    )


def _format_surrogate() -> Column:
    """Format the surrogate to match the original mention's prefix and its case or separators."""
    kind = col("kind")
    value = col("value")
    surrogate = col("surrogate")
    formatted = when(
        entities.ignores(kind, "case"), lookalikes.match_case(value, surrogate)
    )
    formatted = formatted.when(
        entities.ignores(kind, "separators"),
        lookalikes.match_separators(value, surrogate),
    )
    return concat("lead", formatted.otherwise(surrogate)).alias("replacement")


def _apply_replacements(df: DataFrame) -> DataFrame:
    """Split each text that has a ``glossary`` on its candidate mentions and replace them in one pass."""
    lookup = col("glossary")
    original = col("row.text").cast("string")
    text = when(lookup.isNotNull(), original)
    df = df.withColumn(
        "found", regexp_extract_all(text, lit(entities.CANDIDATE_PATTERN), 0)
    )
    df = df.withColumn(
        "new", transform("found", lambda mention: _lookup_replacement(mention, lookup))
    )
    substituted = zip_with("new", "found", lambda new, old: coalesce(new, old))
    parts = zip_with(
        split(text, entities.CANDIDATE_PATTERN),
        substituted,
        lambda gap, new: concat_ws("", gap, new),
    )
    num_replaced = array_size(array_compact("new"))
    rewritten = coalesce(array_join(parts, ""), original)
    return unwrap_rows(
        df, text=rewritten, n_replaced=coalesce(num_replaced, lit(0)).cast("long")
    )


def _lookup_replacement(mention: Column, lookup: Column) -> Column:
    """Binary search a sorted array for a mention's replacement, or null if absent. Spark map lookups are linear."""

    def advance_index(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(
            get(lookup, next_index)["mention"] <= mention, next_index
        ).otherwise(index)

    def get_replacement(index: Column) -> Column:
        entry = get(lookup, index)
        return when(entry["mention"] == mention, entry["replacement"])

    bits = sequence(log2(size(lookup)).cast("int"), lit(0))
    return aggregate(bits, lit(0), advance_index, get_replacement)
