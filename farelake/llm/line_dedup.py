"""Remove blocks of lines that also occur in an earlier document by aligning overlapping documents.

1. Each document is reduced to a fingerprint of line hashes. Each line also yields anchors: its own hash or,
   if it is too short to be meaningful, the hashes of the shortest sufficiently long runs of lines that start
   and end at it. Every line of a common block is therefore covered by an anchor present in both documents.
2. A rare anchor pairs the first document containing it with each later one, so the pair count is linear in the
   lines rather than quadratic in the duplicates. The two fingerprints are aligned with patience diff.
3. A frequent anchor is boilerplate: it does not indicate which documents overlap, and would replicate one
   fingerprint to every document containing it. Its lines already form a common block and need no alignment.
4. Alignment preserves order and matches each line once, so it misses moved or repeated blocks. The lines of a
   rare anchor are still known to occur in the first document, so any that remain are also removed directly.

Texts are read twice and shuffled once; all other steps shuffle only hashes.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from farelake.llm.frames import (
    doc_id,
    add_package_to_worker_path,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from farelake.llm.patience import common_blocks
from farelake.operators.joins import salted_join
from farelake.workspace import materialize, scratch_space

_ANCHOR_TYPE = pa.struct({"anchor": pa.int64(), "start": pa.int32(), "end": pa.int32()})
_FINGERPRINT_TYPE = pa.struct(
    {
        "lines": pa.list_(pa.int64()),
        "widths": pa.list_(pa.int32()),
        "anchors": pa.list_(_ANCHOR_TYPE),
    }
)


def remove_common_blocks(
    docs: DataFrame, min_block_bytes: int = 20, rare_holders: int = 100
) -> DataFrame:
    """Remove from each ``text`` the blocks of lines that it shares with a document with a smaller ``doc_id``.

    Adds or overwrites ``n_lines_removed``. Lines are split on line feeds, stripped of surrounding whitespace and
    compared by 64-bit hash. Blank lines are neither compared nor counted, and are kept or removed with the
    preceding line. A block must have at least ``min_block_bytes`` bytes. An anchor is rare if it occurs at most
    ``rare_holders`` times; this affects the cost but not the result. Comparisons use the original texts, so the
    first document containing a block keeps it, and an exact duplicate becomes empty. Every occurrence of the
    block in a later document is removed, regardless of position.

    Null and empty texts are unchanged. Rows with a null id are not compared, and rows with the same id are not
    compared with each other, so duplicate rows get identical results. Texts are aligned in full, at a cost per
    pair that scales with their line counts. Each input row produces one output row with its other columns
    unchanged; empty input returns no rows.
    """
    add_package_to_worker_path(docs.sparkSession)
    with scratch_space(docs.sparkSession) as scratch:
        fingerprints = scratch.store(_fingerprint_documents(docs, min_block_bytes))
        anchors = fingerprints.select("doc", inline("anchors"))
        anchor_stats = anchors.groupBy("anchor").agg(
            F.min("doc").alias("earlier"), F.count("*").alias("holders")
        )
        shared_anchors = salted_join(
            anchors, scratch.store(anchor_stats.where("holders > 1")), ["anchor"], "doc"
        )
        duplicates = scratch.store(
            shared_anchors.where("doc.id > earlier.id").drop("anchor")
        )

        is_rare = col("holders") <= rare_holders
        aligned_lines = _aligned_lines(
            duplicates.where(is_rare).select("doc", "earlier").distinct(),
            fingerprints,
            min_block_bytes,
        )
        anchor_lines = duplicates.select(
            "doc", explode(sequence("start", col("end") - 1))
        )
        deletions = materialize(
            aligned_lines.union(anchor_lines)
            .groupBy("doc")
            .agg(collect_set("line").alias("doomed"))
        )

    @arrow_udf("binary")
    def delete_lines(texts: pa.Array, line_indices: pa.Array) -> pa.Array:
        rows = zip(texts, line_indices.to_pylist())
        return pa.array(
            [
                indices and _remove_lines(text.as_py(), set(indices))
                for text, indices in rows
            ],
            texts.type,
        )

    # Deletions grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    joined = wrap_rows(docs, doc=_document_key()).join(
        deletions.hint("shuffle_hash"), "doc", "left"
    )
    has_deletions = col("doomed").isNotNull()
    text = col("row.text").cast("string")
    deduped_text = delete_lines(
        when(has_deletions, text.cast("binary")), "doomed"
    ).cast("string")
    removed_count = when(has_deletions, size("doomed")).otherwise(0).cast("long")
    return unwrap_rows(
        joined, text=coalesce(deduped_text, text), n_lines_removed=removed_count
    )


def _document_key() -> Column:
    """Return a composite key that sorts by id first and distinguishes different texts with the same id."""
    return struct(doc_id().alias("id"), F.hash(text_or_empty()).alias("version"))


def _fingerprint_documents(docs: DataFrame, min_block_bytes: int) -> DataFrame:
    @arrow_udf(from_arrow_type(_FINGERPRINT_TYPE))
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint_text(text.as_py(), min_block_bytes) for text in texts],
            _FINGERPRINT_TYPE,
        )

    fingerprints = docs.where(doc_id().isNotNull()).select(
        _document_key().alias("doc"),
        compute_fingerprints(text_or_empty().cast("binary")).alias("outline"),
    )
    return fingerprints.select("doc", "outline.*").dropDuplicates(["doc"])


def _aligned_lines(
    pairs: DataFrame, fingerprints: DataFrame, min_block_bytes: int
) -> DataFrame:
    """Return each ``line`` of ``doc`` in a block of at least ``min_block_bytes`` shared with ``earlier``."""

    def find_duplicate_lines(
        lines: list[int], lengths: list[int], earlier_lines: list[int]
    ) -> list[int]:
        blocks = common_blocks(lines, earlier_lines)
        return [
            line
            for block in blocks
            if sum(lengths[block.start : block.stop]) >= min_block_bytes
            for line in block
        ]

    @arrow_udf("array<int>")
    def align(lines: pa.Array, lengths: pa.Array, earlier_lines: pa.Array) -> pa.Array:
        rows = zip(
            *(column.to_numpy(False) for column in (lines, lengths, earlier_lines))
        )
        return pa.array(
            [
                find_duplicate_lines(*(values.tolist() for values in row))
                for row in rows
            ],
            pa.list_(pa.int32()),
        )

    earlier_docs = fingerprints.select(
        col("doc").alias("earlier"), col("lines").alias("earlier_lines")
    )
    joined = salted_join(pairs, earlier_docs, ["earlier"], "doc").join(
        fingerprints, "doc"
    )
    return joined.select(
        "doc", explode(align("lines", "widths", "earlier_lines")).alias("line")
    )


def _fingerprint_text(
    text: bytes, min_block_bytes: int
) -> tuple[list[int], list[int], list[tuple[int, int, int]]]:
    lines = [stripped for line in text.split(b"\n") if (stripped := line.strip())]
    lengths = [len(line) for line in lines]
    offsets = [0, *accumulate(lengths)]
    runs = {
        (start, bisect_left(offsets, offsets[start] + min_block_bytes, start + 1))
        for start in range(len(lines))
    }
    # Forward runs from short lines at the end of a block extend past it, so also add a backward run for each line.
    runs |= {
        (bisect_right(offsets, offsets[end] - min_block_bytes, hi=end) - 1, end)
        for end in range(1, len(offsets))
    }
    valid_runs = ((start, end) for start, end in runs if 0 <= start < end <= len(lines))
    anchors = [
        (_hash(b"\n".join(lines[start:end])), start, end) for start, end in valid_runs
    ]
    return [_hash(line) for line in lines], lengths, anchors


def _hash(content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(content) - 2**63


def _remove_lines(text: bytes, line_indices: set[int]) -> bytes:
    """Remove the lines at ``line_indices``, which count only non-blank lines.

    Blank lines are removed with the preceding non-blank line, or with the first one if they start the text.
    """
    lines = text.split(b"\n")
    nonblank_counts = accumulate(int(bool(line.strip())) for line in lines)
    return b"\n".join(
        line
        for line, count in zip(lines, nonblank_counts)
        if max(count - 1, 0) not in line_indices
    )
