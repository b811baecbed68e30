"""I-Match fingerprints with lexicon randomisation (Chowdhury et al., 2002; Kołcz et al., 2004).

Very common terms carry little information, and very rare ones are often noise. The *lexicon*
contains the terms in between. A signature hashes a text's sorted distinct lexicon terms, so it is
unaffected by word order, repetition and edits to other words. To tolerate edits to lexicon terms
too, additional signatures use random subsets of the lexicon. These range from dense to very sparse,
so that for any text length some subsets contain only a few terms and the fraction of matching
signatures degrades gradually.

Implemented entirely with native Spark expressions.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    log,
    lower,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from embergrid.llm.frames import skew_safe_join, null_to_empty
from embergrid.sources.scratch import checkpoint

# IDF is ln(document count / document frequency). The band spans 1 in 7 to 1 in 1,100 documents.
IDF_BAND = (2.0, 7.0)
# Each entry defines one subset, which samples terms with probability 2 ** -entry.
SUBSET_MASK_BITS = (
    1,
    2,
    2,
    *[3] * 4,
    *[4] * 4,
    *[5] * 5,
    *[6] * 5,
    *[7] * 4,
    *[8] * 3,
    9,
    9,
    10,
)
# With fewer lexicon terms than this, signatures of unrelated texts would collide too often.
MIN_TERMS = 4

_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_DELIMITER = ":"


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return each ``term`` within ``idf_band`` (inclusive) and its ``idf`` over all rows.

    A large cluster of exact or near duplicates makes its own terms look common and all others rare.
    To compensate, terms are counted again over the *distinctive* texts, in which more than a third
    of the terms are not too common. A term is excluded only if it is too common in both counts or
    too rare in both.

    Terms are lowercased runs of letters and digits. Null, empty and duplicate texts count as rows.
    Regardless of corpus size, the lexicon size is at most ``exp(idf_band[1])`` times the sum of the
    mean term counts per document and per distinctive document.
    """
    min_idf, max_idf = idf_band
    idf = log(lit(docs.count()) / col("count"))
    common_terms = checkpoint(
        docs.select(explode(_extract_terms("text")).alias("term"))
        .groupBy("term")
        .count()
        .filter((col("term") == "") | (idf < min_idf))
        .agg(collect_list("term"))
    )
    # Two texts that share two thirds of their terms have a Jaccard similarity of 0.5.
    is_distinctive = (
        3 * size(array_except("terms", common_terms.scalar())) > size("terms") - 1
    )
    doc_freqs = checkpoint(
        docs.select(_extract_terms("text").alias("terms"))
        .select("terms", is_distinctive.alias("is_distinctive"))
        # A plain explode would add a filter for empty arrays, which tokenises each text again.
        .select("is_distinctive", explode_outer("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("count"), count_if("is_distinctive").alias("distinctive"))
    )
    # Every text contains the empty sentinel term, so its frequency is the document count.
    n_distinctive = doc_freqs.filter("term = ''").select("distinctive").scalar()
    distinctive_idf = coalesce(
        log(try_divide(n_distinctive, "distinctive")), lit(math.inf)
    )
    in_band = (greatest(idf, distinctive_idf) >= min_idf) & (
        least(idf, distinctive_idf) <= max_idf
    )
    lexicon = doc_freqs.filter((col("term") != "") & in_band)
    return checkpoint(lexicon.select("term", idf.alias("idf")))


def fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    mask_bits: Sequence[int] = SUBSET_MASK_BITS,
    seed: int = 0,
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` of each row, deduplicated on keys and text.

    A fingerprint is the colon-delimited signatures for the full lexicon and each subset. A subset
    with none of the text's terms has an empty signature. For a text with fewer than
    :data:`MIN_TERMS` lexicon terms, such as an empty or null one, the first signature is a hash of
    the full text. Keys may be null, and other columns are ignored. Fingerprints are comparable only
    if they were computed with the same ``lexicon``, ``mask_bits`` and ``seed``.
    """
    # Keep the keys as top-level columns to avoid reshuffling rows already partitioned by a key.
    key_aliases = {f"key_{position}": key for position, key in enumerate(keys)}
    # The empty sentinel term prevents texts with no lexicon terms from being dropped.
    doc_terms = docs.select(
        xxhash64(null_to_empty("text")).alias("whole"),
        *(col(key).alias(alias) for alias, key in key_aliases.items()),
        null_to_empty("text").alias("text"),
    ).select("whole", *key_aliases, explode(_extract_terms("text")).alias("term"))
    term_hashes = lexicon.select("term", F.hash("term", lit(seed)).alias("code"))
    hashes_by_doc = (
        skew_safe_join(doc_terms, term_hashes, ["term"], "left")
        .filter("code IS NOT NULL OR term = ''")
        .groupBy("whole", *key_aliases)
        .agg(sort_array(collect_list("code")).alias("codes"))
    )
    signature = when(size("codes") >= MIN_TERMS, xxhash64("codes")).otherwise(
        col("whole")
    )
    subset_signatures = transform(
        _sample_term_subsets("codes", mask_bits, seed),
        lambda subset: when(size(subset) > 0, F.hex(xxhash64(subset))).otherwise(""),
    )
    fingerprint = concat_ws(_DELIMITER, F.hex(signature), subset_signatures)
    return hashes_by_doc.select(*key_aliases, lower(fingerprint)).toDF(
        *keys, "fingerprint"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of signatures that match, ignoring those empty on both sides."""
    matches = zip_with(
        split(left, _DELIMITER),
        split(right, _DELIMITER),
        lambda x, y: when((x != "") | (y != ""), x == y),
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def _extract_terms(text_col: str) -> Column:
    """Return the distinct terms of a text, plus the empty sentinel term."""
    return array_distinct(
        split(concat(lit(" "), lower(null_to_empty(text_col))), _TERM_SEPARATOR_PATTERN)
    )


def _sample_term_subsets(
    hashes_col: str, mask_bits: Sequence[int], seed: int
) -> Column:
    """For each subset, select the term hashes that equal a random value under a random bitmask."""
    rng = random.Random(seed)
    masks = [
        sum(1 << bit for bit in rng.sample(range(31), n_bits)) for n_bits in mask_bits
    ]
    targets = [rng.getrandbits(31) & mask for mask in masks]
    return zip_with(
        lit(masks).cast("array<int>"),
        lit(targets).cast("array<int>"),
        lambda mask, target: F.filter(
            hashes_col, lambda x: x.bitwiseAND(mask) == target
        ),
    )
