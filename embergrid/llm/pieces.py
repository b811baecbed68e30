"""Encodes texts as SentencePiece ids with n-best segmentations, and decodes ids back to text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, get, lit, reverse, size, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from embergrid.llm.batches import counts_to_offsets, list_array, sliced_udf
from embergrid.llm.piece_lattice import segment
from embergrid.llm.piece_vocabulary import Vocabulary

N_BEST = 4

_ALTERNATIVES_SCHEMA = "array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>"
# Larger slices have a lower proportion of previously unseen words.
_SLICE_BYTES = 2**21


def encode(
    docs: DataFrame, vocabulary: Vocabulary, n_best: int = N_BEST, verify: bool = False
) -> DataFrame:
    """Adds the ``ids`` and log probability ``score`` of each text's best segmentation.

    ``alternatives`` holds up to ``n_best - 1`` other segmentations of the whole text, best first.
    They differ in only a few pieces, so they are stored as edits that :func:`segmentation` applies.
    Tie-breaking depends only on the text. A null or empty text has no ids, a score of 0 and no
    alternatives. Out-of-vocabulary characters use byte fallback, so encoding is lossless.
    With ``verify``, the same pass decodes the ids and records whether they match in ``round_trip``.
    """
    if n_best < 1:
        raise ValueError(f"n_best must be at least 1, not {n_best}")
    schema = f"ids array<int>, score double, alternatives {_ALTERNATIVES_SCHEMA}, round_trip boolean"
    result_type = to_arrow_type(DataType.fromDDL(schema))

    def encode_pieces(texts: pa.Array) -> pa.Array:
        segmented = segment(texts, vocabulary, n_best)
        ids = list_array(segmented.ids, segmented.bounds)
        alternatives = pa.array(
            segmented.alternatives, result_type["alternatives"].type
        )
        if verify:
            round_trip = pc.equal(_decode_ids(ids, vocabulary), texts.fill_null(""))
        else:
            round_trip = pa.nulls(len(texts), pa.bool_())
        columns = [ids, segmented.scores, alternatives, round_trip]
        return pa.StructArray.from_arrays(columns, result_type.names)

    encoded = sliced_udf(encode_pieces, schema, _SLICE_BYTES)("text")
    output_columns = [
        name for name in result_type.names if verify or name != "round_trip"
    ]
    return docs.withColumns({name: encoded[name] for name in output_columns})


def segmentation(rank: Column | int) -> Column:
    """Returns the ids of the :func:`encode` segmentation at ``rank`` (0 is best), or null if absent."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    edits = get("alternatives", lit(rank) - 1)["edits"]
    return when(lit(rank) == 0, col("ids")).otherwise(
        aggregate(reverse(edits), col("ids"), apply_edit)
    )


def decode(df: DataFrame, vocabulary: Vocabulary, into: str = "text") -> DataFrame:
    """Decodes each row's ``ids`` to text in the ``into`` column. A null array gives an empty string.

    Null, unknown and control ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(id_lists, vocabulary)

    return df.withColumn(into, sliced_udf(decode_pieces, "string")("ids"))


def _decode_ids(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten()
    in_vocabulary = pc.and_(
        pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.surfaces))
    )
    piece_bytes = vocabulary.surfaces.take(
        pc.if_else(in_vocabulary, ids, None)
    ).fill_null(b"")
    offsets = counts_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    text_bytes = pc.binary_join(list_array(piece_bytes, offsets), b"").to_pylist()
    texts = [
        text.removeprefix(vocabulary.prefix).decode(errors="replace")
        for text in text_bytes
    ]
    return pa.array(texts, pa.string())
