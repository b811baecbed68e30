"""Tests for n-best segmentation against brute-force enumeration and SentencePiece."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit
from sentencepiece import sentencepiece_model_pb2

from embergrid.llm import pieces
from embergrid.llm.piece_lattice import segment
from embergrid.llm.piece_vocabulary import DEFAULT_MODEL, load_vocabulary
from embergrid.sources.scratch import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def processor():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def get_n_best_segmentations(texts, vocabulary, n_best):
    """Yield each text's n-best segmentations as a list of (score, token IDs) pairs."""
    result = segment(pa.array(texts, pa.string()), vocabulary, n_best)
    for start, stop, score, alternatives in zip(
        result.bounds, result.bounds[1:], *result[2:]
    ):
        paths = [(score, result.ids[start:stop].tolist())]
        for alternative_score, edits in alternatives:
            ids = list(paths[0][1])
            for offset, length, replacement in reversed(edits):
                ids[offset : offset + length] = replacement
            paths.append((alternative_score, ids))
        yield paths


def all_segmentations(text, processor):
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        prefix_ids = [processor.piece_to_id(text[:length])]
        if length == 1 and prefix_ids == [processor.unk_id()]:
            prefix_ids = [
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            ]
        if prefix_ids != [processor.unk_id()]:
            yield from (
                prefix_ids + suffix_ids
                for suffix_ids in all_segmentations(text[length:], processor)
            )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.text("the  rain.é\n𓀀", min_size=1, max_size=11), max_size=5),
    st.integers(1, 9),
)
def test_n_best_matches_brute_force(vocabulary, processor, texts, n_best):
    for text, paths in zip(
        texts, get_n_best_segmentations(texts, vocabulary, n_best), strict=True
    ):
        candidates = all_segmentations(f" {text}".replace(" ", "▁"), processor)
        scores = {tuple(ids): vocabulary.scores[ids].sum() for ids in candidates}
        top_scores = sorted(scores.values(), reverse=True)[:n_best]
        assert [score for score, _ in paths] == pytest.approx(top_scores)
        assert [scores.pop(tuple(ids)) for _, ids in paths] == pytest.approx(top_scores)


def test_n_best_matches_sentencepiece_for_unigram_model(processor, tmp_path):
    # Build a unigram model from the same pieces, with synthetic scores.
    model = sentencepiece_model_pb2.ModelProto.FromString(
        processor.serialized_model_proto()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    rng = random.Random(7)
    for piece in model.pieces:
        piece.score = rng.uniform(-12, -4)
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    unigram_processor = sentencepiece.SentencePieceProcessor(
        model_file=f"{tmp_path}/unigram.model"
    )
    texts = [
        "Cabs  wait at the station's eastern rank, 24 hours a day.",
        "Größenwahn déjà",
    ]
    texts.append(
        "thequickestwaytothestationleadsoverthebridgeandpastthemarketplaceandthecathedral"
    )
    actual = get_n_best_segmentations(
        texts, load_vocabulary(f"{tmp_path}/unigram.model"), 12
    )
    assert [[ids for _, ids in paths] for paths in actual] == [
        unigram_processor.nbest_encode_as_ids(text, 12) for text in texts
    ]


def test_every_segmentation_decodes_to_original_text(spark, vocabulary, processor):
    texts = [*EDGE_CASE_TEXTS, "  two  spaces ", "<s> <0x41> </s>", "same", "same"]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts))).withColumn(
        "ids", lit(0)
    )
    encoded_df = pieces.encode(docs_df, vocabulary, n_best=3, verify=True)
    ranked_df = encoded_df.withColumn("rank", explode(lit([0, 1, 2, 3])))
    segmentations_df = ranked_df.withColumn(
        "ids", pieces.segmentation(col("rank"))
    ).filter("ids IS NOT NULL")
    rows = pieces.decode(segmentations_df, vocabulary, into="decoded").collect()

    assert are_conflicting_columns_preserved(rows) and all(
        row.round_trip for row in rows
    )
    assert sorted(row.doc_id for row in rows if row.rank == 0) == list(
        range(len(texts))
    )
    assert max(row.rank for row in rows) == 2
    assert len({(row.doc_id, *row.ids) for row in rows}) == len(rows)
    for row in rows:
        assert row.decoded == processor.decode(row.ids) == (row.text or "")


def test_decode_skips_control_and_invalid_token_ids(spark, vocabulary, processor):
    word_ids = processor.encode("cab")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    id_lists = [None, [], [1, *word_ids, None, -1, 10**6, 2], [lead_byte_id]]
    ids_df = create_local_dataframe(
        spark, [(ids,) for ids in id_lists], "ids array<int>"
    )
    assert [row.text for row in pieces.decode(ids_df, vocabulary).collect()] == [
        "",
        "",
        "cab",
        "�",
    ]


def test_rejects_model_with_lossy_normalisation(processor, tmp_path):
    model = sentencepiece_model_pb2.ModelProto.FromString(
        processor.serialized_model_proto()
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="normalises"):
        load_vocabulary(f"{tmp_path}/lossy.model")
