"""Token files, packing and word pieces: exact round trips and library results."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from dockflow.llm import files, packing, piece_transducer, token_records, tokens

RND = random.Random(3)
ODD = ["", "a  b   c", "a \n  b", "x  ", " \n\n x", "it's <|endoftext|> <s> 12 3a, ok!?", "À É ñ\xa0b   ﬁ İstanbul ΑΣ.",
       "Hello.\nWorld foo.\n\nBar", "漢字 ☃☃ ,.", "word " * 3000]
ODD += ["".join(RND.choice("abehtions A. ,\n\t é'1☃ ") for _ in range(RND.randrange(1, 40))) for _ in range(500)]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("encoder, name", [(tokens.WordEncoder, "word_bpe_49k.json"), (tokens.SpacedEncoder, "byte_bpe_50k.json")])
def test_cached_encoders_equal_the_library(encoder, name):
    from tokenizers import Tokenizer
    library, own = Tokenizer.from_file(vocabulary(name)), encoder(vocabulary(name))
    library.encode_special_tokens = True
    for text in ODD:
        assert np.frombuffer(own.encode(text), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_transducer_equals_the_library_and_decodes():
    from sentencepiece import SentencePieceProcessor
    name = vocabulary("piece_bpe_32k.model")
    library, own = SentencePieceProcessor(model_file=name), piece_transducer.PieceTransducer(name)
    for text, ids in zip(ODD, own.encode_texts(ODD)):
        assert ids.tolist() == library.encode(text), text
        assert own.decode(ids) == text


@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc"])
@pytest.mark.parametrize("merges", [True, False])
def test_transducer_compiles_rewriting_rules_and_costs(scratch, rules, merges):
    """Usual models rewrite characters and drop extra spaces; others choose
    pieces by cost."""
    from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2 as proto
    model, written = proto.ModelProto(), proto.ModelProto()
    with open(vocabulary("piece_bpe_32k.model"), "rb") as f:
        model.ParseFromString(f.read())
    written.ParseFromString(SentencePieceNormalizer(rule_name=rules).serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = written.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True
    if not merges:
        model.trainer_spec.model_type = 1
        for i, piece in enumerate(model.pieces):  # made-up costs without ties
            piece.score = -8 - 6 * ((i * 2654435761) % 2**32) / 2**32
    name = f"{scratch}/{rules}-{merges}.model"
    with open(name, "wb") as f:
        f.write(model.SerializeToString())
    library, own = SentencePieceProcessor(model_file=name), piece_transducer.PieceTransducer(name)
    texts = [*ODD, "  ｶﾞ ﬁ A\u0300  x\t\n y ① ", "각 각", "\u3000", "e\u0301\u0301"]
    for text, ids in zip(texts, own.encode_texts(texts)):
        assert ids.tolist() == library.encode(text), text


def test_records_round_trip_in_id_order(spark, scratch):
    rows = [(7 * i % 101, t) for i, t in enumerate(ODD[:100])] + [(200, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    name = vocabulary("word_bpe_49k.json")
    index = token_records.write_sequences(docs, scratch, name, end_id=1, partitions=5)
    found = token_records.read_sequences(index).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted(r[0] for r in rows)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    at = index.where("doc_id = 200").first()
    system, path = files.locate(at.file)
    with system.open_input_file(path) as stream:
        stream.seek(at.byte_offset)
        record = stream.read(at.byte_size)
    assert record[-6:-4] == b"\x01\x00"
    import io
    assert len(list(token_records.read_frames(io.BytesIO(record)))) == 1
    damaged = record[:-5] + b"\x07" + record[-4:]  # deliberately corrupted for the test
    with pytest.raises(ValueError):
        list(token_records.read_frames(io.BytesIO(damaged)))


def test_fullest_combination_matches_all_subsets():
    for _ in range(200):
        lengths = [RND.randrange(1, 30) for _ in range(RND.randrange(1, 9))]
        room = RND.randrange(1, 80)
        sums = {0}
        for x in lengths:
            sums |= {s + x for s in sums if s + x <= room}
        counts = {x: lengths.count(x) for x in lengths}
        chosen = packing.fullest(counts, room)
        assert sum(chosen) == max(sums) and all(chosen.count(x) <= counts[x] for x in chosen)


def test_packing_has_no_gaps_and_loses_nothing(spark):
    rows = [(i, None if i == 3 else " word" * RND.randrange(0, 700)) for i in range(300)] + [(1, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.token_pieces(docs, vocabulary("byte_bpe_50k.json"), end_id=0, capacity=256)
    packed = packing.pack(pieces, capacity=256).collect()
    assert len(packed) == pieces.count()
    places = defaultdict(list)
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
    for spots in places.values():
        spots.sort()
        assert [o for o, _ in spots] == np.cumsum([0] + [n for _, n in spots])[:-1].tolist()
        assert sum(n for _, n in spots) <= 256
    assert len(places) <= sum(r.length for r in packed) / 256 * 1.02 + 1
    assert packing.pack(pieces.limit(0), capacity=256).count() == 0


def test_cut_covers_every_token():
    assert packing.cut(5, 4) == [(0, 1), (1, 4)] and packing.cut(8, 4) == [(0, 4), (4, 4)] and packing.cut(3, 4) == [(0, 3)]
