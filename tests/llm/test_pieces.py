"""The transducer gives the model's own ids, and the text back."""

import os
import random
import tracemalloc

import pyarrow as pa
import pytest

from clearwell.llm.sentencepiece_fst import Transducer, decode_documents, default_model, encode_batches, encode_documents, read_pieces

TEXTS = ["", " ", "  two  blanks\n", "\n\ntab\tend ", "ﬁ ｘ é 日本", "\x00", "<s> </s> <0x41>", "a" * 60, "=" * 90, "The quick brown fox, unbelievably, jumps."]


@pytest.fixture(scope="module")
def pieces():
    if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")):
        pytest.skip("needs a model in TOKENIZER_DIR")
    return read_pieces(default_model())


def test_ids_equal_those_of_the_model(pieces):
    from sentencepiece import SentencePieceProcessor

    model, ours = SentencePieceProcessor(model_file=default_model()), Transducer(pieces)
    assert [ours.encode(t) for t in TEXTS] == [model.encode(t) for t in TEXTS]


def test_words_solved_together_get_the_ids_of_the_model(pieces):
    from sentencepiece import SentencePieceProcessor

    model, ours, rng = SentencePieceProcessor(model_file=default_model()), Transducer(pieces), random.Random(7)
    # Words made up for the test, so that nearly all are new.
    parts = ["the", "tion", "ou", "é", "x", "ing", "\t", "日", "queen", "aaa", ",", "1", "▁", "\n", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(500)]
    assert ours.encode_texts([*texts, None]).to_pylist() == [*map(model.encode, texts), []]
    assert ours.encode_texts(texts[::-1]).to_pylist() == [*map(model.encode, texts[::-1])]


def test_documents_come_back(spark, pieces):
    rows = spark.createDataFrame([*enumerate(TEXTS), (99, None), (0, "")], "doc_id long, text string")
    encoded = encode_documents(rows, pieces)
    assert encoded.count() == len(TEXTS) + 2 and encoded.where("not exact").count() == 0
    assert {r.doc_id: r.text for r in decode_documents(encoded, pieces).collect()} == dict(enumerate(TEXTS)) | {99: ""}


@pytest.mark.parametrize("kind, rule", [("unigram", "identity"), ("bpe", "nmt_nfkc")])
def test_models_that_would_get_other_ids_are_refused(tmp_path, kind, rule):
    from sentencepiece import SentencePieceTrainer

    SentencePieceTrainer.train(
        sentence_iterator=iter(["the cat sat on the mat", "a dog ran over the hill"] * 20), model_prefix=str(tmp_path / "small"), vocab_size=30,
        hard_vocab_limit=False, model_type=kind, normalization_rule_name=rule, remove_extra_whitespaces=False, minloglevel=2)
    with pytest.raises(ValueError, match="supported"):
        read_pieces(str(tmp_path / "small.model"))


def test_a_large_batch_is_encoded_a_few_documents_at_a_time():
    model = Transducer((("", 0.0), ("▁", -1.0), ("a", -2.0), ("b", -3.0)))
    batch = pa.RecordBatch.from_arrays([pa.array(range(4000)), pa.array(["a b " * 250] * 4000)], ["doc_id", "text"])
    seen = []
    tracemalloc.start()
    for part in encode_batches(model, iter([batch])):
        assert set(part.column("n_pieces").to_pylist()) == {1001} and all(part.column("exact").to_pylist())
        seen += part.column("doc_id").to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == list(range(4000))
    assert peak < 8 << 20
