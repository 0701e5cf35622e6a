"""The toxicity lexicon, on texts of words made up for the test."""

from clearwell.llm.texts import logistic
from clearwell.llm.toxicity import features, fold, train


def test_words_that_clean_texts_also_use_now_and_then():
    """Each of two languages has its own toxic word; a few clean texts quote one of them."""
    toxic = [f"ka lo grubbik mi {i}" for i in range(40)] + [f"sen tor vlassen pel {i}" for i in range(20)]
    clean = [f"ka lo mi ru te {i}" for i in range(400)] + [f"sen tor pel dor {i}" for i in range(200)]
    clean += [f"sen tor vlassen pel dor {i}" for i in range(4)]
    lexicon, curve = train(toxic, clean)
    assert {word for word, _, _ in lexicon} >= {fold("grubbik"), fold("vlassen")}
    assert all(logistic(curve, features(t, lexicon)) >= 0.5 for t in toxic)
    assert not any(logistic(curve, features(t, lexicon)) >= 0.5 for t in clean[:600])
    assert logistic(curve, features(None, lexicon)) < 0.5
