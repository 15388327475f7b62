import numpy as np

from attrition.llm.hashing import word_hashes


def alternating(n):
    """A string of 2**n letters and its mirror image, which weighted sums modulo 2**64 confuse."""
    a, b = b"a", b"b"
    for _ in range(n):
        a, b = a + b, b + a
    return a, b


def test_long_words_have_hashes_of_their_own():
    words = [w for n in range(6, 14) for w in alternating(n)]
    hashes, first = word_hashes(words)
    assert len(np.unique(hashes)) == len(words) and first.tolist() == list(range(len(words) + 1))
    again, _ = word_hashes([b"x " + b" ".join(w.upper() for w in reversed(words))])
    assert again[:0:-1].tolist() == hashes.tolist()
