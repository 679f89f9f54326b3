"""Numbers of words and what counts as a letter.  All texts are made up."""

import pytest

from vitalspark.llm import language, words


def folded(length: int, letters: bytes) -> bytes:
    """The Thue-Morse sequence, on which sums of powers collide."""
    return bytes(letters[i.bit_count() & 1] for i in range(length))


@pytest.mark.parametrize("with_space", [True, False])
def test_long_words_that_differ_get_their_own_numbers(with_space):
    texts = [folded(length, letters) for length in (16, 32, 64, 1024, 4096) for letters in (b"ab", b"ba")]
    numbers = words.cut(texts, with_space).numbers
    assert len(set(numbers.tolist())) == len(texts)
    assert words.cut([b"x " + texts[-1]], False).numbers[1] == words.cut(texts, False).numbers[-1]


def test_number_signs_are_no_letters():
    models = language.compressors((("en", b"the cat and the dog"), ("fr", b"le chat et le chien")))
    assert [language.identify(text, models)[0] for text in ("\u00bd \u00b2 3", "", None)] == ["und"] * 3
    assert language.identify("the dog and the cat", models)[0] == "en"
