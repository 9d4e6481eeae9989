import pyarrow as pa

from voltline.llm.common import text_buffers
from voltline.llm.decontaminate import benchmark_matches
from voltline.llm.hashing import NOT_SPACE, word_codes, words
from voltline.llm.substring_dedup import remove_repeated_words


def regular(letters: str, doublings: int = 10) -> str:
    """A word whose second half is always the first with both letters swapped."""
    word, other = letters
    for _ in range(doublings):
        word, other = word + other, other + word
    return word


def test_regular_words_differ(spark):
    one, two = regular("ab"), regular("ba")
    data, offsets = text_buffers(pa.array([f"{one} {two} {one}"]))
    starts, ends, _ = words(data, offsets, NOT_SPACE)
    codes = word_codes(data, starts, ends)
    assert codes[0] == codes[2] != codes[1]
    plain = [f"w{i}" for i in range(34)]
    docs = spark.createDataFrame([(1, " ".join([*plain, one])), (2, " ".join([*plain, two]))],
                                 "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_words(docs).collect()] == [0, 0]
    items = spark.createDataFrame([("a", " ".join([*plain[-9:], one]))], "item_id string, text string")
    assert {r.id: len(r.hits) for r in benchmark_matches(docs, items).collect()} == {1: 10, 2: 0}
