"""Test the token-counting automaton against greedy matching and a library WordPiece tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values
from wardlight.llm.queries import get_tokenizer_path
from wardlight.llm.token_counts import (
    _WORD,
    COUNT_COLUMNS,
    PieceAutomaton,
    count_tokens,
    read_word_pieces,
)

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=4)
)


def greedy_count(word, vocabulary):
    start = piece_count = 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = range(min(len(word), start + 30), start, -1)
        start = next(
            (end for end in ends if prefix + word[start:end] in vocabulary), None
        )
        if start is None:
            return None
        piece_count += 1
    return piece_count


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.sets(PIECES, max_size=40), st.lists(st.text("abc", max_size=12), min_size=10))
def test_automaton_counts_match_greedy_tokenization(vocabulary, words):
    automaton = PieceAutomaton(vocabulary)
    assert list(map(automaton.count, words)) == [
        greedy_count(word, vocabulary) for word in words
    ]


def test_token_counts_match_hand_computed_values(spark):
    vocabulary = ["a", "abcdx", "##b", "##c", "##cdy", "##dz", ","]
    docs = make_documents_df(spark, enumerate(["abcdz", "abcdx,a", "abcd ab", None]))
    expected = [(0, 1, 4, 0), (1, 3, 3, 0), (2, 2, 3, 1), (3, 0, 0, 0)]
    assert values(count_tokens(docs, vocabulary), "doc_id", *COUNT_COLUMNS) == expected
    assert count_tokens(make_documents_df(spark, []), vocabulary).collect() == []


def test_pretrained_vocabulary_on_edge_case_rows(spark):
    vocabulary = set(read_word_pieces(get_tokenizer_path("piece_bpe_32k.model")))

    def reference_counts(text):
        words = _WORD.findall(text or "")
        piece_counts = [greedy_count(word, vocabulary) for word in words]
        return (
            len(words),
            sum(count or 1 for count in piece_counts),
            piece_counts.count(None),
        )

    result_df = count_tokens(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)), vocabulary
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(result_df.select("doc_id", *COUNT_COLUMNS).collect(), expected)

    piece_to_id = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(models.WordPiece(piece_to_id))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    assert reference_counts(prose(1, 3000))[1] == len(tokenizer.encode(prose(1, 3000)))
