import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexitally.functions.tokens import (
    SIGN_INCLUDED_RULES,
    SIGN_EXCLUDED_RULES,
    TokenRules,
)
from lexitally.operators.corpus import pairs, tokens
from tests import brute_force
from tests.brute_force import as_dict, rows

FRAGMENTS = st.sampled_from(
    [
        "abc",
        "XYZ",
        "12",
        "345",
        ".",
        "-",
        " ",
        " ",
        "_",
        "é",
        "İ",
        "\N{KELVIN SIGN}",
        "📖",
    ]
)
LINES = st.lists(
    st.none() | st.lists(FRAGMENTS, max_size=40).map("".join), min_size=30, max_size=60
)


def collect_tokens(lines_df, rules):
    return [
        row[0]
        for row in lines_df.orderBy("line_no").select(rules.tokens("line")).collect()
    ]


def test_tokenization_edge_cases(corpus):
    expected = {
        "During 2011, the CENSUS counted people.": "during 2011 census counted",
        "In 1950. Proportion rose": "1950. proportion",
        "well-known ------ ....": "well-known ------ ....",
        f"abcde abcdef {'a' * 24} {'b' * 25}": f"abcdef {'a' * 24}",
        "123 1234 1234567890123456 12345678901234567": "1234 1234567890123456",
        "1990-1995 covid19 1,000,000 --1234": "",
        "formula_12 schön République": "formula publique",
        "192.168.0.1": "192.168.0.1",
        "İSTANBUL": "stanbul",
        "": "",
    }
    assert collect_tokens(corpus(*expected), SIGN_INCLUDED_RULES) == [
        text.split() for text in expected.values()
    ]


def test_number_rules_differ_only_in_whether_sign_counts_toward_length(corpus):
    lines_df = corpus("-123 -1234 -1234567890123456")
    assert collect_tokens(lines_df, SIGN_INCLUDED_RULES) == [["-123", "-1234"]]
    assert collect_tokens(lines_df, SIGN_EXCLUDED_RULES) == [
        ["-1234", "-1234567890123456"]
    ]


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(lines=LINES, sign_in_length=st.booleans())
def test_typed_tokens_match_brute_force(corpus, lines, sign_in_length):
    expected = [
        (1, line_no, pos, token, "WORD" if brute_force.is_word(token) else "NUMBER")
        for line_no, line in enumerate(lines, 1)
        for pos, token in enumerate(brute_force.tokens(line, sign_in_length))
    ]
    assert (
        rows(
            tokens.typed_tokens(
                corpus(*lines), TokenRules(sign_in_length=sign_in_length)
            )
        )
        == expected
    )


def test_custom_token_lengths(corpus):
    rules = TokenRules(word_length=(1, 2), number_length=(1, 2))
    tokens_df = tokens.typed_tokens(corpus("a - -a abc 1 -1 -. . 123 -12"), rules)
    assert as_dict(tokens_df.select("token", "kind")) == {
        **dict.fromkeys(["a", "-", "-a"], "WORD"),
        **dict.fromkeys(["1", "-1", "-.", "."], "NUMBER"),
    }


def test_filtering_by_kind_preserves_token_positions(corpus):
    lines_df = corpus("during the 2011 census").select("line")
    assert rows(tokens.word_tokens(lines_df)) == [(0, "during"), (2, "census")]
    assert rows(tokens.number_tokens(lines_df)) == [(1, "2011")]


def test_line_of_n_tokens_has_n_minus_d_pairs_at_distance_d(corpus):
    lengths = [0, 1, 2, 3, 40_000]
    pairs_df = pairs.forward_pairs(
        corpus(*["repeated " * length for length in lengths]), window=3
    )
    assert as_dict(pairs_df.groupBy("distance").count()) == {
        distance: sum(max(length - distance, 0) for length in lengths)
        for distance in (1, 2, 3)
    }


def test_rejects_invalid_parameters(corpus):
    with pytest.raises(ValueError, match="range of token lengths"):
        TokenRules(word_length=(7, 6))
    with pytest.raises(ValueError, match="window"):
        pairs.forward_pairs(corpus(""), window=0)
    with pytest.raises(ValueError, match="a kind is"):
        pairs.filter_pairs_by_kind(pairs.forward_pairs(corpus("")), "word", "WORD")
