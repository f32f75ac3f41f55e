"""Tests for the write and shuffle cost of fitting a topic model."""

from lexitally.models.topics import fit_topics
from tests.made_up import made_up_word
from tests.traffic import traffic


def test_vocabulary_is_not_written_or_shuffled_per_iteration(spark, table):
    vocab_size = 3000
    lines = [
        (file_id, " ".join(map(made_up_word, range(file_id, vocab_size, 2))))
        for file_id in range(2)
    ]
    with traffic(spark) as metrics:
        model = fit_topics(table("file_id bigint, line string", lines), topics=2)
    assert model.words.count() == vocab_size
    assert model.error < 1e-3
    assert metrics["written_rows"] + metrics["shuffled_rows"] < 12 * vocab_size
