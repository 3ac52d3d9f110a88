import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from motionlake.llm.mixing import assign_cyclic_weights, mix_sources, apply_mix
from tests.llm.corpora import EDGE_CASE_ROWS, prose, words

WEIGHT_SCHEMA = "source string, weight double"


def cap_and_redistribute(sizes, weights):
    """Iteratively cap each target at three times its source size and redistribute the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    sources = (
        ["B"] * 12 + ["a"] * 500 + ["b"] * 90 + ["c"] * 30 + ["é"] * 200 + [None] * 60
    )
    doc_rows = [
        (doc_id, prose(rng, rng.randrange(40)), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return (
        doc_rows
        + [row for row in EDGE_CASE_ROWS if row[0] != 904]
        + [(999, "", "en", "void")]
    )


def test_sampled_sizes_approximate_redistributed_targets(as_docs, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    weights = dict(zip(["B", "a", "b", "c", "void", "é", None], [5, 2, 1, 5, 2, 1, 5]))
    targets = cap_and_redistribute(sizes, weights)

    docs = as_docs(rows)
    mix = mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    actual = mix.documents.collect()
    sampled_sizes = Counter()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.copies * row.size
    assert all(
        abs(sampled_sizes[source] - target) <= 60 for source, target in targets.items()
    )

    stream = mix.stream.orderBy("offset").collect()
    cumulative_sizes = Counter()
    offset = 0
    for entry in stream:
        cumulative_sizes[entry.source] += entry.size
        assert entry.offset == offset
        assert entry.finish_time == pytest.approx(
            cumulative_sizes[entry.source] / targets[entry.source]
        )
        offset += entry.size
    assert cumulative_sizes == sampled_sizes
    assert [entry.finish_time for entry in stream] == sorted(
        entry.finish_time for entry in stream
    )


def test_mix_is_independent_of_partitioning_and_preserves_columns(as_docs, rows):
    weights = as_docs(
        [("a", 1.0), ("b", 1.0), ("b", 2.0), ("c", 0.0), ("é", None)], WEIGHT_SCHEMA
    )
    docs = as_docs(rows + [rows[600]] * 3).withColumns(
        {"size": lit("x"), "row_key": lit("y")}
    )
    mix = mix_sources(docs, weights, budget_share=0.4)
    mixed_df = apply_mix(docs, mix)
    repartitioned_mix_df = apply_mix(
        docs, mix_sources(docs.repartition(5), weights, budget_share=0.4)
    )
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == Counter(repartitioned_mix_df.collect())
    assert {row.source for row in mixed_df.collect()} == {"a", "b"}
    assert mixed_df.count() == mix.stream.count()


def test_empty_input_returns_empty_mix(as_docs):
    docs = as_docs([])
    assert (
        apply_mix(docs, mix_sources(docs, assign_cyclic_weights(docs, (1,)))).collect()
        == []
    )
