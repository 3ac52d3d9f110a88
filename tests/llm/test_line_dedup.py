import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import lit

from motionlake.llm import queries, queries_sql
from motionlake.llm.line_dedup import (
    LineIndex,
    IndexRun,
    dedup_lines,
    extract_line_occurrences,
)
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower

SHARED_LINES = [f"this is the shared line number {number}" for number in range(40)]


def brute_force_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 20 or len(doc_ids) < 3 or max(doc_ids) == doc_id

    results = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return Counter(results)


@pytest.mark.parametrize("batches", [1, 7])
def test_dedup_matches_brute_force_for_any_batch_count(as_docs, batches):
    rng = random.Random(3)
    formatters = [
        str,
        str.upper,
        " \t{}\r".format,
        "\xa0{}".format,
        "{:.19}".format,
        "".format,
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice(formatters)(rng.choice(SHARED_LINES))
                for _ in range(rng.randrange(9))
            ),
        )
        for doc_id in [*range(50), 7, 7, None]
    ] + EDGE_CASE_ROWS
    docs = as_docs(rows).withColumns(
        {"n_lines": lit("x"), "key": lit(1), "value": lit(2)}
    )
    result_df = dedup_lines(docs, batches=batches).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_line_dedup(rows)


def test_recorded_result_matches_reference_sql(spark, recorded_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{recorded_dir}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries_sql.DEDUPLICATED_LINES).fetchall()
    actual = queries.deduplicated_lines(spark, recorded_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_runs_are_compacted_by_level_and_persist_after_reopening(
    spark, as_docs, tmp_path
):
    def make_batch(batch_id):
        return extract_line_occurrences(
            as_docs([(batch_id, f"{SHARED_LINES[0]}\n{SHARED_LINES[batch_id + 1]}")])
        )

    index = LineIndex(spark, str(tmp_path), runs_per_level=2, buckets=2)
    for batch_id in range(3):
        index.add(batch_id, make_batch(batch_id))
    assert index.runs() == [IndexRun(1, 0, 1), IndexRun(0, 2, 2)]

    reopened_index = LineIndex(spark, str(tmp_path), runs_per_level=2)
    for batch_id in [2, 3]:
        reopened_index.add(batch_id, make_batch(batch_id))
    assert reopened_index.runs() == [IndexRun(2, 0, 3)]
    assert [row.keeper for row in reopened_index.repeated(4).collect()] == [3]
    assert reopened_index.repeated(5).isEmpty()
    assert reopened_index.repeated(1).count() == 5
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_ledgers_are_compacted_with_their_runs(spark, as_docs, tmp_path):
    index = LineIndex(spark, str(tmp_path), runs_per_level=2, buckets=2)
    for batch_id in range(6):
        text = f"{SHARED_LINES[0]}\n{SHARED_LINES[1 + batch_id // 2]}"
        index.add(batch_id, extract_line_occurrences(as_docs([(batch_id, text)])))
    assert [path.name for path in tmp_path.glob("ledger-*")] == [
        IndexRun(1, 4, 5).ledger
    ]
    assert sorted(row.keeper for row in index.repeated(2).collect()) == [1, 3, 5, 5]
    assert (index.repeated(6).count(), index.repeated(7).count()) == (1, 0)


def test_empty_input_returns_no_rows(as_docs):
    assert dedup_lines(as_docs([]), batches=2).collect() == []
