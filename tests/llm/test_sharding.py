import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log

from motionlake.llm import queries
from motionlake.llm.sharding import stored_size, with_shards, with_slots, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, prose


def assign_shards(docs, **kwargs):
    size = stored_size("text")
    return with_shards(docs, size, [col("source"), log(size)], col("text"), **kwargs)


def test_recorded_shards_are_balanced_contiguous_and_colocate_duplicates(
    spark, recorded_dir
):
    rows = queries.shard_assignments(spark, recorded_dir).collect()
    sizes = Counter()
    slots = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        shards_by_text[row.size, row.text_crc32].add(row.shard)
    assert sorted(sizes) == list(range(40)) and len(rows) == len(
        {row.doc_id for row in rows}
    )
    group_counts = Counter((row.size, row.text_crc32) for row in rows)
    mean_size = sizes.total() / 40
    max_group_size = max(size * count for (size, _), count in group_counts.items())
    assert all(abs(size - mean_size) <= max_group_size for size in sizes.values())
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())


def test_skewed_group_is_split_into_balanced_shards(as_docs):
    rng = random.Random(9)
    texts = [prose(rng, rng.randrange(30)) for _ in range(800)] + [
        "one hot text " * 6
    ] * 400
    docs = as_docs(
        [
            (doc_id, text, "en", rng.choice(["a", None]))
            for doc_id, text in enumerate(texts)
        ]
    )
    total_bytes = sum(len(text) + 16 for text in texts)
    sharded_df = assign_shards(docs, target_bytes=total_bytes // 7 + 1)
    sizes = dict(sharded_df.groupBy("shard").agg(F.sum(stored_size("text"))).collect())
    assert sorted(sizes) == list(range(7))
    assert all(abs(size - total_bytes / 7) <= 400 for size in sizes.values())
    assert set(sharded_df.collect()) == set(
        assign_shards(docs.repartition(7), shards=7).collect()
    )


def test_each_node_splits_on_its_widest_dimension(as_docs):
    grid = as_docs([(i, *divmod(i, 8)) for i in range(64)], "doc_id long, x int, y int")
    sharded_df = with_shards(
        grid, lit(1), [col("x"), col("y")], col("doc_id"), shards=4
    )
    assert all(
        row.shard == 2 * (row.x // 4) + row.y // 4 for row in sharded_df.collect()
    )


def test_kd_tree_matches_recursive_reference(as_docs):
    rng = random.Random(4)
    rows = [
        (doc_id, rng.randint(1, 99), rng.random(), rng.expovariate(0.1))
        for doc_id in range(300)
    ]

    def get_extent(points, axis):
        return max(point[axis] for point in points) - min(
            point[axis] for point in points
        )

    def split_into_leaves(points, n_leaves):
        if n_leaves == 1:
            return [points]
        axis = max(
            (2, 3), key=lambda axis: get_extent(points, axis) / get_extent(rows, axis)
        )
        left_capacity = sum(point[1] for point in points) * (n_leaves // 2) / n_leaves
        children = ([], [])
        for point in sorted(points, key=lambda point: point[axis]):
            children[point[1] / 2 >= left_capacity].append(point)
            left_capacity -= point[1]
        return split_into_leaves(children[0], n_leaves // 2) + split_into_leaves(
            children[1], n_leaves - n_leaves // 2
        )

    df = as_docs(rows, "doc_id long, size long, x double, y double")
    sharded_df = with_shards(
        df, col("size"), [col("x"), col("y")], col("doc_id"), shards=7
    )
    expected = {
        point[0]: shard
        for shard, leaf in enumerate(split_into_leaves(rows, 7))
        for point in leaf
    }
    assert dict(sharded_df.select("doc_id", "shard").collect()) == expected


def test_tied_rows_get_consecutive_slots(as_docs):
    df = as_docs([(i // 50, 0) for i in range(100)], "doc_id long, shard int")
    slots = sorted(
        (row.slot, row.doc_id) for row in with_slots(df, ["doc_id"]).collect()
    )
    assert slots == [(i, i // 50) for i in range(100)]


def test_all_edge_case_rows_are_sharded_and_written(spark, as_docs, tmp_path):
    conflicting_cols = {
        name: lit("x") for name in ("shard", "slot", "key", "bytes", "rows")
    }
    sharded_df = with_slots(
        assign_shards(as_docs(EDGE_CASE_ROWS).withColumns(conflicting_cols), shards=2),
        ["doc_id"],
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert {(row.key, row.bytes, row.rows) for row in rows} == {("x", "x", "x")}


def test_empty_input_returns_no_shards(as_docs):
    assert with_slots(assign_shards(as_docs([]), shards=2), ["doc_id"]).collect() == []
