"""Vector search with rows that lack an id and with huge components."""

from cropgap.llm import vector_search


def test_rows_without_an_id_and_huge_components(spark):
    rows = [(i, [float(i % 7), float(i % 5)]) for i in range(1, 60)] + [(None, [9.0, 9.0]), (None, None), (100, [1e30, 1.0]), (200, [1.0, 1.0])]
    table = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1)
    found = vector_search.top_inner_products(table, table.where("vec_id = 200 OR vec_id = 100 OR vec_id IS NULL"), 4).collect()
    top = {q: [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (100, 200)}
    assert len(found) == 8
    assert top[200][0] == (100, 2 ** 63 - 1)
    others = sorted(((i, i % 7 + i % 5) for i in range(1, 60)), key=lambda x: (-x[1], x[0]))
    assert top[200][1:] == others[:3]
    assert all(score == 2 ** 63 - 1 for i, score in top[100] if i % 7 > 1)
