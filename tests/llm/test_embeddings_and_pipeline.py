"""Near-duplicate embeddings against all pairs, and the pipeline's stages on odd tables."""

import numpy as np

import corpus_pipeline
from funnelcake.llm.embedding_duplicates import embedding_duplicates


def test_links_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 16))
    vectors = [c + draw.standard_normal(16) * 0.03 for c in centres for _ in range(5)] + [centres[0]] * 3
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0].tolist(), None),
           (904, [None] * 16, 0), (905, [1.0, 2.0], 0)]
    found = {r.vec_id: r for r in embedding_duplicates(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in vectors])
    labels = np.arange(len(rows)) % 2
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    assert [found[i].n_links for i in range(len(rows))] == (links.sum(axis=1) - 1).tolist()
    reach = np.linalg.matrix_power(links.astype(float), 8) > 0
    assert [found[i].component_id for i in range(len(rows))] == reach.argmax(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _, _ in odd)


def test_large_group_does_not_hide_missed_pairs(spark):
    draw = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v)
    centre = draw.standard_normal(16)
    vectors = [centre + draw.standard_normal(16) * 0.03 for _ in range(200)]
    for _ in range(150):
        one, other = unit(draw.standard_normal(16)), draw.standard_normal(16)
        vectors += [one, 0.982 * one + (1 - 0.982 ** 2) ** 0.5 * unit(other - other @ one * one)]
    rows = embedding_duplicates(spark.createDataFrame(
        [(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int"),
        orders=2, audit=1000).collect()
    group = {row.vec_id: row.component_id for row in rows}
    assert sum(group[i] == group[i + 1] for i in range(200, 500, 2)) >= 0.98 * 150
    assert min(rows[0].audited_recall, rows[0].audited_recall_small) >= 0.98


def test_stages_keep_the_columns_and_bear_odd_tables(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    kept = documents.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, documents, odd).checkpoint()
        assert result.columns == documents.columns and 0.9 * kept <= result.count() <= kept, name
    assert corpus_pipeline.run(spark, odd).select("doc_id").distinct().count() >= 0.75 * kept
    assert corpus_pipeline.STAGES[3][1](spark, documents.limit(0), odd).count() == 0
    assert corpus_pipeline.STAGES[4][1](spark, documents.limit(0), odd).count() == 0


def test_documents_stay_where_none_names_its_language(spark):
    documents = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None)],
                                      "doc_id long, text string, lang string")
    kept = corpus_pipeline.in_known_languages(spark, documents, "")
    assert kept.columns == documents.columns and [row.doc_id for row in kept.collect()] == [1]


def test_rare_pairs_are_found_and_the_search_is_measured(spark):
    draw = np.random.default_rng(8)
    vectors = draw.standard_normal((5000, 24))
    vectors[20:40] = vectors[:20] + draw.standard_normal((20, 24)) * 0.02
    rows = embedding_duplicates(spark.createDataFrame(
        [(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int"),
        audit=100).collect()
    assert len(rows) == 5000
    assert {(r.component_id, r.vec_id) for r in rows if not r.kept} == {(i, i + 20) for i in range(20)}
    assert sum(r.n_links for r in rows) == 40
    assert rows[0].probe_recall >= 0.98 and 0 <= rows[0].audited_vectors <= 100


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, other, third = ("the ferry left at noon and we stayed on the pier", "a quite different text about bread and cheese",
                         "seven gulls sat on the roof of the old harbour office")
    rows = [(1, one, "x", "y"), (2, one, "x", "y"), (2, other, "x", "y"), (None, third, "x", "y"), (None, third, "x", "y"),
            (3, other, "x", "y"), (3, other, "x", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string, place string")
    kept = corpus_pipeline.one_of_near_duplicates(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted((tuple(r)[:2] for r in kept.collect()), key=str) == sorted([(1, one), (2, other), (None, third)], key=str)


def test_stages_bear_columns_named_like_their_own(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet").selectExpr(
        "*", "1 AS lang_pred", "'x' AS clean_text", "2 AS score", "3 AS row", "4 AS key", "5 AS place", "6 AS spans").limit(300)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, documents, odd).checkpoint()
        assert result.columns == documents.columns and result.count() > 200, name
        assert result.where("lang_pred = 1 AND clean_text = 'x' AND place = 5").count() == result.count()
        empty = stage(spark, documents.limit(0), odd)
        assert empty.columns == documents.columns and empty.count() == 0, name
