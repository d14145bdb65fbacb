import numpy as np
import pytest

from starloom.llm import embeddings, queries
from tests.helpers import INF, NAN, to_multiset, create_df
from tests.llm.helpers import collect_sorted, read_column, with_conflicting_columns
from tests.llm.test_linking import brute_force_components

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_near_duplicates(matrix):
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    roots = brute_force_components(len(matrix), zip(*np.nonzero(adjacency)))
    return [
        (i, adjacency[i].sum(), roots[i], roots[i] == i) for i in range(len(matrix))
    ]


def collect_near_duplicates(spark, matrix, **options):
    return collect_sorted(
        embeddings.find_near_duplicates(
            create_df(spark, SCHEMA, enumerate(matrix.tolist())), **options
        )
    )


def test_matches_brute_force_on_the_sample_table(spark, small_folder):
    result_df = queries.near_duplicate_vectors(spark, small_folder)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    matrix = np.array(read_column(small_folder, "embeddings", "embedding"))
    assert list(map(tuple, collect_sorted(result_df))) == brute_force_near_duplicates(
        matrix
    )


def test_skewed_cell_counts_each_link_once(cluster_like, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 30)
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(100, 32))
    matrix = np.vstack(
        [
            base_vectors,
            base_vectors[0] + 0.3 * rng.normal(size=(150, 32)),
            [base_vectors[0]] * 50,
        ]
    )
    assert list(
        map(tuple, collect_near_duplicates(cluster_like, matrix, cells_per_vector=16))
    ) == brute_force_near_duplicates(matrix)


@pytest.mark.parametrize("noise", [0.05, 0.33, 0.45])
def test_finds_all_links_when_a_third_of_rows_are_near_duplicates(spark, noise):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(4_500, 64))
    matrix[::3] = 8 * normalize_rows(matrix[:1]) + noise * rng.normal(size=(1_500, 64))
    expected = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9).sum(
        axis=1
    ) - 1
    assert expected.sum() > 1_000
    assert [
        row.n_links for row in collect_near_duplicates(spark, matrix)
    ] == expected.tolist()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, n_pairs = np.random.default_rng(1), 10_000
    base = normalize_rows(rng.normal(size=(n_pairs, 64)))
    noise = rng.normal(size=(n_pairs, 64))
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    cosines = np.where(np.arange(n_pairs) % 2, 0.9001, 0.8999)[:, None]
    rows = collect_near_duplicates(
        spark, np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    )
    assert sum(row.n_links for row in rows[::2]) == 0
    assert np.mean([row.n_links for row in rows[1::2]]) >= 0.99


def test_finds_all_links_across_cell_boundaries_in_and_around_diffuse_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 200)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(3_000, 64))
    base[::3] = 8 * normalize_rows(base[:1]) + rng.uniform(
        0.3, 1.2, (1_000, 1)
    ) * rng.normal(size=(1_000, 64))
    base, noise = normalize_rows(base), rng.normal(size=base.shape)
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    matrix = np.vstack([base, 0.9001 * base + np.sqrt(1 - 0.9001**2) * orthogonal])
    # As in a large table, most vectors are not in the sample.
    assert list(
        map(tuple, collect_near_duplicates(spark, matrix, sample_values=80_000))
    ) == brute_force_near_duplicates(matrix)


def test_cell_assignment_colocates_linked_pairs_and_prunes_distant_cells():
    rng = np.random.default_rng(4)
    points = normalize_rows(rng.normal(size=(1_500, 6)))
    centroids = normalize_rows(rng.normal(size=(6_000, 6)))
    cells = embeddings._assign_cells(points, centroids, 0.9).to_pylist()
    pairs = np.argwhere(np.triu(points @ points.T >= 0.9, 1))
    assert len(pairs) > 1_000
    assert all(cells[i][0] in cells[j] or cells[j][0] in cells[i] for i, j in pairs)
    assert np.mean(list(map(len, cells))) < len(centroids) / 10


def test_finds_all_links_among_vectors_with_extra_dimensions(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(5)
    vectors_4d = rng.normal(size=(600, 4))
    vectors_8d = np.repeat([1.0, -1.0], 4) + 0.05 * rng.normal(size=(50, 8))
    df = create_df(spark, SCHEMA, enumerate(vectors_4d.tolist() + vectors_8d.tolist()))
    assert [
        row.n_links for row in collect_sorted(embeddings.find_near_duplicates(df))[600:]
    ] == [49] * 50


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [NAN, 1.0], [INF, 1.0]]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1e300, 1e299]),
        (2, [1e-300, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (4, [-1.0, 0.0]), *enumerate(invalid_vectors * 2, 10)]
    result_df = embeddings.find_near_duplicates(
        with_conflicting_columns(
            create_df(spark, SCHEMA, rows), "vector", "kept", "n_links"
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, None, 4, *range(10, 22))]
    assert to_multiset(result_df) == to_multiset(
        [
            (0, 3, 0, True),
            (0, 3, 0, True),
            (1, 3, 0, False),
            (2, 3, 0, False),
            *singletons,
        ]
    )


def test_empty_input(spark):
    assert embeddings.find_near_duplicates(create_df(spark, SCHEMA, [])).collect() == []
