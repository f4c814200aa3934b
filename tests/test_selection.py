"""Association, feature ranking, the split and folds."""

import math

import pytest
from pyspark.sql import functions as F

from riskframe.functions import phik
from riskframe.operators import association as A
from riskframe.plans import feature_table as FT
from riskframe.plans import selection as S
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (S.pair_chi_square, S.PAIR_CHI_SQUARE_SQL),
    (S.pearson_ext_sources, S.PEARSON_EXT_SOURCES_SQL),
    (S.stratified_split, S.STRATIFIED_SPLIT_SQL),
    (S.split_summary, S.SPLIT_SUMMARY_SQL),
    (S.stratified_folds, S.STRATIFIED_FOLDS_SQL),
    (S.class_weights, S.CLASS_WEIGHTS_SQL),
    (FT.feature_table, FT.BUILD_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf01(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir, rel=1e-9, abs_tol=1e-9)


def test_unit_hash_check_value(spark):
    from riskframe.functions.expressions import unit_hash
    v = spark.range(1).select(unit_hash("e1", F.lit(7)).alias("u")).first().u
    assert v == pytest.approx(0.6201877598650753, abs=1e-15)


def test_split_sizes_and_fold_balance(spark, sf01):
    split = S.stratified_split(spark, sf01).toPandas()
    for _, g in split.groupby("TARGET"):
        assert (g.split == "test").sum() == math.floor(0.2 * len(g) + 0.5)
    folds = S.stratified_folds(spark, sf01).toPandas()
    train = split[split.split == "train"]
    assert set(folds.SK_ID_CURR) == set(train.SK_ID_CURR)
    for _, g in folds.groupby("TARGET"):
        sizes = g.fold.value_counts()
        assert sizes.max() - sizes.min() <= 1 and len(sizes) == 5


def test_gram_matrix_counts_the_same_pairs(spark, odd_dir):
    cols = ["TARGET", "OCCUPATION_TYPE", "EXT_SOURCE_1", "OWN_CAR_AGE", "CODE_GENDER"]
    apps = spark.read.parquet(f"{odd_dir}/application.parquet").select(*cols)
    levels = A.binned_levels(apps, cols)
    assert A.level_gram(levels, cols, max_levels=5) is None
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    want = {(r.col_a, r.col_b): tuple(r)[2:] for r in A.chi_square(A.pair_cells(levels, pairs)).collect()}
    got = {r[:2]: r[2:] for r in A.gram_chi_square(*A.level_gram(levels, cols), cols)}
    assert got.keys() == want.keys()
    for pair, stats in got.items():
        assert stats[:3] == want[pair][:3] and stats[3] == pytest.approx(want[pair][3])


def test_phik_small_tables(spark):
    rows = []
    for (a, b), n in {(0, 0): 40, (0, 1): 10, (1, 0): 10, (1, 1): 40}.items():
        rows += [(a, b)] * n
    df = spark.createDataFrame(rows, "a long, b long")
    r = A.association_matrix(df, ["a", "b"]).first()
    assert r.chi2 == pytest.approx(36.0) and r.phik == pytest.approx(0.80399, abs=1e-4)
    uniform = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1) for _ in range(25)], "a long, b long")
    r = A.association_matrix(uniform, ["a", "b"]).first()
    assert r.chi2 == pytest.approx(0.0) and r.phik == 0.0
    perfect = spark.createDataFrame([(0, 0)] * 50 + [(1, 1)] * 50, "a long, b long")
    r = A.association_matrix(perfect, ["a", "b"]).first()
    assert r.chi2 == pytest.approx(100.0) and r.phik == 1.0


def test_phik_matches_closed_form_two_by_two():
    for chi2, n in ((10.0, 200), (50.0, 1000), (3.0, 30)):
        want = math.sin(math.pi / 2 * math.sqrt((chi2 - 1) / (n - 1)))
        assert phik.phik_from_chi2(2, 2, n, chi2) == pytest.approx(want, abs=1e-4)


def test_phik_matrix_is_bounded_and_complete(spark, sf01):
    m = S.phik_matrix(spark, sf01).toPandas()
    assert len(m) == 37 * 36 // 2
    assert ((m.phik.dropna() >= 0) & (m.phik.dropna() <= 1)).all()
    assert (m.col_a < m.col_b).all()


def test_ranking_and_selection(spark, sf01):
    ranked = S.rank_features_by_target(spark, sf01).orderBy("importance_rank").toPandas()
    assert list(ranked.importance_rank) == list(range(1, 42))
    assert ranked.phik.is_monotonic_decreasing
    chi = duckdb_result(S.PAIR_CHI_SQUARE_SQL, sf01)
    assert set(ranked.feature) <= set(chi.feature)
    sel = S.select_features_by_association(spark, sf01).toPandas()
    assert sel.in_top.sum() == 41 and sel.kept.sum() <= 41
    pairs = S.high_association_pairs(spark, sf01).toPandas()
    assert (pairs.phik > 0.7).all()


def test_pearson_pairwise_deletion(spark):
    rows = [(1.0, 2.0, None), (2.0, 4.0, 1.0), (3.0, 5.0, 3.0), (4.0, 9.0, 2.0), (None, 1.0, 9.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in A.pearson_pairs(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(0.964764, abs=1e-6)
