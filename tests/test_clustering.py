"""Properties of the clustering methods and scores on small built inputs and the smallest tables."""

import numpy as np
import pytest
from basketry.operators.features import standardize
from basketry.operators.clustering import kmeans as km
from basketry.plans import segment_jobs

Z = segment_jobs.Z


def _points(spark, xs, labels=None):
    rows = [(i + 1, float(x), int(lab) if labels is not None else 0) for i, (x, lab) in enumerate(zip(xs, labels or [0] * len(xs)))]
    return spark.createDataFrame(rows, "customer_id long, x double, cluster int")


def _brute_dbscan(ids, x, eps, ms):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    nb = d <= eps
    core = nb.sum(1) >= ms
    comp = np.full(len(x), -1)
    for s in np.argsort(ids):
        if core[s] and comp[s] < 0:
            stack = [s]
            comp[s] = s
            while stack:
                u = stack.pop()
                for v in np.flatnonzero(nb[u] & core):
                    if comp[v] < 0:
                        comp[v] = s
                        stack.append(v)
    mins = {}
    for i in np.flatnonzero(core):
        mins[comp[i]] = min(mins.get(comp[i], ids[i]), ids[i])
    num = {c: n for n, c in enumerate(sorted(mins, key=mins.get))}
    out = {}
    for i in range(len(x)):
        if core[i]:
            out[ids[i]] = num[comp[i]]
        else:
            cs = [num[comp[j]] for j in np.flatnonzero(nb[i] & core)]
            out[ids[i]] = min(cs) if cs else -1
    return out


def _ward_by_steps(x, k=1):
    """Heights of merging the nearest two clusters at a time, and the k clusters left."""
    clusters = [[i] for i in range(len(x))]
    heights = []
    while len(clusters) > k:
        size = np.array([len(c) for c in clusters])
        mean = np.array([x[c].mean(0) for c in clusters])
        apart = np.sqrt(2 * np.outer(size, size) / np.add.outer(size, size)) * np.linalg.norm(mean[:, None] - mean, axis=-1)
        apart[np.tril_indices(len(size))] = np.inf
        i, j = np.unravel_index(apart.argmin(), apart.shape)
        heights.append(apart[i, j])
        clusters[i] += clusters.pop(j)
    return heights, sorted((sorted(c) for c in clusters), key=min)


def _assert_tree(tree, x):
    """Every node holds the leaves below it, at the Ward height of its two children."""
    m = len(x)
    below = {i: [i] for i in range(m)}
    for step, left, right, height, size in tree[["step", "left_id", "right_id", "height", "size"]].itertuples(index=False):
        a, b = below.pop(left), below.pop(right)
        apart = np.linalg.norm(x[a].mean(0) - x[b].mean(0)) * np.sqrt(2 * len(a) * len(b) / (len(a) + len(b)))
        assert left < right and height == pytest.approx(apart, abs=1e-9) and size == len(a) + len(b)
        below[m + step] = a + b
    assert len(below) == 1


def _linkage_by_steps(x, linkage, k=1):
    """As ``_ward_by_steps``, by the distances between members."""
    apart = np.linalg.norm(x[:, None] - x, axis=-1)
    fold = {"single": np.min, "complete": np.max, "average": np.mean}[linkage]
    clusters, heights = [[i] for i in range(len(x))], []
    while len(clusters) > k:
        pairs = [(fold(apart[np.ix_(a, b)]), i, j) for j, b in enumerate(clusters) for i, a in enumerate(clusters[:j])]
        height, i, j = min(pairs)
        heights.append(height)
        clusters[i] += clusters.pop(j)
    return heights, sorted((sorted(c) for c in clusters), key=min)


def _nearest_own_mean(pdf, cols, label="cluster"):
    x = pdf[cols].to_numpy(float)
    lab = pdf[label].to_numpy()
    codes = np.unique(lab)
    means = np.array([x[lab == c].mean(0) for c in codes])
    d = ((x[:, None] - means[None]) ** 2).sum(-1)
    own = d[np.arange(len(x)), np.searchsorted(codes, lab)]
    return bool(np.all(own <= d.min(1) + 1e-9))


def test_segment_customers_kmeans_contract(spark, sf_small):
    out = segment_jobs.segment_customers(spark, sf_small)
    rows, _ = standardize(out)
    pdf = rows.toPandas()
    assert pdf["cluster"].nunique() == 3
    assert _nearest_own_mean(pdf, Z)


def test_kmeans_recovers_planted_blobs(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0], [10, 0], [0, 10]])
    x = np.vstack([c + rng.normal(0, 0.5, (50, 2)) for c in centres])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)], "id long, a double, b double")
    labelled, _ = km.kmeans(df, ["a", "b"], 3)
    lab = labelled.orderBy("id").toPandas()["cluster"].to_numpy()
    for g in range(3):
        assert len(set(lab[g * 50 : (g + 1) * 50])) == 1
    assert len(set(lab)) == 3
