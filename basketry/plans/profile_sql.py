"""Plain SQL statements of the profile and score jobs over labelled customers."""

LABELLED = """
SELECT f.customer_id, f.total_spend, f.num_transactions, f.frequency, f.unique_categories, l.cluster
FROM customer_features f JOIN segment_labels l ON l.customer_id = f.customer_id
WHERE f.total_spend IS NOT NULL AND f.num_transactions IS NOT NULL AND f.frequency IS NOT NULL
  AND f.unique_categories IS NOT NULL AND f.purchase_ts IS NOT NULL AND f.loyalty_program IS NOT NULL
  AND isfinite(f.total_spend) AND isfinite(f.frequency)
"""

LONG = f"""
SELECT cluster, 'total_spend' AS feature, CAST(total_spend AS DOUBLE) AS v FROM ({LABELLED}) a
UNION ALL SELECT cluster, 'num_transactions', CAST(num_transactions AS DOUBLE) FROM ({LABELLED}) b
UNION ALL SELECT cluster, 'frequency', CAST(frequency AS DOUBLE) FROM ({LABELLED}) c
UNION ALL SELECT cluster, 'unique_categories', CAST(unique_categories AS DOUBLE) FROM ({LABELLED}) d
"""

CLUSTER_SIZES = f"""
SELECT cluster, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM ({LABELLED}) t GROUP BY cluster
"""

LARGEST_CLUSTER = f"""
SELECT cluster, count(*) AS customers FROM ({LABELLED}) t GROUP BY cluster
ORDER BY customers DESC, cluster LIMIT 1
"""

CLUSTER_MEANS = f"""
SELECT cluster, count(*) AS customers, avg(total_spend) AS mean_total_spend,
       avg(num_transactions) AS mean_num_transactions, avg(frequency) AS mean_frequency,
       avg(unique_categories) AS mean_unique_categories
FROM ({LABELLED}) t GROUP BY cluster
"""

PEAK_CLUSTER_MEAN = f"""
SELECT cluster, round_even(avg(total_spend), 2) AS peak FROM ({LABELLED}) t GROUP BY cluster
ORDER BY peak DESC, cluster LIMIT 1
"""

CLUSTER_MEDIANS = f"""
SELECT cluster, median(CAST(total_spend AS DOUBLE)) AS median_total_spend,
       median(CAST(num_transactions AS DOUBLE)) AS median_num_transactions,
       median(CAST(frequency AS DOUBLE)) AS median_frequency,
       median(CAST(unique_categories AS DOUBLE)) AS median_unique_categories
FROM ({LABELLED}) t GROUP BY cluster
"""

GLOBAL_BASELINE = f"""
SELECT feature, avg(v) AS mean, median(v) AS median FROM ({LONG}) t GROUP BY feature
"""

DEVIATION_FROM_MEDIAN = f"""
WITH cm AS (SELECT cluster, feature, median(v) AS cluster_median FROM ({LONG}) t GROUP BY cluster, feature),
     gm AS (SELECT feature, median(v) AS global_median FROM ({LONG}) t GROUP BY feature)
SELECT cluster, feature, cluster_median, global_median,
       CASE WHEN global_median <> 0 THEN (cluster_median - global_median) * 100.0 / global_median END AS deviation_pct,
       CASE WHEN global_median = 0 OR cluster_median = global_median THEN 'flat'
            WHEN (cluster_median - global_median) / global_median > 0 THEN 'up' ELSE 'down' END AS direction
FROM cm JOIN gm USING (feature)
"""

DEVIATION_FROM_MEAN = f"""
WITH cm AS (SELECT cluster, feature, median(v) AS cluster_median FROM ({LONG}) t GROUP BY cluster, feature),
     gm AS (SELECT feature, avg(v) AS global_mean FROM ({LONG}) t GROUP BY feature)
SELECT cluster, feature, cluster_median, global_mean,
       CASE WHEN global_mean <> 0 THEN (cluster_median - global_mean) * 100.0 / global_mean END AS deviation_pct,
       CASE WHEN global_mean = 0 OR cluster_median = global_mean THEN 'flat'
            WHEN (cluster_median - global_mean) / global_mean > 0 THEN 'up' ELSE 'down' END AS direction
FROM cm JOIN gm USING (feature)
"""

TIER_CLUSTERS = f"""
WITH m AS (SELECT cluster, count(*) AS customers, median(total_spend) AS median_total_spend,
                  median(frequency) AS median_frequency FROM ({LABELLED}) t GROUP BY cluster),
     cuts AS (SELECT quantile_cont(median_total_spend, 0.33) AS s1, quantile_cont(median_total_spend, 0.66) AS s2,
                     quantile_cont(median_frequency, 0.33) AS f1, quantile_cont(median_frequency, 0.66) AS f2 FROM m)
SELECT cluster, median_total_spend, median_frequency,
       CASE WHEN median_total_spend < s1 THEN 'low' WHEN median_total_spend < s2 THEN 'medium' ELSE 'high' END AS spend_tier,
       CASE WHEN median_frequency < f1 THEN 'low' WHEN median_frequency < f2 THEN 'medium' ELSE 'high' END AS frequency_tier,
       customers
FROM m, cuts
"""

BOX_STATS = f"""
WITH l AS ({LONG}),
q AS (SELECT cluster, feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY cluster, feature)
SELECT q.cluster, q.feature, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN l ON l.cluster = q.cluster AND l.feature = q.feature
GROUP BY q.cluster, q.feature, q1, median, q3
"""

SCATTER_BINS = f"""
WITH t AS ({LABELLED}),
r AS (SELECT min(total_spend) AS x0, max(total_spend) AS x1, min(frequency) AS y0, max(frequency) AS y1 FROM t)
SELECT cluster,
       CAST(CASE WHEN x1 = x0 THEN 1 ELSE least(greatest(floor((total_spend - x0) / ((x1 - x0) / 20.0)) + 1, 1), 20) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN y1 = y0 THEN 1 ELSE least(greatest(floor((frequency - y0) / ((y1 - y0) / 20.0)) + 1, 1), 20) END AS INTEGER) AS y_bin,
       count(*) AS customers
FROM t, r GROUP BY 1, 2, 3
"""

NAME_SEGMENTS = f"""
WITH m AS (SELECT cluster, avg(total_spend) AS mean_total_spend, count(*) AS customers
           FROM ({LABELLED}) t WHERE cluster >= 0 GROUP BY cluster ORDER BY cluster LIMIT 3)
SELECT cluster,
       ['least profitable', 'promising', 'most valuable'][row_number() OVER (ORDER BY mean_total_spend, cluster)] AS segment,
       mean_total_spend, customers
FROM m
"""

TOP_PER_CLUSTER = f"""
SELECT * FROM (
  SELECT cluster, CAST(row_number() OVER (PARTITION BY cluster ORDER BY total_spend DESC, num_transactions DESC, customer_id) AS INTEGER) AS rank,
         customer_id, total_spend, num_transactions
  FROM ({LABELLED}) t) x WHERE rank <= 5
"""

CLUSTER_MEMBERS = f"""
SELECT customer_id, total_spend, num_transactions, frequency, unique_categories FROM ({LABELLED}) t WHERE cluster = 0
"""

NOISE_SHARE = f"""
SELECT count(*) FILTER (WHERE cluster = -1) AS noise, count(*) AS rows,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE cluster = -1) / count(*) END AS noise_pct
FROM ({LABELLED}) t
"""

STANDARDIZED_LABELLED = f"""
WITH t AS ({LABELLED}),
s AS (SELECT avg(total_spend) m1, stddev_pop(total_spend) s1, avg(num_transactions) m2, stddev_pop(num_transactions) s2,
             avg(frequency) m3, stddev_pop(frequency) s3, avg(unique_categories) m4, stddev_pop(unique_categories) s4 FROM t)
SELECT customer_id, cluster,
       CASE WHEN s1 = 0 THEN 0 ELSE (total_spend - m1) / s1 END AS z1,
       CASE WHEN s2 = 0 THEN 0 ELSE (num_transactions - m2) / s2 END AS z2,
       CASE WHEN s3 = 0 THEN 0 ELSE (frequency - m3) / s3 END AS z3,
       CASE WHEN s4 = 0 THEN 0 ELSE (unique_categories - m4) / s4 END AS z4
FROM t, s
"""

INERTIA = f"""
WITH z AS ({STANDARDIZED_LABELLED}),
c AS (SELECT cluster, avg(z1) c1, avg(z2) c2, avg(z3) c3, avg(z4) c4 FROM z GROUP BY cluster)
SELECT sum((z1 - c1) ^ 2 + (z2 - c2) ^ 2 + (z3 - c3) ^ 2 + (z4 - c4) ^ 2) AS inertia,
       (SELECT count(*) FROM c) AS clusters
FROM z JOIN c USING (cluster)
"""

CALINSKI_HARABASZ = f"""
WITH z AS ({STANDARDIZED_LABELLED}),
c AS (SELECT cluster, count(*) n, avg(z1) c1, avg(z2) c2, avg(z3) c3, avg(z4) c4 FROM z GROUP BY cluster),
g AS (SELECT count(*) n, avg(z1) g1, avg(z2) g2, avg(z3) g3, avg(z4) g4, (SELECT count(*) FROM c) k FROM z),
w AS (SELECT sum((z1 - c1) ^ 2 + (z2 - c2) ^ 2 + (z3 - c3) ^ 2 + (z4 - c4) ^ 2) AS W FROM z JOIN c USING (cluster)),
b AS (SELECT sum(c.n * ((c1 - g1) ^ 2 + (c2 - g2) ^ 2 + (c3 - g3) ^ 2 + (c4 - g4) ^ 2)) AS B FROM c, g)
SELECT CASE WHEN k < 2 OR k = g.n THEN NULL WHEN W = 0 THEN 1.0 ELSE (B / (k - 1)) / (W / (g.n - k)) END AS score
FROM g, w, b
"""

DAVIES_BOULDIN = f"""
WITH z AS ({STANDARDIZED_LABELLED}),
c AS (SELECT cluster, avg(z1) c1, avg(z2) c2, avg(z3) c3, avg(z4) c4 FROM z GROUP BY cluster),
s AS (SELECT cluster, avg(sqrt((z1 - c1) ^ 2 + (z2 - c2) ^ 2 + (z3 - c3) ^ 2 + (z4 - c4) ^ 2)) AS s
      FROM z JOIN c USING (cluster) GROUP BY cluster),
cs AS (SELECT * FROM c JOIN s USING (cluster)),
r AS (SELECT a.cluster, max(CASE WHEN sqrt((a.c1 - b.c1) ^ 2 + (a.c2 - b.c2) ^ 2 + (a.c3 - b.c3) ^ 2 + (a.c4 - b.c4) ^ 2) = 0 THEN 0
                             ELSE (a.s + b.s) / sqrt((a.c1 - b.c1) ^ 2 + (a.c2 - b.c2) ^ 2 + (a.c3 - b.c3) ^ 2 + (a.c4 - b.c4) ^ 2) END) AS r
      FROM cs a JOIN cs b ON a.cluster <> b.cluster GROUP BY a.cluster)
SELECT CASE WHEN (SELECT count(*) FROM c) < 2 THEN NULL ELSE (SELECT avg(r) FROM r) END AS score
"""

SILHOUETTE_SCORE = f"""
WITH z AS ({STANDARDIZED_LABELLED}),
n AS (SELECT cluster, count(*) AS m FROM z GROUP BY cluster),
d AS (SELECT a.customer_id, a.cluster AS own, b.cluster AS other,
             sum(sqrt((a.z1 - b.z1) ^ 2 + (a.z2 - b.z2) ^ 2 + (a.z3 - b.z3) ^ 2 + (a.z4 - b.z4) ^ 2)) AS s
      FROM z a, z b GROUP BY 1, 2, 3),
p AS (SELECT d.customer_id, max(CASE WHEN other = own THEN s / greatest(m - 1, 1) END) AS a,
             max(CASE WHEN other = own THEN m END) AS n_own,
             min(CASE WHEN other <> own THEN s / m END) AS b
      FROM d JOIN n ON n.cluster = d.other GROUP BY d.customer_id)
SELECT CASE WHEN (SELECT count(*) FROM n) < 2 THEN NULL ELSE
       avg(CASE WHEN n_own <= 1 OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
FROM p
"""
