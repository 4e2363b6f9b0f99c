"""Plain SQL statements of the feature-table, upload and question jobs."""

KEPT = """
SELECT * FROM customer_features
WHERE total_spend IS NOT NULL AND num_transactions IS NOT NULL AND frequency IS NOT NULL
  AND unique_categories IS NOT NULL AND purchase_ts IS NOT NULL AND loyalty_program IS NOT NULL
  AND isfinite(total_spend) AND isfinite(frequency)
"""

VALIDATE_CUSTOMER_FEATURES = """
SELECT customer_id,
       CASE WHEN total_spend IS NULL OR num_transactions IS NULL OR frequency IS NULL OR unique_categories IS NULL
                 OR purchase_ts IS NULL OR loyalty_program IS NULL OR customer_id IS NULL THEN 'null'
            WHEN NOT isfinite(total_spend) OR NOT isfinite(frequency) THEN 'not_finite'
            ELSE 'ok' END AS reason
FROM customer_features
"""

STANDARDIZE_FEATURES = f"""
WITH t AS ({KEPT}),
s AS (SELECT avg(total_spend) m1, stddev_pop(total_spend) s1, avg(num_transactions) m2, stddev_pop(num_transactions) s2,
             avg(frequency) m3, stddev_pop(frequency) s3, avg(unique_categories) m4, stddev_pop(unique_categories) s4 FROM t)
SELECT customer_id,
       CASE WHEN s1 = 0 THEN 0 ELSE (total_spend - m1) / s1 END AS z_total_spend,
       CASE WHEN s2 = 0 THEN 0 ELSE (num_transactions - m2) / s2 END AS z_num_transactions,
       CASE WHEN s3 = 0 THEN 0 ELSE (frequency - m3) / s3 END AS z_frequency,
       CASE WHEN s4 = 0 THEN 0 ELSE (unique_categories - m4) / s4 END AS z_unique_categories
FROM t, s
"""

_PRESENT = "({c} IS NOT NULL AND length(trim({c})) > 0)"
_DEC = "coalesce(regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)), false)"


def _present(cols):
    return " AND ".join(_PRESENT.format(c=c) for c in cols)


def _bad(cols):
    return " + ".join(f"CASE WHEN {_DEC.format(c=c)} THEN 0 ELSE 1 END" for c in cols)


_NUM = ["total_spend", "num_transactions", "frequency", "unique_categories"]
_FIVE = ["customer_ref", *_NUM]
_SEVEN = [*_FIVE, "purchase_date", "loyalty_program"]

VALIDATE_UPLOADS = f"""
WITH u AS (
  SELECT upload_id, bool_or(purchase_date IS NOT NULL OR loyalty_program IS NOT NULL) AS has7, count(*) AS rows_in
  FROM feature_uploads GROUP BY upload_id
),
r AS (
  SELECT f.upload_id,
         CASE WHEN u.has7 THEN ({_present(_SEVEN)}) ELSE ({_present(_FIVE)}) END AS complete,
         {_bad(_NUM)} AS bad
  FROM feature_uploads f JOIN u USING (upload_id)
),
a AS (
  SELECT upload_id, count(*) FILTER (WHERE complete) AS rows_complete,
         CAST(coalesce(sum(bad) FILTER (WHERE complete), 0) AS BIGINT) AS bad_cells
  FROM r GROUP BY upload_id
)
SELECT upload_id, CASE WHEN has7 THEN 7 ELSE 5 END AS columns, rows_in, rows_complete, bad_cells,
       CASE WHEN rows_complete = 0 THEN 'empty' WHEN bad_cells > 0 THEN 'rejected' ELSE 'accepted' END AS status
FROM u JOIN a USING (upload_id)
"""

_WHOLE = "CASE WHEN TRY_CAST(trim({c}) AS DOUBLE) = floor(TRY_CAST(trim({c}) AS DOUBLE)) AND {dec} THEN CAST(TRY_CAST(trim({c}) AS DOUBLE) AS BIGINT) END"


def _whole(c):
    return _WHOLE.format(c=c, dec=_DEC.format(c=c))


def _double(c):
    return f"CASE WHEN {_DEC.format(c=c)} THEN TRY_CAST(trim({c}) AS DOUBLE) END"


TYPED_UPLOAD_ROWS = f"""
WITH v AS ({VALIDATE_UPLOADS})
SELECT f.upload_id, f.row_no, {_whole('customer_ref')} AS customer_id, {_double('total_spend')} AS total_spend,
       {_whole('num_transactions')} AS num_transactions, {_double('frequency')} AS frequency,
       {_whole('unique_categories')} AS unique_categories,
       try_strptime(trim(purchase_date), '%Y-%m-%d %H:%M:%S') AS purchase_ts,
       CAST({_whole('loyalty_program')} AS INTEGER) AS loyalty_program
FROM feature_uploads f JOIN v USING (upload_id)
WHERE v.status = 'accepted'
  AND CASE WHEN v.columns = 7 THEN ({_present(_SEVEN)}) ELSE ({_present(_FIVE)}) END
"""

PREPARE_QUESTIONS = """
SELECT qa_id,
       question IS NOT NULL AND length(question) > 0 AND context IS NOT NULL AND length(context) > 0 AS accepted,
       CASE WHEN question IS NOT NULL AND length(question) > 0 AND context IS NOT NULL AND length(context) > 0
            THEN '[CLS]' || question END AS model_question,
       context
FROM questions
"""
