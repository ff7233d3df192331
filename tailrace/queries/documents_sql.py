"""DuckDB reference SQL for the expected results of :mod:`tailrace.queries.documents`.

Search excerpts and approximate counts cannot be reproduced here, so those columns are omitted.
"""

from tailrace.queries.lender_sql import day, timestamp_literal

_CITY_COLUMN = "borrower.address.city AS city"
_TOKENS_CTE = r"""tokens AS (
    SELECT doc_id, lower(unnest(words)) AS token, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(summary, '[\p{L}\p{Nd}]+') AS words FROM loan_docs))"""

FILTER_DOCUMENTS = f"""
SELECT doc_id, product, channel, amount, rate, {_CITY_COLUMN} FROM loan_docs
WHERE product IN ('auto', 'home') AND amount BETWEEN 5000 AND 20000 AND channel IS DISTINCT FROM 'web'
      AND (rate IS NULL OR rate <= 12)
   OR city IS NULL AND insured
   OR doc_id IN ('L00-000017', 'L00-000042')"""

FILTER_NESTED_DOCUMENTS = """
SELECT doc_id, holder_id, product, count(*)::INTEGER AS matches
FROM (SELECT *, unnest(repayments) AS repayment FROM loan_docs)
WHERE repayment.state = 'late' AND repayment.amount > 300 GROUP BY ALL"""

MATCH_TEXT = f"""
WITH {_TOKENS_CTE}
SELECT pattern, doc_id FROM tokens JOIN (VALUES ('collateral'), ('café'), ('refinanc%'), ('l_an')) p(pattern)
    ON token LIKE pattern
UNION
SELECT 'late payment', a.doc_id FROM tokens a JOIN tokens b ON a.doc_id = b.doc_id AND b.place = a.place + 1
WHERE a.token = 'late' AND b.token = 'payment'"""

SEARCH_DOCUMENTS = f"""
WITH {_TOKENS_CTE},
lengths AS (
    SELECT doc_id, count(*) AS size, count(*) OVER () AS docs, avg(count(*)) OVER () AS mean FROM tokens GROUP BY 1),
hits AS (
    SELECT doc_id, count(*) AS f, count(*) OVER (PARTITION BY token) AS n
    FROM tokens WHERE token IN ('overdue', 'collateral', 'guarantor') GROUP BY doc_id, token),
scores AS (
    SELECT doc_id,
           sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * size / mean))) AS score
    FROM hits JOIN lengths USING (doc_id) GROUP BY doc_id)
SELECT doc_id, (row_number() OVER (ORDER BY round(score, 9) DESC, doc_id))::INTEGER AS rank, score
FROM scores QUALIFY rank <= 20"""

LATERAL_VIEW_DOCUMENTS = """
WITH repaid AS (
    SELECT *, repayments[repayment_no] AS repayment
    FROM (SELECT *, unnest(if(len(repayments) > 0, range(1, len(repayments) + 1), [0])) AS repayment_no
          FROM loan_docs)),
charged AS (
    SELECT *, repayment.fees[fee_no] AS fee
    FROM (SELECT *, unnest(if(len(repayment.fees) > 0, range(1, len(repayment.fees) + 1), [0])) AS fee_no FROM repaid))
SELECT doc_id, repayment_no::INTEGER AS repayment_no, fee_no::INTEGER AS fee_no, product,
       repayment.seq AS repayment_seq, repayment.amount AS repayment_amount, repayment.state AS repayment_state,
       fee.kind AS fee_kind, fee.amount AS fee_amount
FROM charged"""

COMPUTE_COLUMNS = f"""
SELECT doc_id, {_CITY_COLUMN}, amount / nullif(term_months, 0) AS monthly, amount * rate / 100 AS interest,
       amount % nullif(term_months, 0) AS odd_amount, borrower.age + term_months / 12 AS age_at_end,
       -amount * (1 - insured::INTEGER) AS exposure
FROM loan_docs"""

AGGREGATE_ALL_DOCUMENTS = """
SELECT count(*) AS docs, count(rate) AS priced, sum(amount) AS total_amount, avg(rate) AS avg_rate,
       min(borrower.age) AS min_age, max(opened_at) AS last_opened
FROM loan_docs WHERE insured"""

AGGREGATE_GROUPS_HAVING = f"""
SELECT product, {_CITY_COLUMN}, count(*) AS docs, count(rate) AS priced, sum(amount) AS total_amount,
       max(amount) AS max_amount, avg(rate) AS avg_rate
FROM loan_docs GROUP BY 1, 2 HAVING docs >= 3 AND (priced < docs OR max_amount > 20000)"""

DISTINCT_COMBINATIONS = f"SELECT DISTINCT product, channel, {_CITY_COLUMN}, borrower.address.zone AS zone FROM loan_docs"

COUNT_DISTINCT_APPROX = (
    "SELECT product, count(*) AS docs FROM loan_docs GROUP BY product"
)

ROW_OFFSET_GROWTH = f"""
WITH days AS (
    SELECT {day("opened_at")} AS opened_day, count(*) AS docs
    FROM loan_docs WHERE opened_at IS NOT NULL GROUP BY 1 HAVING docs >= 2)
SELECT opened_day, docs, coalesce((docs - lag(docs) OVER w)::DOUBLE, 'NaN') AS diff_prev,
       coalesce((lead(docs) OVER w - docs)::DOUBLE, 'NaN') AS diff_next,
       coalesce(docs / lag(docs, 7) OVER w, 'NaN') AS ratio_week
FROM days WINDOW w AS (ORDER BY opened_day)"""

TOP_DOCUMENTS = """
SELECT doc_id, (row_number() OVER (ORDER BY amount DESC NULLS LAST, term_months NULLS LAST, doc_id))::INTEGER AS rank,
       amount, term_months, product
FROM loan_docs QUALIFY rank <= 50"""

SAVE_QUERY_AS_TABLE = f"""
WITH watched AS (
    SELECT doc_id, product, amount, {_CITY_COLUMN} FROM loan_docs WHERE amount >= 20000
    UNION ALL SELECT doc_id, product, amount, {_CITY_COLUMN} FROM loan_docs WHERE product = 'home'
    UNION ALL SELECT 'manual-1', 'home', 1000, 'Velmora')
SELECT * FROM watched WHERE city IS NOT NULL"""

UPDATE_DOCUMENTS_WHERE = f"""
SELECT doc_id, product, channel, if(hit, 4.5, rate) AS rate, borrower.age AS age, {_CITY_COLUMN},
       if(hit, 'z', borrower.address.zone) AS zone, len(repayments)::INTEGER AS repayment_count
FROM (SELECT *, product = 'auto' AND channel IS DISTINCT FROM 'web' AS hit FROM loan_docs)"""

DELETE_DOCUMENTS_WHERE = f"""
SELECT doc_id, opened_at, amount, product, len(repayments)::INTEGER AS repayment_count
FROM loan_docs WHERE (opened_at < {timestamp_literal("2025-01-15 00:00")} AND amount < 8000) IS NOT TRUE"""
