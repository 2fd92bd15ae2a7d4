"""SQL stating what the supplier jobs return."""

CORRELATE_SUPPLIER_SALES = """
WITH lines AS (
    SELECT l_suppkey AS s, l_shipdate::DATE AS d, l_extendedprice * (1 - l_discount) AS v FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_extendedprice::DOUBLE) AND isfinite(l_discount::DOUBLE)),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM lines),
totals AS (SELECT s, d, sum(v) AS v FROM lines GROUP BY ALL),
sales AS (SELECT s, d, coalesce(v, 0) AS v FROM (SELECT DISTINCT s FROM lines) CROSS JOIN days LEFT JOIN totals USING (s, d))
SELECT a.s, b.s, CASE WHEN var_samp(a.v) <= 1e-12 OR var_samp(b.v) <= 1e-12 THEN 'nan'::DOUBLE ELSE corr(a.v, b.v) END
FROM sales a JOIN sales b ON a.d = b.d AND a.s < b.s GROUP BY ALL"""
